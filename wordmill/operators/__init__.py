"""Table operators built from DataFrame primitives."""

from wordmill.operators.counting import top_k_per_group, value_counts, word_count, word_count_per_row
from wordmill.operators.indexing import sequence_number
from wordmill.operators.splits import hash_split_side, hash_uniform

__all__ = [
    "hash_split_side",
    "hash_uniform",
    "sequence_number",
    "top_k_per_group",
    "value_counts",
    "word_count",
    "word_count_per_row",
]
