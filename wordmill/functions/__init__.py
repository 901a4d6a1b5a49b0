"""Column expressions shared by the jobs; all of them run inside the JVM."""

from wordmill.functions.text import (
    hash_bucket,
    space_token_count,
    space_tokens,
    split_lines,
    word_tokens,
)
from wordmill.functions.numbers import (
    add_one,
    binary_label,
    even_flag,
    parse_decimal,
    parse_int_truncated,
    repeat_string,
)

__all__ = [
    "add_one",
    "binary_label",
    "even_flag",
    "hash_bucket",
    "parse_decimal",
    "parse_int_truncated",
    "repeat_string",
    "space_token_count",
    "space_tokens",
    "split_lines",
    "word_tokens",
]
