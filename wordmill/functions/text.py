"""Text expressions: the space split rule, line splitting, word tokens and hash buckets.

The space rule is the one ``String.split(" ")`` gives on the JVM:

* an empty string gives one empty token;
* a string of only spaces (U+0020) gives no tokens;
* otherwise trailing spaces are dropped and the string is cut at every single space, so
  leading and doubled spaces yield empty tokens.  Tabs, carriage returns and every other
  character stay inside tokens.

``F.split`` alone keeps trailing empty tokens, so the rule is written out explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A word token: a maximal run of ASCII letters, digits and underscores (Java's \w).
WORD_PATTERN = r"[A-Za-z0-9_]+"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(c: ColumnOrName) -> Column:
    """Tokens of a string by the space rule; null for a null input."""
    c = _col(c)
    trimmed = F.rtrim(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def space_token_count(c: ColumnOrName) -> Column:
    """Number of tokens by the space rule, without building the token array.

    One more than the number of spaces left after dropping trailing spaces; 1 for the empty
    string, 0 for a string of spaces, null for null.
    """
    c = _col(c)
    trimmed = F.rtrim(c)
    spaces = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit("")))
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(c == F.lit(""), F.lit(1))
        .when(trimmed == F.lit(""), F.lit(0))
        .otherwise((spaces + 1).cast("int"))
    )


def split_lines(c: ColumnOrName) -> Column:
    """The lines of a text, as a text-file read gives them.

    Each of CRLF, CR and LF ends a line; a break at the very end starts no extra line; empty
    lines in between are kept.  Null or empty text gives an empty array.
    """
    c = _col(c)
    # CRLF and lone CR become LF with literal replaces; splitting on one literal character
    # then avoids a regular expression over the whole text.
    unified = F.replace(F.replace(c, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    pieces = F.split(unified, "\n", -1)
    return (
        F.when(c.isNull() | (c == F.lit("")), F.array().cast("array<string>"))
        .when(F.endswith(unified, F.lit("\n")), F.slice(pieces, 1, F.size(pieces) - 1))
        .otherwise(pieces)
    )


def word_tokens(c: ColumnOrName) -> Column:
    """Lower-cased word tokens: maximal runs of ASCII letters, digits and underscores.

    Every other character separates, accented letters included, so ``We'd`` gives
    ``we, d`` and ``Größe`` gives ``gr, e``.  Null text gives null.
    """
    c = _col(c)
    return F.regexp_extract_all(F.lower(c), F.lit(WORD_PATTERN), 0)


def hash_bucket(token: ColumnOrName, num_buckets: int) -> Column:
    """Bucket of a token: signed 32-bit MurmurHash3 (seed 42) of its UTF-8 bytes, mod n.

    Spark's ``hash`` mixes four-byte little-endian blocks and then each trailing byte as a
    block of its own, which is the hashing of the classic ``HashingTF``.  The result is made
    non-negative with ``pmod``.
    """
    return F.pmod(F.hash(_col(token)), F.lit(num_buckets))
