"""Tokenizers for text lines, as built-in Spark expressions.

Two tokenizers are offered, both splitting on the single space U+0020 and both
keeping case, punctuation, tabs and the Unicode form of every token:

* :func:`space_tokens` splits like ``String.split(" ")`` on the JVM: an empty
  line gives one empty token, a line of only spaces gives none, trailing spaces
  are dropped, and leading or doubled spaces give empty tokens.
* :func:`trimmed_space_tokens` first trims every character at or below U+0020
  from both ends (as ``String.trim`` does), then splits; an empty or blank line
  gives one empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point from U+0000 to U+0020: the characters String.trim removes.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def space_tokens(line: Column) -> Column:
    """Array of tokens of ``line`` split on single spaces, trailing empties dropped."""
    stripped = F.rtrim(line)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def trim_control(line: Column) -> Column:
    """``line`` without leading and trailing characters at or below U+0020."""
    return F.btrim(line, F.lit(CONTROL_AND_SPACE))


def trimmed_space_tokens(line: Column) -> Column:
    """Tokens of the trimmed line split on single spaces; blank gives ``[""]``."""
    return F.split(trim_control(line), " ", -1)
