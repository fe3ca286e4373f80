"""Splitting text into tokens the way Java's ``String.split`` does.

Java keeps leading and inner empty tokens, drops trailing ones, and returns
one empty token for an empty string; Spark's ``split`` keeps trailing empty
tokens. The correction: an empty line gives ``[""]``; otherwise trailing
delimiter characters are trimmed, a line with nothing left gives ``[]``, and the
rest is split. Trimming takes one pass, however many blanks a line has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The delimiters: one space (U+0020), and a run of ASCII whitespace as Java's
# \s matches it (space, tab, LF, VT, FF, CR). NBSP and U+3000 are not in it.
SINGLE_SPACE = " "
WHITESPACE = " \t\n\x0b\f\r"
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def java_split(line: Column, pattern: str, delimiters: str) -> Column:
    """``line.split(pattern)`` with Java's semantics, as ``array<string>``.

    ``pattern`` matches one or more of the characters in ``delimiters``.
    """
    stripped = F.rtrim(line, F.lit(delimiters))
    return (F.when(line.isNull(), F.lit(None))
            .when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def split_on_space(line: Column) -> Column:
    """Tokens of ``line`` split at every single space."""
    return java_split(line, SINGLE_SPACE, SINGLE_SPACE)


def split_on_whitespace(line: Column) -> Column:
    """Tokens of ``line`` split at runs of ASCII whitespace."""
    return java_split(line, WHITESPACE_RUN, WHITESPACE)


def text_lines(text: Column) -> Column:
    """Lines of a text split at LF, as a file reader sees them.

    A final LF ends the last line without adding an empty one; CR stays in
    the text; an empty text has no lines.
    """
    parts = F.split(text, "\n", -1)
    drop_last = text.endswith("\n") | (text == "")
    return F.when(drop_last, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def explode_tokens(df: DataFrame, tokens: Column, word: str = "word",
                   position: str = "token_no") -> DataFrame:
    """One row per token, with its 1-based place in the array."""
    return (df.select("*", F.posexplode(tokens).alias("_p", word))
            .withColumn(position, (F.col("_p") + 1).cast("int")).drop("_p"))
