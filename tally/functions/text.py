"""Tokenizers and the text cleaner, as built-in column expressions.

Everything here compiles to JVM expressions inside whole-stage codegen; no
Python runs per row. Empty pieces are dropped with ``array_remove`` rather
than a lambda ``filter``, because lambda functions are interpreted, and the
cleaned text is built once per row.

Two tokenizers exist because the two classifier implementations tokenize
differently:

- ``word``: every maximal run of characters other than ASCII letters, ASCII
  digits and ``_`` becomes one space; the result is lowercased and split on
  spaces, and empty pieces are dropped. ``Don't`` gives ``don``, ``t``.
- ``alpha``: the text is lowercased by Unicode rules, then every character
  that is neither ``a``-``z`` nor whitespace is deleted; the result is split
  on the single space character and empty pieces are dropped. ``Don't``
  gives ``dont``, and tokens may keep newlines or tabs inside.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Characters that are not part of a word-rule token: anything but ASCII
# letters, ASCII digits and underscore.
NON_WORD_RUN = "[^A-Za-z0-9_]+"

# Characters the alpha rule deletes after lowercasing: anything but a-z and
# whitespace. Whitespace here is Python's notion for text: Unicode White_Space
# plus the four information separators U+001C..U+001F.
NON_ALPHA = "(?U)[^a-z\\s\\x{1c}-\\x{1f}]"

TOKENIZERS = ("word", "alpha")


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _split_nonempty(text: Column, separator: str = " ") -> Column:
    """Pieces of ``text`` between single ``separator`` characters, empty
    pieces dropped; an empty array for null. One pass of built-in
    expressions, so the text is cleaned once per row."""
    return F.coalesce(F.array_remove(F.split(text, separator), ""), F.array().cast("array<string>"))


def clean_string(text: str | Column) -> Column:
    """Replace each run of non-word characters by one space and lowercase.

    Leading and trailing spaces stay; null stays null."""
    return F.lower(F.regexp_replace(_as_col(text), NON_WORD_RUN, " "))


def word_tokens(text: str | Column) -> Column:
    """Word-rule tokens of ``text`` in text order (empty array for null)."""
    return _split_nonempty(clean_string(text))


def alpha_lower(text: str | Column) -> Column:
    """Unicode lowercase, as the alpha rule and its predictions show text."""
    return F.lower(_as_col(text))


def alpha_tokens(text: str | Column) -> Column:
    """Alpha-rule tokens of ``text`` in text order (empty array for null)."""
    return _split_nonempty(F.regexp_replace(alpha_lower(text), NON_ALPHA, ""))


def tokens(text: str | Column, tokenizer: str = "word") -> Column:
    """Tokens of ``text`` under the named tokenizer (``word`` or ``alpha``)."""
    if tokenizer == "word":
        return word_tokens(text)
    if tokenizer == "alpha":
        return alpha_tokens(text)
    raise ValueError(f"unknown tokenizer {tokenizer!r}; expected one of {TOKENIZERS}")


def register_clean_string(spark: SparkSession, name: str = "clean_string") -> None:
    """Expose the cleaner to SQL as a temporary function ``name(s)``.

    It is a SQL-bodied function, so calls stay JVM expressions."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
        f"RETURN lower(regexp_replace(s, '{NON_WORD_RUN}', ' '))")
