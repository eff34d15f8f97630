"""String formatting for display and file output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"\P{IsWhite_Space}+"


def wrap_words(text: Column, width: int) -> Column:
    """Wrap text at Unicode whitespace without splitting words.

    A word starts a new line when the combined length of the line and the word exceeds ``width``,
    not counting the space between them. Text with fewer than two words is returned unchanged.
    """
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)

    def make_state(wrapped: Column, line_length: Column) -> Column:
        return F.struct(wrapped.alias("wrapped"), line_length.alias("line_length"))

    def append_word(acc: Column, word: Column) -> Column:
        length = acc["line_length"] + F.length(word)
        next_line = make_state(F.concat_ws("\n", acc["wrapped"], word), F.length(word))
        same_line = make_state(F.concat_ws(" ", acc["wrapped"], word), length + 1)
        return F.when(length > width, next_line).otherwise(same_line)

    # Start with null text at full line length so that the first word begins a new line.
    initial_state = make_state(F.lit(None).cast("string"), F.lit(width))
    wrapped = F.aggregate(words, initial_state, append_word, lambda acc: acc["wrapped"])
    return F.when(F.size(words) >= 2, wrapped).otherwise(text)


def text_or_default(text: Column, default: Column) -> Column:
    """Return ``text``, or ``default`` if the text is null or empty."""
    return F.when(text != "", text).otherwise(default)
