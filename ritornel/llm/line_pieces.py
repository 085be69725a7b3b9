"""Blocking keys for lines: a few segment hashes, at least one of which any near duplicate shares.

A character edit, or a word deleted from each of two lines, leaves a third of their words unchanged.
Thirds are not selective for short lines, which instead rely on an edit leaving one half unchanged.
These keys are computed for every line in the corpus, so lines are not split into arrays, and a
regular expression is used only when a line has unusual whitespace.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    concat,
    expr,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    shiftright,
    substr,
    substring,
    when,
    xxhash64,
)

WHITE_SPACE = " \t\v\f\r"
SPACES = f"[{WHITE_SPACE}]+"

# Lines with at most this many words are keyed by halves, and with at least this many by thirds.
# An edit changes the word count by at most one, so near duplicates always share a keying scheme.
_FEW_WORDS = 8


def has_unusual_whitespace(text: Column) -> Column:
    """Check whether the text contains ASCII whitespace other than spaces and line feeds."""
    return reduce(or_, map(text.contains, WHITE_SPACE[1:]))


def with_blocking_keys(
    lines: DataFrame, is_unusual: Column, min_words: int | None
) -> DataFrame:
    """Add a ``keys`` array of blocking keys, which may contain nulls, for each trimmed ``line``.

    Two lines share a key if they are one character edit apart, or if both have at least
    ``min_words`` words and are equal after deleting at most one word from each.
    """
    line, normalised, num_words = map(col, ("line", "spaced", "num_words"))
    collapsed = when(
        is_unusual | line.contains("  "), regexp_replace(line, SPACES, " ")
    )
    use_halves = num_words <= _FEW_WORDS
    use_thirds = num_words >= min(
        _FEW_WORDS, _FEW_WORDS if min_words is None else min_words
    )
    empty_keys = array().cast("array<bigint>")
    keys = concat(
        when(use_halves, _half_keys(line)).otherwise(empty_keys),
        when(use_thirds, _third_keys()).otherwise(empty_keys),
    )
    num_spaces = octet_length(normalised) - octet_length(replace(normalised, lit(" ")))
    return (
        lines.withColumn("spaced", collapsed.otherwise(line))
        .withColumn("num_words", num_spaces + 1)
        .withColumn("third", expr("int((num_words - 1) div 3)"))
        .withColumn("opening", _take_words(normalised, col("third")))
        .withColumn("keys", keys)
    )


def _half_keys(line: Column) -> Column:
    """Hash the first and last n bytes; n is half the character count of a pair's shorter line."""
    line_bytes, keys = line.cast("binary"), []
    for length_diff in (0, 1):
        half_length = shiftright(length(line) - length_diff, 1)
        keys.append(xxhash64(lit("head"), substring(line_bytes, lit(1), half_length)))
        keys.append(
            xxhash64(lit("tail"), substring(line_bytes, -half_length, half_length))
        )
    return array_distinct(array(*keys))


def _third_keys() -> Column:
    """Hash each third of the line minus one word, and the first and last third of the full line.

    The middle keys are needed only when a word is deleted from the first third of one line and
    from the last third of the other.
    """
    normalised, words_per_third, prefix = map(col, ("spaced", "third", "opening"))
    rest = _remove_prefix(normalised, prefix)
    has_longer_thirds = col("num_words") % 3 == 0

    def hash_segment(label: str, segment: Column) -> Column:
        return xxhash64(lit(label), segment)

    return array(
        hash_segment("first", prefix),
        hash_segment("last", _take_words(normalised, -words_per_third)),
        hash_segment("middle", _take_words(rest, words_per_third)),
        hash_segment(
            "middle",
            _take_words(
                _remove_prefix(rest, _take_words(rest, lit(1))), words_per_third
            ),
        ),
        when(
            has_longer_thirds,
            hash_segment("first", _take_words(normalised, words_per_third + 1)),
        ),
        when(
            has_longer_thirds,
            hash_segment("last", _take_words(normalised, -words_per_third - 1)),
        ),
    )


def _take_words(text: Column, count: Column) -> Column:
    """Return the first ``count`` words of single-spaced text, or the last words if negative."""
    return call_function("substring_index", text, lit(" "), count)


def _remove_prefix(text: Column, prefix: Column) -> Column:
    """Strip ``prefix`` and the following space, slicing by bytes to avoid counting characters."""
    return substr(text.cast("binary"), octet_length(prefix) + 2).cast("string")
