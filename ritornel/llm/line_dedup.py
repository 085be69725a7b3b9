"""Deduplicate lines within a small edit distance, using only DataFrame functions.

Two lines are one edit apart if and only if they differ only in a one-character *gap*, which may be
empty in one of them. Each line's *deletion variants*, one per gap position, are hashed and joined
(Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries", 2007). The join key
includes the gap position, so all lines with the same key are within one edit of each other, and
each only needs to be verified against the earliest.

A line has two variants per character, so they are generated from coarse to fine: first deleting a
half, then progressively smaller blocks of that half, then a character. Lines that share a fine
variant also share the enclosing coarser ones, so only gaps shared by different lines are refined.
``edit_variants`` extends this to multiple gaps for larger edit distances, and ``word_variants``
deletes whole words.

A single scan computes each line's content hash and the blocking keys from ``line_pieces``, which
cover both kinds of variant. Exact duplicates are identified by hash alone. Text is fetched only for
the *candidates*: the distinct lines that share a blocking key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    right,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from ritornel.llm.documents import KEY, annotate, select_with_key
from ritornel.llm.edit_variants import find_near_duplicate_lines
from ritornel.llm.line_pieces import (
    WHITE_SPACE,
    has_unusual_whitespace,
    with_blocking_keys,
)
from ritornel.llm.steps import shuffle_join, shuffle_hash_join, settle
from ritornel.llm.word_variants import find_reworded_duplicates
from ritornel.operators.frames import union_all
from ritornel.sources.scratch import release_materialized

# Minimum word count at which lines differing by one word are near duplicates, not distinct phrases.
MIN_REWORDED_WORDS = 8

# Maximum blocks per gap in each pass, and the gap width at which to refine to single characters.
_BLOCKS_PER_GAP, _NARROW_GAP = 32, 256

_CONTENT_HASH_COLUMNS = ["high_bits", "low_bits"]


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_edited_length: int = 1,
    min_reworded_words: int | None = None,
) -> DataFrame:
    """Remove each line that is within ``max_edits`` character edits of an earlier line.

    Lines are ordered by document, then line number, and are compared against the original input.
    They are split on line feeds and trimmed of ASCII whitespace for comparison. Blank lines are
    always kept. ``max_edits`` applies at any length, except that lines shorter than
    ``min_edited_length`` match only exact duplicates. Adds ``removed_lines``, the sorted zero-based
    line numbers, and replaces ``text`` with the remaining lines, preserving nulls. See
    ``documents`` for null ids, duplicate rows and other columns. Each edit beyond the first
    multiplies the cost.

    If ``min_reworded_words`` is set, a line is also removed when it matches an earlier line after
    deleting at most one word from each, provided both originally had at least that many words.
    Words are separated by ASCII whitespace.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative.")
    lines = _explode_lines(docs)
    hash_columns = (
        xxhash64(lit(seed), "line").alias(name)
        for seed, name in enumerate(_CONTENT_HASH_COLUMNS)
    )
    keyed_lines = with_blocking_keys(lines, col("unusual"), min_reworded_words)
    line_hashes = settle(keyed_lines.select("place", *hash_columns, "keys"))
    duplicate_dfs = [_find_exact_duplicates(line_hashes)]
    candidate_numbers = _find_candidate_lines(line_hashes, duplicate_dfs[0])
    release_materialized(line_hashes)
    candidates = _fetch_lines(docs, candidate_numbers)
    meets_min_length = length("line") >= min_edited_length
    if min_reworded_words is not None:
        duplicate_dfs.append(find_reworded_duplicates(candidates, min_reworded_words))
    if max_edits:
        duplicate_dfs.append(
            _find_one_edit_duplicates(candidates.filter(meets_min_length))
        )
    if max_edits > 1:
        distinct_lines = (
            lines.filter(meets_min_length)
            .groupBy("line")
            .agg(F.min("place").alias("place"))
        )
        duplicate_dfs.append(
            find_near_duplicate_lines(distinct_lines.select("place", "line"), max_edits)
        )
    removed_numbers = settle(_group_by_document(union_all(duplicate_dfs)))
    release_materialized(candidate_numbers, candidates, *duplicate_dfs)
    return annotate(docs, removed_numbers.hint("shuffle_hash"), _remove_lines)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return a row per trimmed, non-blank ``line``, flagging texts with ``unusual`` whitespace."""
    is_unusual = has_unusual_whitespace(col("text")).alias("unusual")
    # Trimming a custom character set is linear in the line length; trimming only spaces is not.
    trimmed = when(col("unusual"), _trim_line(col("line"))).otherwise(trim("line"))
    return (
        select_with_key(docs, is_unusual, "text")
        .select(
            *KEY, "unusual", posexplode(split("text", "\n")).alias("number", "line")
        )
        .select(_place(), "unusual", trimmed.alias("line"))
        .filter(octet_length("line") > 0)
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the positions of lines with the same content hash as an earlier line."""
    hash_counts = lines.groupBy(*_CONTENT_HASH_COLUMNS).agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    with_first = shuffle_hash_join(
        lines, hash_counts.filter("n > 1"), _CONTENT_HASH_COLUMNS, "inner"
    )
    return settle(with_first.filter("place > first").select("place"))


def _find_candidate_lines(lines: DataFrame, exact_duplicates: DataFrame) -> DataFrame:
    """Return the numbers of lines that share a blocking key with a different line, per document.

    Exact duplicates are excluded.
    """
    blocking_keys = lines.selectExpr(
        "place", "low_bits", "explode_outer(keys) AS key"
    ).dropna()
    groups = blocking_keys.groupBy("key").agg(
        expr("min(low_bits) < max(low_bits) AS is_shared")
    )
    matched = shuffle_hash_join(
        blocking_keys.drop("low_bits"), groups.filter("is_shared"), "key"
    )
    return settle(
        _group_by_document(
            shuffle_hash_join(matched, exact_duplicates, "place", "anti")
        )
    )


def _fetch_lines(docs: DataFrame, line_numbers: DataFrame) -> DataFrame:
    """Return ``place`` and the trimmed ``line`` for each document's requested line ``numbers``."""
    return settle(
        shuffle_hash_join(select_with_key(docs, "text"), line_numbers, KEY, "inner")
        .select(*KEY, split("text", "\n").alias("lines"), "numbers")
        .select(*KEY, "lines", explode("numbers").alias("number"))
        .select(_place(), _trim_line(col("lines")[col("number")]))
        .distinct()
    )


def _group_by_document(positions: DataFrame) -> DataFrame:
    line_numbers = sort_array(collect_set("number")).alias("numbers")
    return positions.select("place.*").groupBy(*KEY).agg(line_numbers)


def _find_one_edit_duplicates(lines: DataFrame) -> DataFrame:
    """Return the positions of distinct lines that are one edit away from an earlier line."""
    with_size = lines.withColumn("size", length("line"))
    keys = array(*(half["key"] for half in _initial_variants()))
    variant = array(*_initial_variants())[col("half")]
    half_keys = with_size.select("place", posexplode(keys).alias("half", "key"))
    shared_keys = _filter_shared_variants(
        settle(half_keys).withColumn("lacks", expr("half div 2"))
    )
    coarse_variants = shuffle_join(shared_keys, with_size, "place").select(
        "place", variant.alias("variant")
    )
    char_variants = _refine_variants(
        _narrow_gaps(settle(coarse_variants.select("place", "variant.*"))), "1"
    )
    earliest = char_variants.groupBy("key").agg(F.min("place").alias("earliest"))
    candidate_pairs = (
        shuffle_join(char_variants, earliest, "key")
        .filter("earliest < place")
        .groupBy("place", "earliest")
        .agg(F.min(struct("head", "tail")).alias("gap"))
    )
    return _verified(candidate_pairs, lines)


def _child_variant(parent: dict[str, Column], start: Column, stop: Column) -> Column:
    """Build the variant whose gap is the ``start`` to ``stop`` slice of its parent's gap.

    ``head`` and ``tail`` count the characters before and after the gap, and ``width`` is its length
    in the longer line of a pair. ``lacks`` is 1 for the shorter line, whose gap has one character
    fewer. ``gap`` holds the deleted substring.
    """
    suffix_length = parent["width"] - stop
    key = xxhash64(
        parent["key"],
        start,
        left(parent["gap"], start),
        right(parent["gap"], suffix_length),
    )
    return struct(
        key.alias("key"),
        parent["lacks"].alias("lacks"),
        (parent["head"] + start).alias("head"),
        (parent["tail"] + suffix_length).alias("tail"),
        (stop - start).alias("width"),
        substring(parent["gap"], start + 1, stop - start - parent["lacks"]).alias(
            "gap"
        ),
    )


def _initial_variants() -> list[Column]:
    """Build the four coarsest variants: each half deleted, as a pair's longer or shorter line."""
    variants = []
    for length_diff in (0, 1):
        width = col("size") + length_diff
        zero = lit(0)
        root = dict(
            key=width,
            lacks=lit(length_diff),
            head=zero,
            tail=zero,
            width=width,
            gap=col("line"),
        )
        midpoint = shiftright(width, 1)
        variants += [
            _child_variant(root, zero, midpoint),
            _child_variant(root, midpoint, width),
        ]
    return variants


def _refine_variants(variants: DataFrame, step_expr: str) -> DataFrame:
    """Split each gap into blocks of up to ``step_expr`` characters, with one variant per block."""
    parent = {name: col(name) for name in variants.columns}
    stop = least(col("start") + col("step"), "width")
    return (
        variants.filter("width > 0")
        .selectExpr("*", f"int({step_expr}) AS step")
        .selectExpr("*", "explode(sequence(0, width - 1, step)) AS start")
        .select("place", _child_variant(parent, col("start"), stop).alias("variant"))
        .select("place", "variant.*")
    )


def _narrow_gaps(variants: DataFrame) -> DataFrame:
    """Refine shared variants until their gaps fit ``_NARROW_GAP``. Longer lines take more passes."""
    is_narrow = col("width") <= _NARROW_GAP
    passes = []
    step_expr = f"ceil(width / least(sqrt(width), {_BLOCKS_PER_GAP}))"
    while not passes or not variants.isEmpty():
        passes.append(
            settle(_filter_shared_variants(_refine_variants(variants, step_expr)))
        )
        variants = passes[-1].filter(~is_narrow)
    return union_all(passes).filter(is_narrow)


def _filter_shared_variants(variants: DataFrame) -> DataFrame:
    """Keep variants whose key is shared by multiple lines, unless all are shorter-line variants."""
    groups = variants.groupBy("key").agg(
        expr("count(*) > 1 AND min(lacks) = 0 AS is_shared")
    )
    return shuffle_hash_join(variants, groups.filter("is_shared"), "key")


def _verified(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the later line's position for each candidate pair with an edit distance of at most 1.

    Levenshtein distance takes quadratic time, so the common prefix and suffix are stripped first.
    """
    line_pairs = shuffle_join(
        shuffle_join(pairs, lines, "place"), lines.toDF("earliest", "other"), "earliest"
    )
    gap_template = "substring({0}, gap.head + 1, length({0}) - gap.head - gap.tail)"
    return (
        line_pairs.filter("left(line, gap.head) = left(other, gap.head)")
        .filter("right(line, gap.tail) = right(other, gap.tail)")
        .filter("length(other) >= gap.head + gap.tail")
        .filter(
            f"levenshtein({gap_template.format('line')}, {gap_template.format('other')}) <= 1"
        )
        .select("place")
    )


def _place() -> Column:
    return struct(*KEY, "number").alias("place")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(WHITE_SPACE)).alias("line")


def _remove_lines(found: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), found.numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Wrap in a single-element array so the text is split once instead of once per line.
    deduplicated_text = transform(array(split("text", "\n")), join_remaining_lines)[0]
    return struct(
        when(found.isNull(), col("text")).otherwise(deduplicated_text).alias("text"),
        coalesce(found.numbers, array().cast("array<int>")).alias("removed_lines"),
    )
