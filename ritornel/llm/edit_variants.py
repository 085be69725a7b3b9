"""Deletion-neighbourhood join for lines two or more edits apart, using only DataFrame functions.

When two such lines are aligned, the number of differing positions equals their edit distance. A
*variant* deletes that many positions, and its key hashes them with the remaining text. Lines that
share a key are therefore within the edit bound, and are verified only against the earliest one.

A line has far too many variants to emit at once. Instead, a variant starts as one *gap* that spans
the line and contains all edits. Each iteration bisects a gap and enumerates every split of its
edits. Unedited halves are hashed into the key, and variants no other line shares are pruned.

A gap spans ``width`` alignment positions and covers ``size`` characters of the line from offset
``start``. Its ``text`` is the ``width`` characters from that offset, which may extend past the gap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    concat,
    explode,
    expr,
    forall,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ritornel.llm.steps import shuffle_join, settle
from ritornel.operators.frames import union_all
from ritornel.sources.scratch import release_materialized


def find_near_duplicate_lines(lines_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each distinct ``line`` 2 to ``max_edits`` edits from an earlier one.

    The result may also include lines that are only one edit from an earlier one.
    """
    lines_df, iteration_dfs = settle(lines_df), []
    variants_df = _initial_variants(lines_df, max_edits)
    while not iteration_dfs or not variants_df.isEmpty():
        iteration_dfs.append(settle(_filter_shared_variants(_bisect_gaps(variants_df))))
        variants_df = iteration_dfs[-1].filter("size(gaps) > 0")
    complete_df = union_all(iteration_dfs).filter("size(gaps) = 0")
    earliest_df = complete_df.groupBy("key").agg(
        F.min(struct("place", "cuts")).alias("first")
    )
    candidates_df = (
        shuffle_join(complete_df, earliest_df, "key")
        .filter("first.place < place")
        .groupBy("place", col("first.place").alias("earliest"))
        .agg(expr("min(struct(cuts AS own, first.cuts AS other)) AS cuts"))
    )
    pairs_df = shuffle_join(
        shuffle_join(candidates_df, lines_df, "place"),
        lines_df.toDF("earliest", "other"),
        "earliest",
    )
    duplicates_df = settle(
        pairs_df.filter(_edit_distance() <= max_edits).select("place")
    )
    release_materialized(lines_df, *iteration_dfs)
    return duplicates_df


def _gap_struct(
    start: Column, size: Column, width: Column, edits: Column, text: Column
) -> Column:
    fields = dict(start=start, size=size, width=width, edits=edits, text=text)
    return struct(*(value.alias(name) for name, value in fields.items()))


def _initial_variants(lines_df: DataFrame, max_edits: int) -> DataFrame:
    """Generate one variant per line for each edit count and possible alignment width."""
    line = col("line")
    size = length("line")
    edits = col("edits")
    return (
        lines_df.withColumn("edits", explode(sequence(lit(2), lit(max_edits))))
        .withColumn("width", explode(sequence(size, size + edits)))
        .select(
            "place",
            xxhash64("edits", "width").alias("key"),
            array(_gap_struct(lit(0), size, col("width"), edits, line)).alias("gaps"),
            array(lit(0), size).alias("cuts"),
        )
    )


def _bisect_gaps(variants_df: DataFrame) -> DataFrame:
    """Bisect each variant's first gap, dropping any half that consists entirely of edits."""
    gap = col("gaps")[0]
    edits = col("edits")
    size = col("size")
    width = shiftright(gap.width, 1)
    suffix = substring(gap.text, size + 1, gap.width - width)
    halves = array(
        _gap_struct(gap.start, size, width, edits, F.left(gap.text, width)),
        _gap_struct(
            gap.start + size,
            gap.size - size,
            gap.width - width,
            gap.edits - edits,
            suffix,
        ),
    )

    def is_feasible(half: Column) -> Column:
        return (half.edits <= half.width) & (half.width - half.size).between(
            0, half.edits
        )

    unedited = transform("halves", lambda half: when(half.edits == 0, half.text))
    edited = transform("halves", lambda half: when(half.edits > 0, xxhash64(half.text)))
    unresolved = F.filter("halves", lambda half: half.edits.between(1, half.width - 1))
    return (
        variants_df.withColumn("edits", explode(sequence(lit(0), gap.edits)))
        .withColumn("size", explode(sequence(width - edits, width)))
        .withColumn("halves", halves)
        .filter(forall("halves", is_feasible))
        .select(
            "place",
            xxhash64("key", "edits", unedited).alias("key"),
            concat(F.slice("gaps", 2, F.size("gaps")), unresolved).alias("gaps"),
            sort_array(array_append("cuts", gap.start + size)).alias("cuts"),
            edited.alias("edited"),
        )
    )


def _filter_shared_variants(variants_df: DataFrame) -> DataFrame:
    """Keep variants shared by multiple lines whose texts differ in every edited half.

    An edit can always be deferred until two lines differ, so pruning other positions loses no pair.
    It also stops a long run of one character from yielding a variant per combination of positions.
    """
    differs_sql = "coalesce(min({0}) < max({0}), true)"
    is_shared = " AND ".join(
        map(differs_sql.format, ("place", "edited[0]", "edited[1]"))
    )
    groups_df = variants_df.groupBy("key").agg(expr(is_shared).alias("is_shared"))
    return shuffle_join(
        variants_df.drop("edited"),
        groups_df.filter("is_shared").select("key"),
        "key",
        "semi",
    )


def _edit_distance() -> Column:
    """Sum the edit distance between ``line`` and ``other`` by segment to avoid quadratic time."""

    def split_segments(col_name: str, offsets: Column) -> Column:
        ends = F.slice(offsets, 2, F.size(offsets))
        return transform(
            ends, lambda end, i: substring(col_name, offsets[i] + 1, end - offsets[i])
        )

    def segment_distance(left: Column, right: Column) -> Column:
        return when(left == right, 0).otherwise(levenshtein(left, right))

    segments = split_segments("line", col("cuts.own"))
    other_segments = split_segments("other", col("cuts.other"))
    return aggregate(
        zip_with(segments, other_segments, segment_distance),
        lit(0),
        lambda acc, x: acc + x,
    )
