"""Set containment join that finds each set's largest superset within its group.

Groups can be too large for pairwise comparison. Identical sets are deduplicated, then subsets of
each remaining set are enumerated: all proper subsets for small sets, singletons and pairs for
medium sets, and only singletons for large sets. A set equal to an enumerated subset is resolved
with one aggregation. Medium and large sets are only partially enumerated, so each set also probes
them with its two rarest members or its rarest member, respectively. Large sets are never collected
into a single row.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    from_json,
    lit,
    sort_array,
    when,
    xxhash64,
)

from ritornel.operators.joins import skew_join
from ritornel.operators.merging import remap_foreign_key
from ritornel.operators.ranking import top_k
from ritornel.sources.scratch import materialize

# Maximum number of members in a small and a medium set.
SMALL_SET, MEDIUM_SET = 6, 32

_SET_COLUMNS = ["group", "set_id", "size", "mask"]


def find_largest_supersets(
    members: DataFrame, group_col: str, id_col: str, member_col: str
) -> DataFrame:
    """Map each set to its largest superset in the same group, breaking ties by lowest id.

    ``members`` must have exactly one row per set and member. Self-mappings are omitted.
    A target is never remapped itself, since its superset would have been a better target.
    """
    members = materialize(
        members.select(group_col, id_col, member_col).toDF("group", "set_id", "member")
    )
    sets = materialize(_canonicalise_sets(members))
    postings = skew_join(members, _filter_candidate_sets(sets), "set_id")
    subsets = materialize(_parts(postings))
    probe_matches = _contained(_candidate_pairs(subsets), members)
    superset_mapping = (
        _match_enumerated_subsets(subsets)
        .unionByName(probe_matches)
        .groupBy(col("set_id").alias("old_id"))
        .agg(F.min("holder").set_id.alias("new_id"))
    )
    canonical_mapping = sets.selectExpr("set_id AS old_id", "first_id AS new_id")
    return remap_foreign_key(canonical_mapping, "new_id", superset_mapping).filter(
        "old_id != new_id"
    )


def _canonicalise_sets(members: DataFrame) -> DataFrame:
    """Compute each set's size and the lowest id of an identical set, using a 128-bit fingerprint.

    The ``mask`` has one hashed bit per member, so a superset's mask includes all of those bits.
    """
    sets = members.groupBy("group", "set_id").agg(
        count("*").alias("size"),
        expr("bit_or(shiftleft(1L, pmod(hash(member), 64)))").alias("mask"),
        bit_xor(xxhash64(lit(1), "member")).alias("high_bits"),
        bit_xor(xxhash64(lit(2), "member")).alias("low_bits"),
    )
    fingerprint_cols = ["group", "size", "high_bits", "low_bits"]
    canonical_ids = sets.groupBy(*fingerprint_cols).agg(
        F.min("set_id").alias("first_id")
    )
    return skew_join(sets, canonical_ids, fingerprint_cols).select(
        *_SET_COLUMNS, "first_id"
    )


def _filter_candidate_sets(sets: DataFrame) -> DataFrame:
    """Keep the distinct sets of groups with mixed sizes, as only those can have proper subsets."""
    groups = sets.groupBy("group").agg(expr("min(size) < max(size) AS is_uneven"))
    distinct_sets = sets.filter("set_id = first_id")
    return skew_join(distinct_sets, groups.filter("is_uneven"), "group", "semi").drop(
        "group", "first_id"
    )


def _subset_masks(size: int) -> list[int]:
    """Return membership bitmasks for a small or medium set and its enumerated subsets."""
    subset_sizes = {size, *(range(1, size) if size <= SMALL_SET else (1, 2))}
    subsets = (subset for k in subset_sizes for subset in combinations(range(size), k))
    return [sum(1 << index for index in subset) for subset in subsets]


def _parts(postings: DataFrame) -> DataFrame:
    """Explode each set into its enumerated subsets (``part``), including itself unless large."""
    masks_by_size = from_json(
        lit(str([*map(_subset_masks, range(MEDIUM_SET + 1))])), "array<array<long>>"
    )
    large_set_member = when(col("size") > MEDIUM_SET, col("member"))
    subset = F.filter("members", lambda _, index: bit_get("pick", index) == 1)
    return (
        postings.groupBy(*_SET_COLUMNS, large_set_member)
        .agg(sort_array(collect_list("member")).alias("members"))
        .withColumn("pick", explode(masks_by_size[F.size("members")]))
        .select(*_SET_COLUMNS, subset.alias("part"))
    )


def _with_superset_rank(subsets: DataFrame) -> DataFrame:
    """Pack each subset's source set into a ``holder`` struct that sorts the best target first."""
    return subsets.selectExpr(
        "group", "part", "struct(-size AS rank, set_id, mask) AS holder"
    )


def _match_enumerated_subsets(subsets: DataFrame) -> DataFrame:
    """Return the best superset (``holder``) of each set that equals an enumerated proper subset."""
    proper_subsets = _with_superset_rank(subsets.filter("size(part) < size"))
    best_supersets = proper_subsets.groupBy("group", "part").agg(
        F.min("holder").alias("holder")
    )
    return (
        subsets.filter("size(part) = size")
        .join(best_supersets, ["group", "part"])
        .select("set_id", "holder")
    )


def _candidate_pairs(subsets: DataFrame) -> DataFrame:
    """Pair each set with the medium and large sets that contain its rarest members."""
    singletons = subsets.filter("size > 1 AND size(part) = 1")
    member_counts = (
        singletons.filter(col("size") > SMALL_SET).groupBy("group", "part").count()
    )
    # This drops members found in no medium or large set; the mask or final count catches them.
    indexed_members = skew_join(singletons, member_counts, ["group", "part"])
    probes = (
        top_k(indexed_members, _SET_COLUMNS, ["count", "part"], 2, "rarity")
        .groupBy(*_SET_COLUMNS)
        .agg(
            expr("min_by(part, rarity) AS one"),
            flatten(collect_list("part")).alias("two"),
        )
        .filter("size(two) = 2")
        .selectExpr(
            *_SET_COLUMNS,
            "explode(array(one, if(size > 2, sort_array(two), NULL))) AS part",
        )
    )
    is_index_key = f"size > {SMALL_SET} AND size(part) = if(size > {MEDIUM_SET}, 1, 2)"
    return skew_join(
        _with_superset_rank(subsets.filter(is_index_key)), probes, ["group", "part"]
    )


def _contained(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the candidates whose ``holder`` is a proper superset of the set."""
    prefiltered = candidates.filter(
        "-holder.rank > size AND (mask & holder.mask) = mask"
    )
    superset_members = members.selectExpr("set_id AS holder_id", "member")
    return (
        skew_join(prefiltered, members.drop("group"), "set_id")
        .withColumn("holder_id", col("holder.set_id"))
        .join(superset_members, ["holder_id", "member"], "semi")
        .groupBy("set_id", "size", "holder")
        .count()
        .filter("count = size")
        .select("set_id", "holder")
    )
