"""Tests comparing distributed operators with brute-force reference implementations."""

from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql.functions import desc_nulls_last

from ritornel.operators import containment, merging, ranking
from ritornel.operators.components import connected_components
from ritornel.operators.containment import find_largest_supersets
from ritornel.operators.joins import skew_join
from ritornel.operators.similarity import one_edit_edges, similar_sets
from tests.comparison import assert_same_rows, collect_sorted_rows


def reference_connected_components(edges) -> dict:
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture
def scored(spark):
    """Return a skewed DataFrame with many ties and some nulls, and each group's IDs in rank order."""
    rng = Random(1)
    rows = [
        (row_id, rng.choice("aaaabc"), rng.choice([None, 0, 0, 0, rng.randrange(50)]))
        for row_id in range(600)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))
    ids_by_group = {
        group: [row[0] for row in sorted_rows if row[1] == group] for group in "abc"
    }
    return spark.createDataFrame(rows, "id long, g string, value long"), ids_by_group


def test_ranks_are_exact_across_partitions(scored, spread_out):
    df, ids_by_group = scored
    ranked = ranking.rank_in_groups(df, ["g"], [desc_nulls_last("value"), "id"], "rank")
    assert len(ranked.inputFiles()) > 6
    expected = [
        (i, n, len(ids))
        for ids in ids_by_group.values()
        for n, i in enumerate(ids, start=1)
    ]
    assert_same_rows(ranked.select("id", "rank", "group_size"), expected)


def test_running_totals_are_exact_across_partitions(scored, spread_out):
    df, ids_by_group = scored
    totals = ranking.running_total(df, ["g"], [desc_nulls_last("value"), "id"], "id")
    expected = [
        (i, t, sum(ids))
        for ids in ids_by_group.values()
        for i, t in zip(ids, accumulate(ids))
    ]
    assert_same_rows(totals.select("id", "running_total", "group_total"), expected)


@pytest.mark.parametrize("threshold", ["1000", "5"])
def test_top_k_is_independent_of_window_group_limit_threshold(
    scored, configure, threshold
):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    df, ids_by_group = scored
    top_rows = ranking.top_k(df, ["g"], [desc_nulls_last("value"), "id"], 20, "rank")
    assert top_rows.dtypes == [*df.dtypes, ("rank", "int")]
    expected = [
        (i, n) for ids in ids_by_group.values() for n, i in enumerate(ids[:20], start=1)
    ]
    assert_same_rows(top_rows.select("id", "rank"), expected)


def test_new_ids_are_contiguous_and_ordered_regardless_of_partitioning(
    spark, spread_out
):
    numbered, last_id = ranking.number_rows(
        spark.range(500).repartition(7), ["id"], "n", after=2**40
    )
    assert collect_sorted_rows(numbered) == [
        (row_id, 2**40 + row_id + 1) for row_id in range(500)
    ]
    assert last_id == 2**40 + 500
    assert ranking.number_rows(spark.range(0), ["id"], "n", after=9)[1] == 9


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_regular_join(spark, how):
    left = spark.sql("FROM VALUES (1, 'a'), (1, 'b'), (2, 'c'), (NULL, 'd') t(k, x)")
    right = spark.sql("FROM VALUES (1, 'p'), (1, 'q'), (3, 'r'), (NULL, 's') t(k, y)")
    assert collect_sorted_rows(skew_join(left, right, "k", how)) == collect_sorted_rows(
        left.join(right, "k", how)
    )


def test_chained_mappings_resolve_to_final_survivor(spark):
    first = spark.sql("FROM VALUES (5, 3), (6, 4) t(old_id, new_id)")
    second = spark.sql("FROM VALUES (3, 1) t(old_id, new_id)")
    assert collect_sorted_rows(merging.chain_mappings(first, second)) == [
        (3, 1),
        (5, 1),
        (6, 4),
    ]


def test_sets_map_to_largest_superset(spark, spread_out):
    rng = Random(2)
    sets = {
        set_id: (rng.choice([1, 1, 2]), set(rng.sample(range(14), rng.randint(1, 5))))
        for set_id in range(300)
    }
    sets[300] = (2, set(range(3, 400)))
    for size in (6, 7, 20, 32, 33, 50):
        superset = rng.sample(range(60), size)
        for subset_size in (1, 2, 3, size // 2, size - 1, size):
            sets[len(sets)] = (3, set(rng.sample(superset, subset_size)))
            sets[len(sets)] = (
                3,
                {rng.randrange(70), *rng.sample(superset, subset_size - 1)},
            )
    rows = [
        (group, set_id, member)
        for set_id, (group, elements) in sets.items()
        for member in elements
    ]

    def find_superset_id(group, elements):
        superset_ids = (
            n for n, (g, members) in sets.items() if g == group and elements <= members
        )
        return min(superset_ids, key=lambda set_id: (-len(sets[set_id][1]), set_id))

    members = spark.createDataFrame(rows, "g long, s long, m long")
    expected = [
        (n, find_superset_id(*entry))
        for n, entry in sets.items()
        if find_superset_id(*entry) != n
    ]
    assert_same_rows(find_largest_supersets(members, "g", "s", "m"), expected)


def test_superset_candidates_are_bounded_by_set_count_in_large_group(
    spark, monkeypatch
):
    original_contained = containment._contained
    candidate_counts = []

    def contained_spy(candidates, members):
        candidate_counts.append(candidates.count())
        return original_contained(candidates, members)

    monkeypatch.setattr(containment, "_contained", contained_spy)
    member_positions = spark.range(20_000).selectExpr(
        "id AS s", "explode(sequence(0, if(id % 100 = 0, 19, 1 + id % 3))) AS seat"
    )
    members = member_positions.selectExpr(
        "1 AS g", "s", "pmod(hash(s, seat), 200) AS m"
    ).distinct()
    assert not find_largest_supersets(
        members.filter("s % 100 > 0"), "g", "s", "m"
    ).isEmpty()
    find_largest_supersets(members, "g", "s", "m")
    assert candidate_counts[0] == 0 and candidate_counts[1] < 20_000


def test_groups_with_uniform_set_size_skip_subset_enumeration_but_merge_duplicates(
    spark, monkeypatch
):
    original_parts = containment._parts
    enumerated_set_ids = set()

    def parts_spy(postings):
        enumerated_set_ids.update(row.set_id for row in postings.collect())
        return original_parts(postings)

    monkeypatch.setattr(containment, "_parts", parts_spy)
    sets = [(1, "abc"), (1, "abc"), (1, "abd"), (2, "abcde"), (3, "ab"), (3, "abc")]
    rows = [
        (group, n, member)
        for n, (group, members) in enumerate(sets)
        for member in members
    ]
    members = spark.createDataFrame(rows, "g long, s long, m string")
    assert_same_rows(find_largest_supersets(members, "g", "s", "m"), [(1, 0), (4, 5)])
    assert enumerated_set_ids == {4, 5}


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = Random(3)
    chain_edges = [(node, node + 1) for node in range(-100, 200)]
    star_edges = [(1500, leaf) for leaf in range(1000, 1400)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(200)
    ]
    edges = chain_edges + star_edges + random_edges + chain_edges[:5]
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(collect_sorted_rows(actual)) == reference_connected_components(edges)


def test_one_edit_edges_yield_same_components_as_pairwise_comparison(spark):
    rng = Random(4)
    texts = sorted(
        {"".join(rng.choices("ab 𝄞", k=rng.randint(4, 7))) for _ in range(300)}
    )

    def is_one_edit_apart(left, right):
        if len(left) == len(right):
            return sum(x != y for x, y in zip(left, right)) == 1
        shorter, longer = sorted([left, right], key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rows = list(enumerate(texts))
    pairs = [
        (a, b) for (a, x), (b, y) in combinations(rows, 2) if is_one_edit_apart(x, y)
    ]
    edges = collect_sorted_rows(
        one_edit_edges(spark.createDataFrame(rows, "id long, text string"))
    )
    assert pairs and reference_connected_components(
        edges
    ) == reference_connected_components(pairs)


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_similar_sets_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = Random(5)
    base_sets = [rng.sample(range(60), size) for size in [*range(14), 25, 40]]
    variants = (
        frozenset(
            base_set[rng.randrange(3) :] + rng.sample(range(60), rng.randrange(3))
        )
        for base_set in base_sets * 12
    )
    sets = list(enumerate(dict.fromkeys(variants)))
    rows = [(set_id, [f"w{token}" for token in tokens]) for set_id, tokens in sets]
    similarities = (
        (a, b, len(x & y) / len(x | y)) for (a, x), (b, y) in combinations(sets, 2)
    )
    expected = [pair for pair in similarities if pair[2] >= threshold]
    assert len(expected) > 100
    actual = similar_sets(
        spark.createDataFrame(rows, "id long, tokens array<string>"), threshold
    )
    assert_same_rows(actual, expected)
