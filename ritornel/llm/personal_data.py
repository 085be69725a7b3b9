"""Detect personal data (PII) by format, then bootstrap further matches from context patterns.

Identifiers with a known format are the *seeds*. The surrounding words form *patterns*, and every
value in a pattern's slot is one of its *instances*; together they form a bipartite graph. A
pattern's confidence derives from its instances, and a trusted pattern propagates confidence to its
other instances, which in turn induce more patterns (Agichtein and Gravano, "Snowball", 2000; Pantel
and Pennacchiotti, "Espresso", 2006). For example, "call me at", learned from international numbers,
finds local ones, and "please contact", learned from addresses, finds handles and names.

Values are filtered by corpus-wide counts rather than by length or characters. A pattern is
*informative* only if trusted values fill a large enough share of its occurrences, which rules out
"the". A value that mostly occurs outside informative patterns, such as "us", is a generic word.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from ritornel.llm.contexts import count_pattern_occurrences
from ritornel.llm.documents import KEY, annotate, text_bytes
from ritornel.llm.identifiers import BASE_KINDS, LEARNED, SECRET
from ritornel.llm.mentions import (
    find_known_format_mentions,
    hash_instances,
    value_mentions,
)
from ritornel.llm.steps import settle
from ritornel.llm.tasks import apply_per_document
from ritornel.llm.words import complement_slices, merge_spans
from ritornel.operators.joins import skew_join
from ritornel.sources.scratch import materialize_with_count, release_materialized

_KINDS = [*BASE_KINDS, SECRET, LEARNED]

# Pseudocount added to each pattern's instance count, so rare patterns get low confidence.
_CONFIDENCE_SMOOTHING = 2

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, confidence: double>>"


class _Thresholds(NamedTuple):
    confidence: float
    pattern_share: float
    value_share: float


def find_personal_data(
    docs: DataFrame,
    known_values: DataFrame | None = None,
    min_confidence: float = 0.8,
    min_pattern_share: float = 0.1,
    min_value_share: float = 0.25,
) -> DataFrame:
    """Add ``personal_data``: the ``kind``, ``start``, ``end`` and ``confidence`` of each match.

    Offsets are in code points, with an exclusive end. Spans are sorted by start and then by kind:
    email, ip, card, phone, secret, learned. All but the last are detected by format and have
    confidence 1. A learned value is flagged wherever it occurs, unless it overlaps a known-format
    match. A pattern qualifies if trusted values fill at least ``min_pattern_share`` of its
    occurrences, and a value qualifies if at least ``min_value_share`` of its occurrences are in
    such patterns. ``known_values`` supplies extra seeds, such as account numbers, in a ``value``
    column. Each learning iteration scans the texts twice. A null or empty text has no spans. See
    ``documents`` for the handling of null ids, duplicate rows, other columns, long texts and empty
    tables.
    """
    format_mentions = find_known_format_mentions(docs)
    known_instances = (
        format_mentions.limit(0)
        if known_values is None
        else settle(hash_instances(known_values))
    )
    thresholds = _Thresholds(min_confidence, min_pattern_share, min_value_share)
    learned_mentions = _learn_mentions(
        docs, format_mentions, known_instances.select("instance", "head"), thresholds
    )
    kind_order = array_position(lit(_KINDS), col("kind"))
    span = struct("kind", "start", "end", "confidence").alias("span")
    spans_by_doc = (
        format_mentions.withColumn("confidence", lit(1.0))
        .unionByName(learned_mentions)
        .groupBy(*KEY)
        .agg(
            sort_array(collect_set(struct("start", kind_order, span))).span.alias(
                "spans"
            )
        )
    )

    def build_annotation(result: Column) -> Column:
        return struct(
            coalesce(result.spans, array().cast(_SPANS_TYPE)).alias("personal_data")
        )

    return annotate(docs, spans_by_doc, build_annotation)


def _learn_mentions(
    docs: DataFrame,
    format_mentions: DataFrame,
    known_instances: DataFrame,
    thresholds: _Thresholds,
) -> DataFrame:
    """Return the mentions of trusted values that have no known format, with their ``confidence``.

    Each iteration induces patterns from the trusted values, scans for matches of both the patterns
    and the values, and rescores the graph. It stops when there are no new hashes to search for.
    """
    seeds = format_mentions.select("instance").union(known_instances.select("instance"))
    trusted = seeds.distinct().withColumn("confidence", lit(1.0))
    candidates = format_mentions.limit(0)
    pattern_counts = seeds.limit(0).selectExpr("0L AS pattern", "0L AS uses")
    search_hashes = known_instances.select(explode(array("instance", "head"))).dropna()
    num_hashes = 0
    while True:
        learned_mentions = skew_join(candidates, trusted, "instance")
        trusted_mentions = format_mentions.union(learned_mentions.drop("confidence"))
        informative_patterns, pattern_counts = _find_informative_patterns(
            docs, trusted_mentions, pattern_counts, thresholds
        )
        value_hashes = learned_mentions.select(explode(array("instance", "head")))
        prev_num_hashes = num_hashes
        search_hashes, num_hashes = materialize_with_count(
            search_hashes.union(informative_patterns).union(value_hashes).distinct()
        )
        if num_hashes == prev_num_hashes:
            return learned_mentions
        release_materialized(candidates, trusted)
        candidates = value_mentions(docs, search_hashes)
        edges = _match_patterns(format_mentions.union(candidates), informative_patterns)
        generic_values = _find_generic_values(
            candidates, informative_patterns, thresholds.value_share
        )
        trusted = bootstrap_instances(
            edges, seeds, thresholds.confidence, generic_values
        )


def _find_informative_patterns(
    docs: DataFrame,
    trusted_mentions: DataFrame,
    uses: DataFrame,
    thresholds: _Thresholds,
) -> tuple[DataFrame, DataFrame]:
    """Return the mentions' informative patterns, and ``uses`` with counts for new patterns added."""
    pattern_stats = settle(
        trusted_mentions.select(explode("patterns").alias("pattern"), "instance")
        .groupBy("pattern")
        .agg(count("*").alias("num_filled"), count_distinct("instance").alias("size"))
        .filter(_can_reach_confidence("size", thresholds.confidence))
    )
    new_patterns = pattern_stats.join(uses, "pattern", "anti")
    if not new_patterns.isEmpty():
        uses = uses.union(count_pattern_occurrences(docs, new_patterns))
    is_informative = col("num_filled") >= thresholds.pattern_share * col("uses")
    return (
        settle(
            pattern_stats.join(uses, "pattern").filter(is_informative).select("pattern")
        ),
        uses,
    )


def _match_patterns(mentions: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return one row per mention and ``pattern``, restricted to the given patterns."""
    exploded = mentions.withColumn("pattern", explode("patterns"))
    return skew_join(exploded, patterns, "pattern", "semi")


def _find_generic_values(
    candidates: DataFrame, informative_patterns: DataFrame, min_share: float
) -> DataFrame:
    """Return instances with less than ``min_share`` of their mentions in informative patterns."""

    def count_mentions(mentions: DataFrame, count_col: str) -> DataFrame:
        return mentions.groupBy("instance").agg(
            count_distinct(*KEY, "start").alias(count_col)
        )

    counts = count_mentions(candidates, "total").join(
        count_mentions(_match_patterns(candidates, informative_patterns), "inside"),
        "instance",
    )
    return counts.filter(col("inside") < min_share * col("total")).select("instance")


def bootstrap_instances(
    edges: DataFrame,
    seeds: DataFrame,
    min_confidence: float,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Propagate confidence from the seeds over ``(pattern, instance)`` edges.

    Returns each trusted ``instance`` with its ``confidence``. A pattern's confidence is the
    smoothed mean over its distinct instances, so duplicate documents have no effect. An instance is
    accepted with the confidence of its best pattern once that reaches ``min_confidence``, so
    confidence decays with distance from the seeds. Iteration stops when no new instance is
    accepted. An ``excluded`` instance counts against its patterns and is trusted only as a seed.
    """
    edges = settle(edges.select("pattern", "instance").distinct())
    pattern_sizes = edges.groupBy("pattern").agg(count("*").alias("size"))
    candidate_patterns = pattern_sizes.filter(
        _can_reach_confidence("size", min_confidence)
    )
    graph = settle(skew_join(edges, candidate_patterns, "pattern"))
    eligible_edges = (
        graph
        if excluded is None
        else settle(skew_join(graph, excluded, "instance", "anti"))
    )
    trusted, num_trusted = materialize_with_count(
        seeds.distinct().withColumn("confidence", lit(1.0))
    )
    prev_num_trusted = 0
    while num_trusted > prev_num_trusted:
        trusted_patterns = (
            skew_join(graph, trusted, "instance")
            .groupBy("pattern")
            .agg(
                F.round(
                    F.sum("confidence") / (F.max("size") + _CONFIDENCE_SMOOTHING), 9
                ).alias("offered")
            )
            .filter(col("offered") >= min_confidence)
        )
        next_trusted = (
            skew_join(eligible_edges, trusted_patterns, "pattern")
            .unionByName(trusted, allowMissingColumns=True)
            .groupBy("instance")
            .agg(coalesce(F.max("confidence"), F.max("offered")).alias("confidence"))
        )
        prev_trusted = trusted
        prev_num_trusted = num_trusted
        trusted, num_trusted = materialize_with_count(next_trusted)
        release_materialized(prev_trusted)
    release_materialized(edges, graph, eligible_edges)
    return trusted


def redact(annotated_docs: DataFrame, placeholder: str = "[redacted]") -> DataFrame:
    """Replace each merged ``find_personal_data`` span with ``placeholder``, preserving nulls."""

    def redact_text(text: bytes, starts, ends) -> tuple[str]:
        decoded = text.decode(errors="replace")
        retained_slices = complement_slices(merge_spans(starts, ends))
        return (placeholder.join(decoded[segment] for segment in retained_slices),)

    span_bounds = col("personal_data.start"), col("personal_data.end")
    redacted = apply_per_document(
        annotated_docs.sparkSession,
        redact_text,
        "text string",
        text_bytes(),
        *span_bounds
    )
    return annotated_docs.withColumn("text", when(isnotnull("text"), redacted.text))


def _can_reach_confidence(size: str, min_confidence: float) -> Column:
    """Check whether a pattern with this many instances would be trusted if all were seeds."""
    return col(size) / (col(size) + _CONFIDENCE_SMOOTHING) >= min_confidence
