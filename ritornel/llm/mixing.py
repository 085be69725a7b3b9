"""Mix sources to target weights by Poisson resampling, using only DataFrame functions.

A source's *rate* is the mean number of copies per document needed to reach its target share. Each
document's copy count is drawn from a Poisson distribution with that mean, by inverse transform
sampling on a hash of the document. Tasks need no coordination, and a retried task produces the same
result.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    create_map,
    exp,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from ritornel.llm.documents import unused_column_names
from ritornel.llm.steps import shuffle_partitions, repartition_for_explode
from ritornel.sources.scratch import materialize_with_metrics

# Above this many copies, a document's replication is split across multiple tasks.
_COPIES_PER_BLOCK = 256

Weights = Mapping[str | None, float]


def source_rates(
    docs: DataFrame,
    weights: Weights | None = None,
    temperature: float = 2,
    scale: float = 1,
    size: Column | None = None,
) -> DataFrame:
    """Compute the ``size``, ``target_share`` and sampling ``rate`` of each ``source``.

    ``size`` measures a document (text bytes by default), with a minimum of 1. The mix is ``scale``
    times the size of the corpus. ``weights`` are normalized over the sources present, and unlisted
    sources get zero weight. Without ``weights``, each source is weighted by its size to the power
    ``1 / temperature``, which upsamples small sources. A null source is treated like any other.
    """
    numeric_args = [scale, temperature, *(weights or {}).values()]
    if not temperature or not all(0 <= value < math.inf for value in numeric_args):
        raise ValueError(
            "Weights and scale must be finite and not negative, temperature positive."
        )
    doc_size = greatest(octet_length("text") if size is None else size, lit(1))
    weight = (
        F.pow("size", 1 / temperature) if weights is None else _lookup_weight(weights)
    )
    sources, totals = materialize_with_metrics(
        docs.groupBy("source")
        .agg(F.sum(doc_size).alias("size"))
        .withColumn("weight", weight),
        size=F.sum("size").cast("double"),
        weight=F.sum("weight"),
    )
    share = col("weight") / (totals["weight"] or 1)
    rate = share * (scale * (totals["size"] or 0)) / col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample each document at its source's rate and return the copies in random order.

    ``rates`` has one ``rate`` (mean copy count) per ``source``, as returned by ``source_rates``;
    unlisted sources are dropped. Adds a zero-based ``copy_index`` and the sort key ``shuffle_key``.
    Both depend only on the seed, id, text and rate. Rows with a null id or text are sampled as
    usual, and duplicate rows each produce the same copies. See ``documents`` for the handling of
    other columns, long texts and empty tables.
    """
    source_col, dist_col, hash_col, copies_col, block_col = unused_column_names(
        docs, "source", "law", "draw", "copies", "block"
    )
    cdfs, metrics = materialize_with_metrics(
        _poisson_cdfs(rates), top_rate=F.max("rate")
    )
    cdfs = cdfs.select(
        col("source").alias(source_col), struct("least", "cdf").alias(dist_col)
    )

    uniform = (shiftrightunsigned(hash_col, 12) + 0.5) / 2.0**52
    num_copies = col(dist_col).least + F.size(
        F.filter(col(dist_col).cdf, lambda prob: prob < uniform)
    )
    blocks = (
        docs.join(cdfs, col("source").eqNullSafe(col(source_col)))
        .withColumn(hash_col, xxhash64(lit(seed), "doc_id", "text"))
        .withColumn(copies_col, num_copies)
        .drop(source_col, dist_col)
        .withColumn(
            block_col, explode(_range(lit(0), col(copies_col), _COPIES_PER_BLOCK))
        )
    )
    if (metrics["top_rate"] or 0) > _COPIES_PER_BLOCK:
        blocks = repartition_for_explode(blocks, hash_col, block_col)
    block_end = least(col(block_col) + _COPIES_PER_BLOCK, copies_col)
    return _sort_by_shuffle_key(
        blocks.withColumn("copy_index", explode(_range(col(block_col), block_end)))
        .withColumn("shuffle_key", xxhash64(hash_col, "copy_index"))
        .drop(hash_col, copies_col, block_col)
    )


def _sort_by_shuffle_key(df: DataFrame) -> DataFrame:
    """Sort globally by ``shuffle_key``, using equal-width ranges since the hash is uniform.

    ``orderBy`` would read and replicate the whole corpus again just to sample its range bounds.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    high_bits = shiftright("shuffle_key", 32) + 2**31
    partition_id = shiftright(high_bits * num_partitions, 32).cast("int")
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def _lookup_weight(weights: Weights) -> Column:
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = create_map(
        *(lit(item) for entry in named_weights.items() for item in entry)
    )
    source_weight = try_element_at(
        weight_map.cast("map<string, double>"), col("source").cast("string")
    )
    null_source_weight = lit(float(weights.get(None, 0)))
    return when(isnull("source"), null_source_weight).otherwise(
        coalesce(source_weight, lit(0.0))
    )


def _poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Compute each source's Poisson ``cdf`` at ``least``, ``least + 1``, ... copies.

    The truncated tails have less probability than the smallest uniform sample. Each probability is
    derived from its ratio to the previous one, which avoids overflow and underflow at any rate.
    """
    half_width = "(10 * sqrt(rate) + 20)"
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("copies")
    log_ratio = expr("if(copies > least, ln(rate / copies), 0)")
    return (
        rates.selectExpr("source", "double(rate) AS rate")
        .filter("rate > 0")
        .selectExpr("*", f"greatest(floor(rate - {half_width}), 0) AS least")
        .selectExpr(
            "*", f"explode(sequence(least, ceil(rate + {half_width}))) AS copies"
        )
        .withColumn("mass", exp(F.sum(log_ratio).over(cumulative_window)))
        .withColumn(
            "level",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source", "rate", "least")
        .agg(sort_array(collect_list("level")).alias("cdf"))
    )


def _range(start: Column, stop: Column, step: int = 1) -> Column:
    """Return the sequence from ``start`` to ``stop`` (exclusive), or null if it is empty."""
    return when(start < stop, sequence(start, stop - 1, lit(step)))
