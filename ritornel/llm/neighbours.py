"""Approximate nearest neighbour search by Euclidean distance, over sharded robust-pruned graphs.

Vectors are hash-partitioned by id, so shards stay balanced however the vectors cluster. Each shard
builds its own graph. During a search, each task loads one shard once and streams packed query
blocks through it; Spark then selects the top k results per query. Every query searches every shard,
so shards are made as large as task memory allows.

Both input tables have ``vec_id`` and ``embedding``. A row is skipped if its id is null, or if its
vector is null, empty, all zero, or contains a null or non-finite value. Rows are deduplicated by
id, keeping the vector that sorts first. Only vectors of the same dimension are compared, and other
columns are ignored. A search with no queries or an empty index returns no rows.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from ritornel.llm.pruned_graph import (
    NO_NEIGHBOUR,
    GraphSettings,
    beam_search,
    build_graph,
)
from ritornel.llm.steps import settle
from ritornel.llm.tasks import Batches, map_batches, run_start_mask
from ritornel.operators.frames import union_all
from ritornel.operators.ranking import top_k
from ritornel.sources.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    release_materialized,
)

# Stored size of a shard's vectors and edges. Building or searching it takes about 6x this memory.
SHARD_BYTES = 64 << 20

# A table with fewer full shards than cores is still parallelized, in shards of this many rows.
_MIN_ROWS_PER_TASK = 8192

# Shards above this node count need a wider beam for the same recall. The beam grows with shard
# size by this exponent for unstructured vectors, which are the worst case.
_PLAIN_BEAM_NODES, _BEAM_GROWTH = 8192, 0.75

_SHARD_KEY = ["dimensions", "shard"]
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Build a vector index in shards of up to ``shard_bytes``. It can be stored as Parquet.

    The index has one row per ``node`` of each shard's graph, with its ``embedding``, its
    ``neighbours`` and the sorted ``vec_ids`` of the shard's rows that share this exact vector.
    """
    stored_bytes = F.sum(4 * (col("dimensions") + settings.degree))
    valid_vectors, metrics = materialize_with_metrics(
        _filter_valid_vectors(vectors), count=count("*"), bytes=stored_bytes
    )
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    min_shards = min(num_cores, metrics["count"] // _MIN_ROWS_PER_TASK + 1)
    num_shards = max(ceil((metrics["bytes"] or 0) / shard_bytes), min_shards)
    embedding_type = valid_vectors.schema["embedding"].dataType.simpleString()
    index = settle(
        map_batches(
            _by_shard(
                valid_vectors.withColumn("shard", _hash_partition_id(num_shards)),
                num_shards,
            ),
            partial(_build_shards, settings),
            f"dimensions int, shard int, embedding {embedding_type}, node int, "
            "neighbours array<int>, vec_ids array<long>",
        )
    )
    release_materialized(valid_vectors)
    return index


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int = 100,
    block_size: int = 1024,
) -> DataFrame:
    """Find each query's ``k`` approximate nearest neighbours, excluding its own id.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the exact distance in
    double precision. Ties are broken by ascending id, and a query with fewer than ``k`` candidates
    returns them all. A wider ``beam`` improves recall, and is widened further for large shards.
    ``block_size`` only controls how many queries are packed into one row. The index is shuffled
    once for all queries.
    """
    valid_queries, num_queries = materialize_with_count(_filter_valid_vectors(queries))
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    query_blocks = (
        valid_queries.groupBy(
            "dimensions", _hash_partition_id(num_queries // block_size + 1)
        )
        .agg(collect_list(struct("vec_id", "embedding")).alias("block"))
        .selectExpr(
            "dimensions",
            "block.vec_id AS vec_ids",
            "flatten(block.embedding) AS targets",
        )
        .withColumn("shard", explode(sequence(lit(0), lit(num_shards - 1))))
    )
    index_and_queries = union_all([index, query_blocks]).withColumn(
        "is_block", isnull("node")
    )
    candidates = map_batches(
        _by_shard(index_and_queries, num_shards, "is_block"),
        partial(_search_shards, k, max(beam, k + 1)),
        "query_id long, vec_id long, score double",
    )
    nearest = top_k(candidates, ["query_id"], ["score", "vec_id"], k, "rank")
    return nearest.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .filter("forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", size("embedding"))
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _by_shard(rows: DataFrame, num_shards: int, *order: str) -> DataFrame:
    return rows.repartitionById(num_shards, "shard").sortWithinPartitions(
        *_SHARD_KEY, *order
    )


def _group_batches(
    batches: Batches, *key: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Lazily group sorted batches by ``key``, yielding each key value with its batch slices."""

    def split_by_key() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            starts = np.flatnonzero(run_start_mask(*batch.select(key).columns))
            for start, end in pairwise([*starts, batch.num_rows]):
                yield tuple(batch[name][start].as_py() for name in key), batch[
                    start:end
                ]

    return (
        (value, map(itemgetter(1), group))
        for value, group in groupby(split_by_key(), itemgetter(0))
    )


def _build_shards(settings: GraphSettings, batches: Batches) -> Batches:
    for _, shard_batches in _group_batches(batches, *_SHARD_KEY):
        yield from _build_shard(
            pa.Table.from_batches(shard_batches), settings
        ).to_batches()


def _search_shards(k: int, beam: int, batches: Batches) -> Batches:
    graphs = {}
    for (*shard_key, is_query_block), group in _group_batches(
        batches, *_SHARD_KEY, "is_block"
    ):
        if not is_query_block:
            graphs = {
                tuple(shard_key): _ShardGraph(pa.Table.from_batches(group), k, beam)
            }
        elif graph := graphs.get(tuple(shard_key)):
            for query_blocks in group:
                yield from map(
                    graph.search, query_blocks["vec_ids"], query_blocks["targets"]
                )


def _build_shard(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    shard = shard.sort_by("vec_id")
    unique_vectors, first_indices, inverse_indices = np.unique(
        _embedding_matrix(shard), axis=0, return_index=True, return_inverse=True
    )
    points = _VectorScaler(unique_vectors).apply(unique_vectors)
    order = np.random.default_rng(0).permutation(len(points))
    entry_point = np.linalg.norm(points[order] - points.mean(axis=0), axis=1).argmin()
    order[[0, entry_point]] = order[[entry_point, 0]]
    graph = build_graph(points[order], settings).astype(np.int32)

    node_ids = np.argsort(order)[inverse_indices]
    vec_ids = shard["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")]
    offsets = np.append(0, np.cumsum(np.bincount(node_ids)))
    return (
        shard.select([*_SHARD_KEY, "embedding"])
        .take(first_indices[order])
        .append_column("node", pa.array(np.arange(len(order), dtype=np.int32)))
        .append_column("neighbours", pa.array(list(graph)))
        .append_column("vec_ids", pa.ListArray.from_arrays(offsets, vec_ids))
    )


class _ShardGraph:
    """In-memory graph of one shard, reusable across searches."""

    def __init__(self, shard: pa.Table, k: int, beam: int):
        shard = shard.sort_by("node")
        beam_factor = max(shard.num_rows / _PLAIN_BEAM_NODES, 1) ** _BEAM_GROWTH
        self._k = k
        self._beam = round(beam * beam_factor)
        self._vectors = _embedding_matrix(shard)
        self._scale = _VectorScaler(self._vectors)
        self._points = self._scale.apply(self._vectors)
        self._edges = _flatten_to_numpy(shard["neighbours"]).reshape(shard.num_rows, -1)
        self._first_ids = pc.list_slice(shard["vec_ids"], 0, k + 1).to_pylist()

    def search(
        self, query_ids: pa.ListScalar, packed_vectors: pa.ListScalar
    ) -> pa.RecordBatch:
        """Run beam search in single precision, then rerank all candidates by exact distance."""
        query_vectors = (
            packed_vectors.values.to_numpy()
            .astype(np.float64)
            .reshape(len(query_ids), -1)
        )
        candidates = beam_search(
            self._points, self._edges, self._scale.apply(query_vectors), self._beam
        )
        results = []
        for query_id, query_vector, nodes in zip(
            query_ids.as_py(), query_vectors, candidates
        ):
            nodes = nodes[nodes != NO_NEIGHBOUR]
            scores = np.linalg.norm(self._vectors[nodes] - query_vector, axis=1)
            hits = sorted(
                (score, vec_id)
                for score, node in zip(scores.tolist(), nodes.tolist())
                for vec_id in self._first_ids[node]
                if vec_id != query_id
            )
            results += [(query_id, vec_id, score) for score, vec_id in hits[: self._k]]
        return pa.RecordBatch.from_struct_array(
            pa.array(results, pa.struct(_RESULT_SCHEMA))
        )


class _VectorScaler:
    """Centres and uniformly scales vectors so typical distances in the fitted set are near 1."""

    def __init__(self, vectors: np.ndarray):
        self._centre = np.median(vectors, axis=0)
        self._unit = np.median(np.abs(vectors - self._centre).max(axis=1)) or 1

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Return scaled float32 vectors, clipping outliers so sums of squares cannot overflow."""
        return (
            ((vectors - self._centre) / self._unit).clip(-1e15, 1e15).astype(np.float32)
        )


def _embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        _flatten_to_numpy(rows["embedding"])
        .astype(np.float64)
        .reshape(rows.num_rows, -1)
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()
