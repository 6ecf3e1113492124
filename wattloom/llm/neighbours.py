"""Approximate nearest neighbours: one small-world graph per shard, searched by blocks of queries, then merged."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from wattloom.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64
from wattloom.llm.frames import materialize
from wattloom.llm.small_world import NO_NODE, SmallWorld
from wattloom.llm.vectors import as_matrix, prepare_embeddings

SHARD_SCHEMA = (
    "shard int, ids array<long>, id_offsets array<long>, vectors array<double>,"
    " layer_sizes array<int>, neighbours array<int>"
)


@dataclass(frozen=True)
class NeighbourIndex:
    """A sharded index. ``shards`` has one row per graph and can be written as Parquet and read back into a new index.

    Each row is megabytes in size, so read it with a small ``spark.sql.parquet.columnarReaderBatchSize``.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        shard_rows: int = 8192,
        degree: int = 16,
        n_candidates: int = 64,
    ) -> "NeighbourIndex":
        """Index every usable vector. Shards are hash-partitioned by id, so clustered vectors do not cause skew.

        Identical vectors in a shard share a node. Vectors that are null, zero, or have null or non-finite components
        are dropped, as are rows with a null id. Ids are deduplicated by keeping the greatest vector. Shorter
        vectors are zero-padded. Other columns are ignored, and empty input returns an empty index.
        """
        if degree < 2:
            raise ValueError("a node needs at least two links")
        partitioned = _partition_embeddings(embeddings, "shard", shard_rows)
        graphs = partitioned.groupBy("shard").applyInArrow(
            lambda shard: _build_shard_index(shard, degree, n_candidates), SHARD_SCHEMA
        )
        return cls(materialize(graphs).rows)

    def search(
        self, queries: DataFrame, k: int = 10, beam: int = 128, block_rows: int = 1024
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours for each query, excluding the query's own id.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the Euclidean distance between the
        original vectors in double precision. Ties go to the smaller id. Queries follow the input rules of ``build``.
        Every query block is searched against every shard, and each search emits only its top ``k`` per query.
        """
        n_shards = self.shards.agg(zeroifnull(F.max("shard")) + 1).first()[0]
        blocks = _partition_embeddings(queries, "block", block_rows).groupBy("block")
        blocks = blocks.agg(
            collect_list(struct("vec_id", "embedding")).alias("queries")
        )
        block_shard_pairs = blocks.withColumn(
            "shard", explode(sequence(lit(0), lit(n_shards - 1)))
        )
        block_shard_pairs, shards = (
            df.repartitionById(n_shards, "shard")
            for df in (block_shard_pairs, self.shards)
        )
        block_shard_pairs = block_shard_pairs.join(shards.hint("shuffle_hash"), "shard")
        search_fn = partial(_search_shards, k=k, beam=max(beam, k + 1))
        candidates = block_shard_pairs.mapInArrow(
            search_fn, "query_id long, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)


def _partition_embeddings(
    embeddings: DataFrame, partition_col: str, rows_per_partition: int
) -> DataFrame:
    """Hash-partition the usable vectors by id into partitions of about ``rows_per_partition`` rows."""
    vectors = prepare_embeddings(embeddings).where("is_usable").drop("is_usable")
    n_partitions = max(1, -(-vectors.count() // rows_per_partition))
    return vectors.withColumn(
        partition_col, pmod(xxhash64("vec_id"), n_partitions).cast("int")
    ).repartitionById(n_partitions, partition_col)


def _build_shard_index(shard: pa.Table, degree: int, n_candidates: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    embeddings = shard["embedding"].combine_chunks()
    matrix = as_matrix(embeddings, pc.max(embeddings.value_lengths()).as_py())
    _, unique_indices, inverse_indices = np.unique(
        matrix, axis=0, return_index=True, return_inverse=True
    )
    insertion_order = np.argsort(splitmix64(ids[unique_indices].astype(np.uint64)))
    node_indices = np.argsort(insertion_order)[inverse_indices]
    graph = SmallWorld.build(
        matrix[unique_indices[insertion_order]], degree, n_candidates
    )
    arrays = {
        "ids": ids[np.argsort(node_indices, kind="stable")],
        "id_offsets": lengths_to_offsets(np.bincount(node_indices)),
        "vectors": graph.vectors.reshape(-1),
        "layer_sizes": graph.layer_sizes,
        "neighbours": graph.neighbours,
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    return pa.table({"shard": shard["shard"][:1]} | list_columns)


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int, beam: int
) -> Iterator[pa.RecordBatch]:
    for pair in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        ids, id_offsets, vectors, layer_sizes, neighbours = (
            pair[name].flatten().to_numpy()
            for name in ("ids", "id_offsets", "vectors", "layer_sizes", "neighbours")
        )
        query_ids, queries = pair["queries"].flatten().flatten()
        vectors = vectors.reshape(layer_sizes[0], -1)
        n_dims = max(vectors.shape[1], pc.max(queries.value_lengths()).as_py())
        graph = SmallWorld(
            np.pad(vectors, ((0, 0), (0, n_dims - vectors.shape[1]))),
            layer_sizes,
            neighbours,
        )
        nodes, distances = graph.search(as_matrix(queries, n_dims), beam)

        # Only a node's k smallest ids can reach the top k. Take one extra in case the query's own id is among them.
        query_indices, slots = np.nonzero(nodes != NO_NODE)
        counts = np.minimum(np.diff(id_offsets)[nodes[query_indices, slots]], k + 1)
        candidates = pa.record_batch(
            {
                "query_id": query_ids.take(np.repeat(query_indices, counts)),
                "vec_id": ids[
                    concat_ranges(id_offsets[nodes[query_indices, slots]], counts)
                ],
                "score": np.repeat(np.sqrt(distances[query_indices, slots]), counts),
            }
        )
        candidates = candidates.filter(
            pc.not_equal(candidates["query_id"], candidates["vec_id"])
        )
        candidates = candidates.sort_by(
            [(name, "ascending") for name in ("query_id", "score", "vec_id")]
        )
        sorted_query_ids = candidates["query_id"].to_numpy()
        yield candidates.filter(
            np.arange(len(candidates))
            - np.searchsorted(sorted_query_ids, sorted_query_ids)
            < k
        )
