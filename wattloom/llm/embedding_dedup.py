"""Near-duplicate embedding detection using a product-quantised inverted index and exact cosine verification."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, expr, lit, pmod, xxhash64

from wattloom.llm.arrays import lengths_to_offsets
from wattloom.llm.components import connected_components, find_min_reachable_ids
from wattloom.llm.frames import (
    StageFn,
    hash_sample,
    broadcast_if_small,
    staging,
    materialize,
)
from wattloom.llm.quantiser import MATMUL_BATCH_ROWS, Quantiser, normalize_rows
from wattloom.llm.vectors import to_list_array, as_matrix, prepare_embeddings
from wattloom.sources.parquet import WriteResult

SAMPLE_ROWS_PER_LIST = 16
LINKS_SCHEMA = "vec_id long, reaches long, partners long"


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.95,
    reach: float = 1.0,
    sample_size: int = 32_768,
    subspace_width: int = 8,
    chunk_rows: int = 2048,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold`` into connected components.

    The result has one row per vector: ``vec_id``, ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the smallest id in the component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    The quantiser is fitted on at most ``sample_size`` vectors; all vectors are indexed and queried. Identical vectors
    are indexed once. A query probes every inverted list with a nearby boundary, with no cap on the number of probes.
    The default ``reach`` of 1 is guaranteed to find every link. Smaller values probe fewer lists and can miss links
    outside dense clusters, especially when the vectors span few dimensions. Large lists are split into chunks of
    ``chunk_rows``, and each task emits one row per vector rather than one per pair.

    Vectors that are null, zero, or contain null or non-finite components have no links. Shorter vectors are
    zero-padded. Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest vector.
    Other columns are ignored, and empty input produces an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    with staging(embeddings.sparkSession) as stage:
        vectors = prepare_embeddings(embeddings)
        usable = vectors.where("is_usable").withColumns(
            {
                "high": xxhash64(lit(1), "embedding"),
                "low": xxhash64(lit(2), "embedding"),
            }
        )
        unique_vectors = usable.groupBy("high", "low", "embedding")
        unique_vectors = unique_vectors.agg(
            F.min("vec_id").alias("vec_id"), count("*").alias("copies")
        )
        unique_vectors = stage(unique_vectors, width="max(size(embedding))")
        if unique_vectors.count:
            quantiser = _fit_quantiser(unique_vectors, sample_size, subspace_width)
            links = _find_links(
                unique_vectors.rows, quantiser, threshold, reach, chunk_rows, stage
            )
        else:
            links = embeddings.sparkSession.createDataFrame([], LINKS_SCHEMA)

        parents = connected_components(
            links.select("vec_id", "reaches"), stage
        ).withColumnRenamed("node", "vec_id")
        components = (
            unique_vectors.rows.join(
                links.groupBy("vec_id").agg(F.sum("partners").alias("partners")),
                "vec_id",
                "left",
            )
            .join(parents, "vec_id", "left")
            .selectExpr(
                "high",
                "low",
                "copies - 1 + zeroifnull(partners) n_links",
                "nvl(parent, vec_id) component_id",
            )
        )
        linked = usable.join(components, ["high", "low"]).select(
            "vec_id", "n_links", "component_id"
        )
        unusable = vectors.where("NOT is_usable").selectExpr("vec_id", "0L", "vec_id")
        return materialize(
            linked.union(unusable).withColumn("kept", expr("vec_id = component_id"))
        ).rows


def _fit_quantiser(
    unique_vectors: WriteResult, sample_size: int, subspace_width: int
) -> Quantiser:
    sample = (
        hash_sample(unique_vectors.rows.select("embedding"), sample_size)
        .toArrow()[0]
        .combine_chunks()
    )
    n_lists = max(
        1, min(math.isqrt(unique_vectors.count), len(sample) // SAMPLE_ROWS_PER_LIST)
    )
    return Quantiser.fit(
        normalize_rows(as_matrix(sample, unique_vectors.figures["width"])),
        n_lists,
        subspace_width,
    )


def _find_links(
    unique_vectors: DataFrame,
    quantiser: Quantiser,
    threshold: float,
    reach: float,
    chunk_rows: int,
    stage: StageFn,
) -> DataFrame:
    """Return rows of ``vec_id``, a reachable id (``reaches``) and a partial link count (``partners``)."""
    radius = math.sqrt(2 - 2 * threshold)
    unique_vectors = unique_vectors.select("vec_id", "copies", "embedding")
    schema = f"{unique_vectors.schema.toDDL()}, home long, probes array<long>, codes array<tinyint>, error double"
    index = stage(
        unique_vectors.mapInArrow(
            partial(_index_batches, quantiser, radius, reach), schema
        )
    ).rows

    members = index.withColumns({"list": col("home"), "is_query": lit(False)})
    queries = index.selectExpr(
        "vec_id",
        "copies",
        "embedding",
        "home",
        "explode(probes) AS list",
        "true AS is_query",
    )
    chunk_counts = queries.groupBy("list").agg(
        ceil(count_if(col("list") == col("home")) / chunk_rows).alias("member_parts"),
        ceil(count("*") / chunk_rows).alias("query_parts"),
    )
    chunk_counts = broadcast_if_small(stage(chunk_counts.where("member_parts > 0")))

    def to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Hash each row to one chunk of its side and replicate it across all chunks of the list's other side."""
        df = df.join(chunk_counts, "list").withColumn(
            f"{side}_part", pmod(xxhash64("vec_id"), f"{side}_parts")
        )
        return df.withColumn(
            f"{other_side}_part", expr(f"explode(sequence(0, {other_side}_parts - 1))")
        )

    tiles = to_tiles(members, "member", "query").unionByName(
        to_tiles(queries, "query", "member"), allowMissingColumns=True
    )
    tiles = tiles.drop("member_parts", "query_parts").groupBy(
        "list", "member_part", "query_part"
    )
    return stage(
        tiles.applyInArrow(
            lambda tile: _search_tile(tile, quantiser, threshold, radius), LINKS_SCHEMA
        )
    ).rows


def _to_unit_vectors(embeddings: pa.Array, quantiser: Quantiser) -> np.ndarray:
    return normalize_rows(as_matrix(embeddings, quantiser.centroids.shape[1]))


def _index_batches(
    quantiser: Quantiser, radius: float, reach: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for start in range(0, len(input_batch), MATMUL_BATCH_ROWS):
            batch = input_batch[start : start + MATMUL_BATCH_ROWS]
            unit_vectors = _to_unit_vectors(batch["embedding"], quantiser)
            list_ids, probe_mask = quantiser.probes(unit_vectors, radius, reach)
            codes, errors = quantiser.encode(unit_vectors, list_ids)
            probes = pa.ListArray.from_arrays(
                lengths_to_offsets(probe_mask.sum(axis=1)), np.nonzero(probe_mask)[1]
            )
            columns = [
                *batch.columns,
                list_ids,
                probes,
                to_list_array(codes.view(np.int8)),
                errors,
            ]
            yield pa.record_batch(
                columns, [*batch.column_names, "home", "probes", "codes", "error"]
            )


def _search_tile(
    tile: pa.Table, quantiser: Quantiser, threshold: float, radius: float
) -> pa.Table:
    """Search one list chunk for a chunk of queries, filtering by lookup table and verifying by exact cosine."""
    tile = tile.sort_by("is_query").combine_chunks().to_batches()[0]
    n_members = tile["is_query"].false_count
    members = tile[:n_members]
    ids, copies, assigned_lists = (
        tile[name].to_numpy() for name in ("vec_id", "copies", "home")
    )
    unit_vectors = _to_unit_vectors(tile["embedding"], quantiser)
    codes = (
        members["codes"]
        .flatten()
        .to_numpy()
        .view(np.uint8)
        .reshape(n_members, len(quantiser.codebooks))
    )
    list_id = tile["list"][0].as_py()
    candidates = quantiser.may_be_within(
        radius, unit_vectors[n_members:], list_id, codes, members["error"].to_numpy()
    )
    candidates &= ids[:n_members, None] != ids[n_members:]

    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    member_idx, query_idx = np.nonzero(
        candidates[rows][:, columns]
        & (unit_vectors[rows] @ unit_vectors[n_members + columns].T >= threshold)
    )
    member_idx = rows[member_idx]
    query_idx = n_members + columns[query_idx]

    # A member that probes the query's list counts the link when it runs as a query. Otherwise, count it here.
    n_lists = len(quantiser.centroids)
    probe_keys = (
        members["probes"].value_parent_indices().to_numpy() * n_lists
        + members["probes"].flatten().to_numpy()
    )
    is_one_way = ~np.isin(member_idx * n_lists + assigned_lists[query_idx], probe_keys)
    link_counts = np.zeros_like(ids)
    np.add.at(link_counts, query_idx, copies[member_idx])
    np.add.at(link_counts, member_idx[is_one_way], copies[query_idx[is_one_way]])
    links = {
        "vec_id": ids,
        "reaches": find_min_reachable_ids(ids, member_idx, query_idx),
        "partners": link_counts,
    }
    return pa.table(links).filter(link_counts > 0)
