"""Exact Jaccard similarity self-join on document shingles, using prefix filtering under multiple global orders."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wattloom.llm.arrays import lengths_to_offsets, split_batches
from wattloom.llm.components import connected_components, find_min_reachable_ids
from wattloom.llm.frames import (
    StageFn,
    skew_safe_join,
    broadcast_if_small,
    deduplicate_by_id,
    staging,
    materialize,
    text_or_empty,
)
from wattloom.llm.recurrence import (
    compare_in_buckets,
    uniform_partition_keys,
    build_records,
    flag_duplicates,
)
from wattloom.llm.shingles import FREQUENCY_CELLS, GlobalOrders, ShingleSets
from wattloom.sources.parquet import WriteResult

# A chunk holds about ``chunk_docs`` documents, or fewer if they have more than this many shingles on average.
SHINGLES_PER_DOC = 1000
# Documents in an index bucket larger than this are grouped into a cell instead of being matched pairwise.
LARGE_BUCKET_THRESHOLD = 64

INDEX_ENTRY_DTYPE = np.dtype(
    [("name", "u8"), ("doc_id", "i8"), ("start", "i4"), ("is_shared", "?")]
)


def jaccard_components(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    n_orders: int = 3,
    count_links: bool = True,
    chunk_docs: int = 512,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``, with no false negatives.

    The result has one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    connected component) and, if ``count_links`` is set, ``n_links`` (the number of directly linked documents).

    1. Documents with identical shingle sets are deduplicated to one representative.
    2. Prefixes under the first global order are indexed, and the most central member of each bucket is its leader.
       A document is assigned to a leader's *cell* if they share much of their prefix or a large bucket.
    3. A document probes every other cell in which the length, positional and count filters allow a link.
    4. In a large cell, the documents close to the leader form a *core* whose links follow from the triangle
       inequality, so a large group of near-duplicates costs one comparison per member. Without ``count_links``,
       the core includes every member linked to the leader.
    5. Each chunk of a cell's members (the build side) is compared with each chunk of its probing documents and
       non-core members (the probe side). Only pairs that share a prefix shingle under all ``n_orders`` orders are
       verified. Each task emits one row per document rather than one per pair.

    Null texts and texts without words have no shingles and no links. Texts are never truncated. Rows with a null id
    are dropped, and duplicate ids are resolved by keeping the greatest text. Other columns are ignored, and empty
    input produces an empty result.
    """
    if not 0 < threshold <= 1 or n_words < 1 or n_orders < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and n_words and n_orders must be positive"
        )
    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    texts = deduplicate_by_id(texts, "doc_id", "text")
    with staging(docs.sparkSession) as stage:
        fingerprints, frequencies, text_bytes = _profile_corpus(texts, n_words, stage)
        orders = GlobalOrders.from_frequencies(
            frequencies, Fraction(threshold).limit_denominator(10**6), n_orders
        )
        unique_sets = fingerprints.where("size > 0").groupBy("high", "low", "size")
        unique_sets = stage(
            unique_sets.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        ).rows

        index = _build_prefix_index(
            texts, unique_sets, n_words, orders, text_bytes, stage
        )
        cells = stage(_assign_cells(index, orders.threshold))
        candidate_cells = stage(
            _find_candidate_cells(index, cells, orders.threshold)
        ).rows
        core_threshold = (1 + orders.threshold) / 2 if count_links else orders.threshold
        core_members = stage(
            _find_core_members(
                texts, cells.rows, n_words, core_threshold, chunk_docs, stage
            )
        ).rows
        tile_assignments = stage(
            _assign_tiles(cells.rows, candidate_cells, core_members, chunk_docs)
        )
        links = stage(
            _compute_verified_links(
                texts, tile_assignments, n_words, orders
            ).unionByName(_infer_core_links(core_members))
        ).rows

        parents = connected_components(
            links.select("doc_id", "reaches"), stage
        ).withColumnRenamed("node", "doc_id")
        components = (
            unique_sets.join(
                links.groupBy("doc_id").agg(F.sum("partners").alias("partners")),
                "doc_id",
                "left",
            )
            .join(parents, "doc_id", "left")
            .withColumnRenamed("doc_id", "representative")
        )
        result = fingerprints.join(components, ["high", "low", "size"], "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("parent", "representative", "doc_id").alias("component_id"),
            (zeroifnull(col("copies") - 1) + zeroifnull("partners")).alias("n_links"),
        )
        return materialize(result if count_links else result.drop("n_links")).rows


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_components`` component, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    components = jaccard_components(docs, n_words, threshold, count_links=False)
    duplicate_ids = materialize(
        components.where("doc_id != component_id").select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


def _profile_corpus(
    texts: DataFrame, n_words: int, stage: StageFn
) -> tuple[DataFrame, np.ndarray, int]:
    """Compute set sizes and fingerprints, repeated-shingle counts per hash bucket and corpus bytes in one pass."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = ShingleSets.of(batch["text"], n_words)
            # Empty sets are not duplicates of each other, so they must not share a key.
            high = np.where(
                sets.sizes > 0, sets.fingerprints(1), batch["doc_id"].to_numpy()
            )
            hashes, counts = np.unique(
                sets.take(np.unique(high, return_index=True)[1]).names,
                return_counts=True,
            )
            columns = {
                "doc_id": batch["doc_id"],
                "size": sets.sizes,
                "high": high,
                "low": sets.fingerprints(2),
                "cell": (hashes[counts > 1] % FREQUENCY_CELLS).astype(np.int32),
                "frequency": counts[counts > 1],
            }
            lists = {
                name: pa.ListArray.from_arrays([0, len(column)], column)
                for name, column in columns.items()
            }
            yield pa.record_batch(
                lists | {"bytes": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    schema = (
        "doc_id array<long>, size array<long>, high array<long>, low array<long>,"
        " cell array<int>, frequency array<long>, bytes long"
    )
    profile = stage(
        texts.mapInArrow(profile_batches, schema), text_bytes="zeroifnull(sum(bytes))"
    )
    histogram = (
        profile.rows.selectExpr("inline(arrays_zip(cell, frequency))")
        .groupBy("cell")
        .sum("frequency")
        .toArrow()
    )
    frequencies = np.bincount(
        histogram[0].to_numpy(), histogram[1].to_numpy(), FREQUENCY_CELLS
    )
    fingerprints = profile.rows.selectExpr(
        "inline(arrays_zip(doc_id, size, high, low))"
    )
    return fingerprints, frequencies, profile.figures["text_bytes"]


def _passes_positional_filter(
    max_overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Check whether an upper bound on the overlap of two sets is enough to reach the threshold.

    In the positional filter, the bound is the number of shingles from the first common shingle onwards.
    """
    return (
        threshold.numerator + threshold.denominator
    ) * max_overlap >= threshold.numerator * size_sum


def _build_prefix_index(
    texts: DataFrame,
    unique_sets: DataFrame,
    n_words: int,
    orders: GlobalOrders,
    text_bytes: int,
    stage: StageFn,
) -> DataFrame:
    """Return the index entries of buckets with multiple representatives, along with each bucket's size and leader."""

    def build_entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        prefixes = orders.prefixes(ShingleSets.of(batch["text"], n_words), 0)
        ids = batch["doc_id"].to_numpy()[prefixes.owners]
        entries = build_records(
            INDEX_ENTRY_DTYPE, name=prefixes.names, doc_id=ids, start=prefixes.positions
        )
        entries["is_shared"], is_redundant = flag_duplicates(entries, ["name"])
        return entries, np.where(
            is_redundant, uniform_partition_keys(entries), prefixes.names
        )

    def filter_shared(entries: np.ndarray) -> dict[str, np.ndarray]:
        entries = entries[entries["is_shared"] | flag_duplicates(entries, ["name"])[0]]
        return {
            "name": entries["name"].astype(np.int64),
            "doc_id": entries["doc_id"],
            "position": entries["start"],
        }

    shared = compare_in_buckets(
        texts,
        text_bytes,
        INDEX_ENTRY_DTYPE,
        build_entries,
        filter_shared,
        "name long, doc_id long, position int",
    )
    shared = shared.join(unique_sets.select("doc_id", "size", "copies"), "doc_id")
    shared = stage(shared.withColumn("rest", col("size") - col("position"))).rows
    buckets = shared.groupBy("name").agg(
        count("*").alias("members"),
        min_by("doc_id", struct("position", "doc_id")).alias("leader"),
    )
    return stage(skew_safe_join(shared, buckets.where("members > 1"), "name")).rows


def _assign_cells(index: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each indexed document a ``cell`` and add the cell's ``load``. Any assignment yields the same links."""
    leader_matches = index.groupBy("doc_id", "size", "copies", "leader").agg(
        count("*").alias("matches"),
        expr(f"max(if(members > {LARGE_BUCKET_THRESHOLD}, members, 0)) AS crowd"),
    )
    is_close = f"crowd > 0 OR 4 * matches >= {float(1 - threshold)}D * size"
    cells = leader_matches.groupBy("doc_id", "size", "copies").agg(
        expr(
            f"max_by(if({is_close}, leader, doc_id), struct(crowd, matches, leader)) AS cell"
        )
    )
    return skew_safe_join(
        cells, cells.groupBy("cell").agg(_load().alias("load")), "cell"
    )


def _load(condition: str = "true") -> Column:
    """Estimate the workload as the number of documents matching ``condition``, scaled up if they are long."""
    return expr(
        f"greatest(count_if({condition}), sum(if({condition}, size, 0)) / {SHINGLES_PER_DOC})"
    )


def _find_candidate_cells(
    index: DataFrame, cells: WriteResult, threshold: Fraction
) -> DataFrame:
    """Pair each document with the other cells in which it may have a link.

    Of any two cells, the one with the higher load is the build side (``host``). The overlap of two sets is at most
    their prefix matches plus the suffix length of the larger set. That bound is convex in the size of the build-side
    set, so checking the smallest and largest sizes covers all of them.
    """
    entries = index.join(
        broadcast_if_small(cells).select(
            "doc_id", struct("load", "cell").alias("home")
        ),
        "doc_id",
    )
    cell_stats = entries.groupBy("name", col("home").alias("host")).agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.max("rest").alias("host_rest"),
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    length_filter = f"{denominator} * largest >= {numerator} * size AND {denominator} * size >= {numerator} * smallest"
    candidates = entries.join(cell_stats, "name").where(
        f"home < host AND {length_filter}"
    )
    candidates = candidates.groupBy("doc_id", "size", "copies", "host.cell").agg(
        count("*").alias("matches"),
        F.min("smallest").alias("smallest"),
        F.max("largest").alias("largest"),
        bool_or(
            _passes_positional_filter(
                least("rest", "host_rest"), expr("size + smallest"), threshold
            )
        ).alias("in_position"),
    )

    def passes_count_filter(size_col: str) -> Column:
        # Scale up rather than round, since rounding would break convexity.
        max_overlap = expr(
            f"{denominator} * matches + {numerator} * greatest(size, {size_col}) - 1"
        )
        return _passes_positional_filter(
            max_overlap, denominator * (col("size") + col(size_col)), threshold
        )

    passes_filters = col("in_position") & (
        passes_count_filter("smallest") | passes_count_filter("largest")
    )
    return candidates.where(passes_filters).select("doc_id", "size", "copies", "cell")


def _assigned_chunk_id(n_chunks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), n_chunks_col)


def _all_chunk_ids(n_chunks_col: str) -> Column:
    return sequence(lit(0), col(n_chunks_col) - 1)


def _find_core_members(
    texts: DataFrame,
    cells: DataFrame,
    n_words: int,
    core_threshold: Fraction,
    chunk_docs: int,
    stage: StageFn,
) -> DataFrame:
    """Return the members of large cells whose similarity to the leader is at least ``core_threshold``."""

    def filter_similar_to_leader(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("is_member")
        sets = ShingleSets.of(chunk["text"].combine_chunks(), n_words)
        is_similar = sets.similar(
            np.arange(1), np.arange(1, len(chunk)), core_threshold
        )[0]
        chunk = chunk[1:].select(["doc_id", "cell", "copies"])
        return chunk.filter(
            is_similar | (chunk["doc_id"].to_numpy() == chunk["cell"].to_numpy())
        )

    large_cells = cells.withColumn("parts", ceil(col("load") / chunk_docs)).where(
        "parts > 1"
    )
    members = large_cells.select(
        "doc_id",
        "cell",
        "copies",
        _assigned_chunk_id("parts").alias("part"),
        expr("true AS is_member"),
    )
    leaders = large_cells.select("cell", "parts").distinct()
    leaders = leaders.select(
        "cell", "cell", lit(0), explode(_all_chunk_ids("parts")), lit(False)
    )
    assignments = stage(members.union(leaders))
    chunks = (
        texts.where(lit(assignments.count > 0))
        .join(broadcast_if_small(assignments), "doc_id")
        .groupBy("cell", "part")
    )
    return chunks.applyInArrow(
        filter_similar_to_leader, "doc_id long, cell long, copies long"
    )


def _infer_core_links(core_members: DataFrame) -> DataFrame:
    sizes = core_members.groupBy("cell").agg(F.sum("copies").alias("total"))
    return skew_safe_join(core_members, sizes, "cell").selectExpr(
        "doc_id", "cell AS reaches", "total - copies AS partners"
    )


def _assign_tiles(
    cells: DataFrame,
    candidate_cells: DataFrame,
    core_members: DataFrame,
    chunk_docs: int,
) -> DataFrame:
    """Assign documents to *tiles*, each pairing a cell's build-side (host) chunk with a probe-side (guest) chunk."""
    members = cells.join(
        core_members.selectExpr("doc_id", "true AS in_core"), "doc_id", "left"
    )
    members = members.selectExpr(
        *candidate_cells.columns, "true AS hosts", "in_core IS NULL AS asks"
    )
    cell_docs = members.unionByName(
        candidate_cells.selectExpr("*", "false AS hosts", "true AS asks")
    )
    chunk_counts = cell_docs.groupBy("cell").agg(
        count("*").alias("n_docs"),
        ceil(_load("hosts") / chunk_docs).alias("host_parts"),
        ceil(_load("asks") / chunk_docs).alias("guest_parts"),
    )
    build_chunk = _assigned_chunk_id("host_parts")
    probe_chunk = _assigned_chunk_id("guest_parts")
    build_tiles = transform(
        _all_chunk_ids("guest_parts"),
        lambda chunk: when(col("hosts"), array(build_chunk, chunk)),
    )
    probe_tiles = transform(
        _all_chunk_ids("host_parts"),
        lambda chunk: when(col("asks"), array(chunk, probe_chunk)),
    )
    assignments = skew_safe_join(
        cell_docs, chunk_counts.where("n_docs > 1 AND guest_parts > 0"), "cell"
    )
    return assignments.withColumn(
        "tile", explode(array_compact(array_union(build_tiles, probe_tiles)))
    ).select(
        "doc_id",
        "copies",
        "cell",
        "tile",
        (col("hosts") & (col("tile")[0] == build_chunk)).alias("is_host"),
        (col("asks") & (col("tile")[1] == probe_chunk)).alias("is_guest"),
        expr("hosts AND asks AS is_both"),
    )


def _compute_verified_links(
    texts: DataFrame, tile_assignments: WriteResult, n_words: int, orders: GlobalOrders
) -> DataFrame:
    """Return rows of ``doc_id``, a reachable id (``reaches``) and a partial link count (``partners``)."""
    doc_struct = struct("text", "doc_id", "copies", "is_host", "is_guest", "is_both")
    tiles = (
        texts.join(broadcast_if_small(tile_assignments), "doc_id")
        .repartition("cell", "tile")
        .groupBy("cell", "tile")
    )
    tiles = tiles.agg(
        collect_list(doc_struct).alias("docs"),
        F.sum(octet_length("text")).alias("bytes"),
    )
    verify = partial(_verify_tiles, n_words=n_words, orders=orders)
    return tiles.mapInArrow(verify, "doc_id long, reaches long, partners long")


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], n_words: int, orders: GlobalOrders
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "bytes"):
        texts, *columns = batch["docs"].flatten().flatten()
        ids, copies, is_build, is_probe, is_both = (
            column.to_numpy(zero_copy_only=False) for column in columns
        )
        sets = ShingleSets.of(texts, n_words)
        prefixes = [
            orders.prefixes(sets, order) for order in reversed(range(orders.count))
        ]
        link_counts = np.zeros_like(ids)
        reachable_ids = ids.copy()
        for start, end in pairwise(
            lengths_to_offsets(batch["docs"].value_lengths().to_numpy())
        ):
            build_idx, probe_idx = (
                start + np.flatnonzero(mask[start:end]) for mask in (is_build, is_probe)
            )
            # Two documents that are each on both sides are paired twice, so compare them only once.
            candidates = ~(is_both[build_idx, None] & is_both[probe_idx]) | (
                ids[build_idx, None] < ids[probe_idx]
            )
            build_idx, probe_idx = filter_similar_pairs(
                sets, prefixes, build_idx, probe_idx, candidates, orders.threshold
            )
            np.add.at(link_counts, build_idx, copies[probe_idx])
            np.add.at(link_counts, probe_idx, copies[build_idx])
            reachable_ids[start:end] = find_min_reachable_ids(
                ids[start:end], build_idx - start, probe_idx - start
            )
        yield pa.record_batch(
            {"doc_id": ids, "reaches": reachable_ids, "partners": link_counts}
        ).filter(link_counts > 0)


def filter_similar_pairs(
    sets: ShingleSets,
    prefixes: list[ShingleSets],
    left: np.ndarray,
    right: np.ndarray,
    candidates: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate (left, right) pairs that pass every order's prefix filter and meet the threshold."""
    for prefix in prefixes:
        candidates = candidates & (prefix.overlaps(left, right) > 0)
        rows = candidates.any(axis=1)
        columns = candidates.any(axis=0)
        left = left[rows]
        right = right[columns]
        candidates = candidates[rows][:, columns]
        if not len(left):
            return left, right
    rows, columns = np.nonzero(candidates & sets.similar(left, right, threshold))
    return left[rows], right[columns]
