"""Pack documents, in order, into fixed-length token sequences, minimising padding and truncation penalties."""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_sort,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    struct,
    when,
)
from tokenizers import Tokenizer

from wattloom.llm.arrays import (
    MAX_SLICE_BYTES,
    array_from_buffers,
    concat_ranges,
    split_batches,
)
from wattloom.llm.frames import staging, text_or_empty, with_prefix_sums
from wattloom.llm.tokens import TOKEN_DTYPE, TokenEncoder

# Each shard's first id is collected to the driver. Beyond this limit, shards grow instead; a task streams its shard.
MAX_SHARDS = 200_000
# Spacing, in tokens, of candidate cuts within a sentence longer than a quarter of a sequence.
MID_SENTENCE_STEP = 16

PIECES_SCHEMA = "doc_id long, copy int, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


@dataclass(frozen=True)
class TruncationPenalties:
    """Penalties for truncating a document, measured in padding tokens. A cut between documents has no penalty."""

    between_sentences: int = 8
    mid_sentence: int = 128


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    end_id: int = 0,
    penalties: TruncationPenalties = TruncationPenalties(),
    shard_bytes: int = 64 << 20,
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, into sequences that minimise padding plus penalties.

    The result has one row per piece of a document, with its position in the document (``start``, ``length``,
    ``doc_tokens``) and in its sequence (``sequence_id``, ``offset``), and its ``token_ids`` as little-endian 32-bit
    integers. Every token is in exactly one piece. Sequence ids increase with ``doc_id``, with gaps between shards.

    The texts are shuffled once, into ``doc_id`` ranges of equal byte size. Each task packs its range in blocks of
    about 2 MB, optimally within each. Shards and blocks depend only on the data, so the result is deterministic.

    Null or empty text produces only ``end_id``, and long text spans as many sequences as needed. Rows with a null
    id come first. Rows with duplicate ids, such as the repeats in a mix, are all packed: ``copy`` numbers them
    from 0, and each block is packed in ``copy`` order. Other columns are ignored, and empty input returns an
    empty result.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds at least one token")
    tokenizer_json = Tokenizer.from_file(tokenizer_path).to_str()
    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    shard_starts = _compute_shard_starts(texts, shard_bytes)

    @arrow_udf("int")
    def assign_shard(doc_ids: pa.Array) -> pa.Array:
        doc_ids = doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return pa.array(
            np.searchsorted(shard_starts[1:], doc_ids, side="right"), pa.int32()
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer_json)
        n_sequences = 0
        for block in _rebatch_into_blocks(_assign_copy_numbers(batches)):
            block = block.sort_by("copy")
            token_ids, doc_offsets, sentence_ends = _build_token_stream(
                encoder, block["text"], end_id
            )
            cuts = choose_cuts(
                *_find_candidate_cuts(
                    doc_offsets, sentence_ends, sequence_length, penalties
                ),
                sequence_length,
            )
            yield _build_pieces_batch(
                block,
                token_ids,
                doc_offsets,
                cuts,
                (block["shard"][0].as_py() << 32) + n_sequences,
            )
            n_sequences += len(cuts) - 1

    shards = texts.withColumn("shard", assign_shard("doc_id")).repartitionById(
        max(len(shard_starts), 1), "shard"
    )
    return shards.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, PIECES_SCHEMA
    )


def build_padded_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces into training rows of ``sequence_id``, ``n_tokens`` and ``input_ids``.

    A sequence whose length is a power of two is left unpadded; any other is padded to ``sequence_length``.
    """

    @arrow_udf("array<int>")
    def unpack_token_ids(token_bytes: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.frombuffer(row, TOKEN_DTYPE).astype(np.int32)
                for row in token_bytes.to_pylist()
            ],
            pa.list_(pa.int32()),
        )

    sorted_pieces = array_sort(collect_list(struct("offset", "token_ids")))["token_ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").cast("int").alias("n_tokens"),
        aggregate(sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece)).alias(
            "raw"
        ),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    input_ids = concat(unpack_token_ids("raw"), array_repeat(lit(pad_id), pad_length))
    return sequences.select("sequence_id", "n_tokens", input_ids.alias("input_ids"))


def choose_cuts(
    positions: np.ndarray, penalties: np.ndarray, sequence_length: int
) -> np.ndarray:
    """Find the minimum-cost path from the first position to the last in steps of at most ``sequence_length``.

    A step costs its padding plus the penalty at its end position. Adding each position to the cost of reaching it
    makes the step cost the same from every predecessor in range. The best predecessor is therefore a sliding-window
    minimum, which a monotonic queue provides in amortised constant time. Ties go to the later position.
    """
    positions = positions.tolist()
    predecessors = {}
    queue = deque([(0, positions[0])])
    for position, penalty in zip(positions[1:], penalties[1:].tolist()):
        while queue[0][1] < position - sequence_length:
            queue.popleft()
        cost, predecessors[position] = queue[0]
        cost += sequence_length + penalty
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position))
    cuts = [positions[-1]]
    while cuts[-1] in predecessors:
        cuts.append(predecessors[cuts[-1]])
    return np.array(cuts[::-1])


def _compute_shard_starts(texts: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the first ``doc_id`` of each shard, using exact prefix sums of the text sizes."""
    with staging(texts.sparkSession) as stage:
        sizes = (
            texts.where("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.sum(octet_length("text") + 1).alias("size"))
        )
        sizes = stage(sizes, total="zeroifnull(sum(size))")
        shard_bytes = max(shard_bytes, math.ceil(sizes.figures["total"] / MAX_SHARDS))
        byte_offsets = with_prefix_sums(
            sizes.rows, stage, [], ["doc_id"], before=col("size")
        )
        shard_starts = byte_offsets.groupBy(expr(f"before DIV {shard_bytes}")).agg(
            F.min("doc_id").alias("doc_id")
        )
        return np.sort(shard_starts.toArrow()["doc_id"].to_numpy())


def _assign_copy_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a ``copy`` column that numbers the rows of each ``doc_id`` from 0. The input must be sorted by id."""
    prev_doc_id, copy_number = None, -1
    for batch in split_batches(batches):
        copy_numbers = []
        for doc_id in batch["doc_id"].to_pylist():
            prev_doc_id, copy_number = doc_id, (
                copy_number + 1 if doc_id == prev_doc_id else 0
            )
            copy_numbers.append(copy_number)
        yield batch.append_column("copy", pa.array(copy_numbers, pa.int32()))


def _rebatch_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into blocks that end with the row that reaches ``MAX_SLICE_BYTES``, regardless of input batching."""
    pending, remaining_bytes = [], MAX_SLICE_BYTES
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
            n_rows = min(
                np.searchsorted(cumulative_bytes, remaining_bytes) + 1, len(batch)
            )
            pending.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], MAX_SLICE_BYTES
    if pending:
        yield pa.concat_batches(pending)


def _build_token_stream(
    encoder: TokenEncoder, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token ids with ``end_id`` after each text, the document offsets and the sentence end offsets."""
    token_ids, offsets = encoder.encode(texts)
    sentence_ends = np.flatnonzero(encoder.ends_sentence(token_ids)) + 1
    sentence_ends += np.searchsorted(offsets[1:], sentence_ends, side="right")
    return (
        np.insert(token_ids, offsets[1:], end_id),
        offsets + np.arange(len(offsets)),
        sentence_ends,
    )


def _find_candidate_cuts(
    doc_offsets: np.ndarray,
    sentence_ends: np.ndarray,
    sequence_length: int,
    penalties: TruncationPenalties,
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate cut positions and their penalties. Adjacent positions are at most ``sequence_length`` apart."""
    penalty = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalty[sentence_ends] = penalties.between_sentences
    penalty[doc_offsets] = 0
    boundaries = np.flatnonzero(penalty >= 0)
    lengths = np.diff(boundaries)
    step = min(MID_SENTENCE_STEP, sequence_length)
    n_inner_cuts = np.where(4 * lengths > sequence_length, (lengths - 1) // step, 0)
    penalty[
        np.repeat(boundaries[:-1], n_inner_cuts)
        + step * concat_ranges(np.ones_like(n_inner_cuts), n_inner_cuts)
    ] = penalties.mid_sentence
    positions = np.flatnonzero(penalty >= 0)
    return positions, penalty[positions]


def _build_pieces_batch(
    block: pa.RecordBatch,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    cuts: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    boundaries = np.union1d(doc_offsets, cuts)
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    sequence_indices = np.searchsorted(cuts, starts, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(doc_indices),
            "copy": block["copy"].take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "token_ids": array_from_buffers(
                token_ids, boundaries * TOKEN_DTYPE.itemsize, pa.binary()
            ),
        }
    )
