"""Group equal hashes from across a corpus with a single compact shuffle."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.llm.arrays import (
    run_start_mask,
    combine_hashes,
    argsort_groups,
    run_offsets,
    split_batches,
)

# Approximate amount of input text whose hashes are compared in one task.
TEXT_BYTES_PER_BUCKET = 8 << 20


def compare_in_buckets(
    texts_df: DataFrame,
    text_bytes: int,
    record_dtype: np.dtype,
    extract_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    compare_fn: Callable[[np.ndarray], dict[str, np.ndarray]],
    result_schema: str,
) -> DataFrame:
    """Shuffle small fixed-size records into buckets and compare them within each bucket.

    The number of buckets grows with the corpus. ``extract_fn`` returns the records for a batch of texts and a 64-bit
    partition key for each. ``compare_fn`` receives all records in a bucket and returns columns matching
    ``result_schema``. Records are serialised as one row per batch and bucket, transposed into byte planes, which
    the shuffle compresses to half the size of separate rows.

    To avoid skew from frequent hashes, ``extract_fn`` should flag duplicates within its batch, partition one
    representative by its hash, and distribute the rest with ``uniform_partition_keys``.
    """
    n_buckets = max(
        int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        text_bytes // TEXT_BYTES_PER_BUCKET,
    )

    def serialise_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            records, partition_keys = extract_fn(batch)
            bucket_ids = (partition_keys % n_buckets).astype(np.int32)
            order = argsort_groups(bucket_ids)
            offsets = run_offsets(bucket_ids[order])
            record_bytes = (
                records[order].view(np.uint8).reshape(-1, record_dtype.itemsize)
            )
            planes = [
                record_bytes[start:stop].T.tobytes()
                for start, stop in pairwise(offsets)
            ]
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[offsets[:-1]]],
                    "planes": pa.array(planes, pa.binary()),
                }
            )

    def compare_bucket(bucket: pa.Table) -> pa.Table:
        planes = [
            np.frombuffer(row, np.uint8).reshape(record_dtype.itemsize, -1)
            for row in bucket["planes"].to_pylist()
        ]
        return pa.table(
            compare_fn(
                np.ascontiguousarray(np.hstack(planes).T).view(record_dtype).reshape(-1)
            )
        )

    return (
        texts_df.mapInArrow(serialise_buckets, "bucket int, planes binary")
        .groupBy("bucket")
        .applyInArrow(compare_bucket, result_schema)
    )


def build_records(record_dtype: np.dtype, **columns: np.ndarray) -> np.ndarray:
    """Build a structured array from the given columns, filling the remaining fields with zeros."""
    records = np.zeros(len(next(iter(columns.values()))), record_dtype)
    for name, column in columns.items():
        records[name] = column
    return records


def uniform_partition_keys(records: np.ndarray) -> np.ndarray:
    """Hash ``doc_id`` and ``start`` into partition keys that distribute records evenly."""
    return combine_hashes(
        records["doc_id"].astype(np.uint64), records["start"].astype(np.uint64)
    )


def flag_duplicates(
    records: np.ndarray, key_fields: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all records with a duplicated key, and those after the key's first occurrence.

    Occurrences are ordered by ``doc_id``, then ``start``.
    """
    order = np.argsort(records[key_fields[0]])
    matches_previous = ~run_start_mask(records[key_fields[0]][order])
    candidates = order[matches_previous | np.roll(matches_previous, -1)]
    candidates = candidates[
        np.lexsort(
            [
                records[name][candidates]
                for name in ("start", "doc_id", *reversed(key_fields))
            ]
        )
    ]
    matches_previous = ~run_start_mask(
        *[records[name][candidates] for name in key_fields]
    )
    has_duplicate, has_earlier_match = np.zeros((2, len(records)), bool)
    has_duplicate[candidates] = matches_previous | np.roll(matches_previous, -1)
    has_earlier_match[candidates] = matches_previous
    return has_duplicate, has_earlier_match
