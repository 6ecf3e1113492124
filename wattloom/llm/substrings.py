"""Substring deduplication: remove every passage that already occurs earlier in the corpus."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, octet_length, struct, zeroifnull

from wattloom.llm.arrays import (
    Words,
    combine_hashes,
    array_from_buffers,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
    split_batches,
    utf8_bytes,
)
from wattloom.llm.frames import deduplicate_by_id, materialize, text_or_empty
from wattloom.llm.recompression import compute_window_anchors
from wattloom.llm.recurrence import (
    compare_in_buckets,
    uniform_partition_keys,
    build_records,
    flag_duplicates,
)

# An anchor depends only on its window, so text is parsed in overlapping chunks that fit in the CPU cache.
WORDS_PER_PARSE = 1 << 16

# Anchors only generate duplicate candidates, so 48 bits of their hashes are enough.
ANCHOR_MASK = (1 << 48) - 1

POSITION_FIELDS = [("doc_id", "i8"), ("start", "i4"), ("is_repeat", "?")]
SPAN_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        ("wording", "u8"),
        ("windows", "i4"),
        ("is_ambiguous", "?"),
        *POSITION_FIELDS,
    ]
)
WINDOW_DTYPE = np.dtype([("high", "u8"), ("low", "u8"), *POSITION_FIELDS])
RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(docs_df: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``window`` words whose word sequence also occurs earlier.

    An earlier occurrence is in a document with a smaller ``doc_id``, or starts earlier in the same document. Windows
    are evaluated on the original input, and words are compared without normalisation. The result has one row per
    document: the remaining ``text`` with its whitespace preserved, ``n_words``, ``n_removed`` and the ``removed``
    word ranges (end exclusive).

    All texts are parsed by recompression. Consecutive windows with the same anchor symbol form a *span*, and the
    first shuffle groups spans by anchor. If a span has the same content as an earlier one, all its windows are
    duplicates, which resolves the interior of every long repeated passage. A second shuffle compares individual
    windows only where spans with the same anchor differ in content, such as at the ends of a repeated passage.
    Content is compared by fingerprints of at least 112 bits. The texts themselves are shuffled once for both joins.

    Null texts are treated as empty, texts shorter than a window are unchanged, and long texts are never truncated.
    Rows with a null id are dropped, and for duplicate ids the lexicographically greatest text is kept. Other columns
    are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts_df = docs_df.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    texts_df = deduplicate_by_id(texts_df, "doc_id", "text")
    text_bytes = texts_df.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]

    span_schema = "doc_id long, start int, windows int"
    extract_fn = partial(_find_spans, window=window)
    flagged_spans_df = compare_in_buckets(
        texts_df,
        text_bytes,
        SPAN_DTYPE,
        extract_fn,
        _compare_spans,
        f"{span_schema}, is_repeat boolean",
    )
    flagged_spans_df = materialize(flagged_spans_df).rows
    ambiguous_df = texts_df.join(
        _group_spans_by_document(flagged_spans_df.where("NOT is_repeat")), "doc_id"
    )
    extract_fn = partial(_find_windows, window=window)
    duplicate_windows_df = compare_in_buckets(
        ambiguous_df,
        text_bytes,
        WINDOW_DTYPE,
        extract_fn,
        _compare_windows,
        span_schema,
    )
    duplicates_df = _group_spans_by_document(
        flagged_spans_df.where("is_repeat")
        .drop("is_repeat")
        .union(duplicate_windows_df)
    )
    return texts_df.join(duplicates_df, "doc_id", "left").mapInArrow(
        partial(_remove_duplicate_words, window=window), RESULT_SCHEMA
    )


def _group_spans_by_document(stretches: DataFrame) -> DataFrame:
    """Collect each document's spans into an array, whose size is bounded by the document's word count.

    The shuffle hash hint avoids sorting the texts in the downstream join.
    """
    grouped = stretches.repartition("doc_id").groupBy("doc_id")
    return grouped.agg(
        collect_list(struct("start", "windows")).alias("stretches")
    ).hint("shuffle_hash")


def _expand_spans_to_windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and start position of every window in the batch's ``stretches`` column."""
    span_starts, n_windows = (
        field.to_numpy() for field in batch["stretches"].flatten().flatten()
    )
    return np.repeat(
        batch["stretches"].value_parent_indices().to_numpy(), n_windows
    ), concat_ranges(span_starts, n_windows)


def _find_spans(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(batch["text"])
    word_hashes = words.names()
    chunk_anchors = [
        compute_window_anchors(
            word_hashes[start : start + WORDS_PER_PARSE + window - 1], window, start
        )
        for start in range(0, max(len(word_hashes), 1), WORDS_PER_PARSE)
    ]
    n_windows = np.maximum(words.counts - window + 1, 0)
    window_starts = concat_ranges(words.offsets[:-1], n_windows)
    anchors, anchor_positions = (
        np.concatenate(column)[window_starts] for column in zip(*chunk_anchors)
    )
    doc_indices = np.repeat(np.arange(len(batch)), n_windows)
    span_offsets = run_offsets(doc_indices, anchors, anchor_positions)
    first = span_offsets[:-1]
    last = span_offsets[1:] - 1
    # The first and last windows of a span both contain its anchor, so together they cover all its words.
    window_hashes = _compute_window_ids(word_hashes, window)
    content_hashes = combine_hashes(
        window_hashes[window_starts[first]], window_hashes[window_starts[last]]
    )
    spans = build_records(
        SPAN_DTYPE,
        anchor=anchors[first] & ANCHOR_MASK,
        wording=combine_hashes(content_hashes, (last - first).astype(np.uint64)),
        windows=np.diff(span_offsets),
        doc_id=batch["doc_id"].to_numpy()[doc_indices[first]],
        start=window_starts[first] - words.offsets[doc_indices[first]],
    )
    has_earlier_anchor = _mark_duplicate_spans(spans)
    return spans, np.where(
        has_earlier_anchor, uniform_partition_keys(spans), splitmix64(spans["anchor"])
    )


def _mark_duplicate_spans(stretches: np.ndarray) -> np.ndarray:
    """Flag duplicate spans in place, and flag all spans of an anchor as ambiguous if they differ in content.

    Return a mask of the spans that share their anchor with an earlier span.
    """
    shares_anchor, has_earlier_anchor = flag_duplicates(stretches, ["anchor"])
    candidates = stretches[shares_anchor]
    is_duplicate = flag_duplicates(candidates, ["wording", "anchor"])[1]
    has_new_content = has_earlier_anchor[shares_anchor] & ~is_duplicate
    stretches["is_repeat"][shares_anchor] |= is_duplicate
    stretches["is_ambiguous"][shares_anchor] = np.isin(
        candidates["anchor"],
        candidates["anchor"][has_new_content | candidates["is_ambiguous"]],
    )
    return has_earlier_anchor


def _compare_spans(stretches: np.ndarray) -> dict[str, np.ndarray]:
    _mark_duplicate_spans(stretches)
    is_flagged = stretches["is_repeat"] | stretches["is_ambiguous"]
    return {
        name: stretches[name][is_flagged]
        for name in ("doc_id", "start", "windows", "is_repeat")
    }


def _find_windows(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(batch["text"])
    doc_indices, starts = _expand_spans_to_windows(batch)
    high, low = (
        _compute_window_ids(words.names(seed), window)[
            words.offsets[doc_indices] + starts
        ]
        for seed in (1, 2)
    )
    windows = build_records(
        WINDOW_DTYPE,
        high=high,
        low=low,
        doc_id=batch["doc_id"].to_numpy()[doc_indices],
        start=starts,
    )
    windows["is_repeat"] = flag_duplicates(windows, ["high", "low"])[1]
    return windows, np.where(
        windows["is_repeat"], uniform_partition_keys(windows), high
    )


def _compare_windows(windows: np.ndarray) -> dict[str, np.ndarray]:
    is_duplicate = windows["is_repeat"] | flag_duplicates(windows, ["high", "low"])[1]
    starts = windows["start"][is_duplicate]
    return {
        "doc_id": windows["doc_id"][is_duplicate],
        "start": starts,
        "windows": np.ones_like(starts),
    }


def _compute_window_ids(hashes: np.ndarray, window: int) -> np.ndarray:
    """Hash every window by prefix doubling. The two halves combined in the last step may overlap."""
    prefix_length = 1
    while prefix_length < window:
        step = min(prefix_length, window - prefix_length)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        prefix_length += step
    return hashes


def _remove_duplicate_words(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Remove the words covered by duplicate windows, along with their trailing whitespace."""
    for batch in split_batches(batches):
        data, text_offsets = utf8_bytes(batch["text"])
        word_byte_offsets = _find_word_starts(data, text_offsets)
        word_offsets = np.searchsorted(word_byte_offsets, text_offsets)

        doc_indices, starts = _expand_spans_to_windows(batch)
        starts = np.sort(word_offsets[doc_indices] + starts)
        passage_offsets = run_offsets(
            doc_indices, np.cumsum(np.diff(starts, prepend=0) > window)
        )
        doc_indices = doc_indices[passage_offsets[:-1]]
        start_word = starts[passage_offsets[:-1]]
        end_word = starts[passage_offsets[1:] - 1] + window
        doc_offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))

        removed_lengths = (
            np.minimum(
                np.append(word_byte_offsets, len(data))[end_word],
                text_offsets[doc_indices + 1],
            )
            - word_byte_offsets[start_word]
        )
        remaining_bytes = np.delete(
            data, concat_ranges(word_byte_offsets[start_word], removed_lengths)
        )
        removed_ranges = pa.StructArray.from_arrays(
            [
                start_word - word_offsets[doc_indices],
                end_word - word_offsets[doc_indices],
            ],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": array_from_buffers(
                    remaining_bytes,
                    text_offsets - lengths_to_offsets(removed_lengths)[doc_offsets],
                    pa.string(),
                ),
                "n_words": np.diff(word_offsets),
                "n_removed": np.diff(
                    lengths_to_offsets(end_word - start_word)[doc_offsets]
                ),
                "removed": pa.ListArray.from_arrays(doc_offsets, removed_ranges),
            }
        )


def _find_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    is_after_boundary = np.append(True, is_space)
    is_after_boundary[text_offsets] = True
    return np.flatnonzero(is_after_boundary[:-1] & ~is_space)
