"""Array helpers for the work inside tasks: ragged lists, 64-bit names and the words of a batch of texts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays take some fifty times the size of their text, so a task handles this much text at a time.
MAX_SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several lists starts when they are laid end to end, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For every element of lists laid end to end, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the ranges, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def argsort_groups(groups: np.ndarray) -> np.ndarray:
    """The stable order of small non-negative integers; the narrow type lets numpy sort them by radix."""
    return np.argsort(
        groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly and one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """The name of an ordered pair of names."""
    return splitmix64(first * 0x9E3779B97F4A7C15 + second)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit name for each string, the same in every task."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values, repeat(seed)), np.uint64, len(values)
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, laid end to end, and the offsets of the texts."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The strings or binaries between consecutive byte offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def iter_slice_bounds(
    column: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` plus one row. The column holds texts, or the rows' sizes in bytes."""
    sizes = (
        column if pa.types.is_integer(column.type) else pc.binary_length(column)
    ).to_numpy()
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // max_bytes).tolist())


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded size. No row is split."""
    for batch in batches:
        for start, stop in iter_slice_bounds(batch[column]):
            yield batch[start:stop]


@dataclass(frozen=True)
class Words:
    """The words of some texts, which are the stretches between ASCII white space."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        split = pc.ascii_split_whitespace(texts)
        pieces = split.flatten()
        real = pc.binary_length(pieces).to_numpy() > 0
        coded = pc.dictionary_encode(pieces)
        return cls(
            coded.dictionary,
            coded.indices.to_numpy()[real],
            lengths_to_offsets(real)[split.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def names(self, seed: int = 0) -> np.ndarray:
        return hash_strings(self.vocabulary, seed)[self.codes]
