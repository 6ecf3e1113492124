"""Recompression (Jeż, 2015): a locally consistent parse that gives equal passages equal interior symbols.

Each level compresses runs of equal symbols, partitions the alphabet into left and right symbols, and compresses
each adjacent left-right pair. A symbol is identified by a hash of its children, and one bit of that hash selects
its side, so all tasks in a cluster agree without a shared dictionary.

Each symbol tracks its *support*: the range of words that determines it. The symbol occurs wherever those words do,
so symbols whose support lies inside a window depend only on that window. The longest of them is the window's
*anchor*. Equal windows have equal anchors, and neighbouring windows tend to share one.
"""

from typing import NamedTuple

import numpy as np

from wattloom.llm.arrays import run_start_mask, combine_hashes

MAX_LEVELS = 24
_INDEX_BITS = 40


class Symbols(NamedTuple):
    """One level of the parse. A symbol covers the words from its ``start`` to that of the next symbol."""

    name: np.ndarray
    start: np.ndarray
    support_start: np.ndarray
    support_end: np.ndarray
    is_new: np.ndarray


def compress_runs(symbols: Symbols, word_hashes: np.ndarray) -> Symbols:
    """Replace each run of equal symbols with a single symbol.

    A run's boundaries depend on the adjacent symbols. One word is usually enough to show that they differ from
    the run, which keeps the support short.
    """
    run_starts = np.flatnonzero(run_start_mask(symbols.name))
    run_ends = np.append(run_starts[1:], len(symbols.name))
    hashes = symbols.name[run_starts]
    start = symbols.start[run_starts]
    is_run = run_ends - run_starts > 1
    hashes[is_run] = combine_hashes(
        hashes[is_run], (run_ends - run_starts)[is_run].astype(np.uint64)
    )
    end = np.append(start[1:], len(word_hashes))

    support_start = np.minimum(symbols.support_start[run_starts], start - 1)
    ambiguous_idx = np.flatnonzero(~run_start_mask(word_hashes[end - 1]))
    support_start[ambiguous_idx] = symbols.support_start[run_starts[ambiguous_idx] - 1]

    support_end = np.maximum(symbols.support_end[run_ends - 1], end + 1)
    ambiguous_idx = np.flatnonzero(~run_start_mask(word_hashes[start])) - 1
    support_end[ambiguous_idx] = symbols.support_end[run_ends[ambiguous_idx]]
    return Symbols(hashes, start, support_start, support_end, is_run)


def compress_pairs(symbols: Symbols, level: int) -> Symbols:
    """Replace each adjacent left-right pair with a single symbol.

    Whether a symbol is merged depends on the next symbol if it is left, and on the previous one if it is right.
    """
    is_left = (symbols.name >> level & 1).astype(bool)
    is_pair_start = is_left & ~np.append(is_left[1:], True)
    first_idx = np.flatnonzero(~np.roll(is_pair_start, 1))
    hashes = symbols.name[first_idx]
    is_pair = is_pair_start[first_idx]
    hashes[is_pair] = combine_hashes(
        hashes[is_pair], symbols.name[first_idx[is_pair] + 1]
    )
    support_idx = first_idx + is_left[first_idx]
    support_start = np.append(-1, symbols.support_start)[support_idx]
    support_end = np.append(symbols.support_end, np.iinfo(np.int32).max)[support_idx]
    return Symbols(
        hashes, symbols.start[first_idx], support_start, support_end, is_pair
    )


def compute_window_anchors(
    word_hashes: np.ndarray, window: int, offset: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and position for each sliding window of words, with ``offset`` added to positions."""
    n_windows = len(word_hashes) - window + 1
    positions = np.arange(len(word_hashes))
    if n_windows <= 0:
        return word_hashes[:0], positions[:0]
    symbols = Symbols(
        word_hashes,
        positions,
        positions,
        positions + 1,
        np.ones(len(word_hashes), bool),
    )
    # Sparse table: a rank in row k covers the 2**k windows from its position. Anchors default to a window's first word.
    rank_table = np.zeros((window.bit_length(), len(word_hashes)), np.int64)
    rank_table[0] = positions
    hashes, starts = [word_hashes], [positions]
    for step in range(2 * MAX_LEVELS):
        symbols = (
            compress_pairs(symbols, step // 2)
            if step % 2
            else compress_runs(symbols, word_hashes)
        )
        fits_window = (symbols.support_end - symbols.support_start <= window) & (
            symbols.support_start >= 0
        )
        if not fits_window.any():
            break
        new_idx = np.flatnonzero(fits_window & symbols.is_new)
        lengths = (
            np.append(symbols.start, len(word_hashes))[new_idx + 1]
            - symbols.start[new_idx]
        )
        ranks = (
            (lengths << _INDEX_BITS) + sum(map(len, hashes)) + np.arange(len(new_idx))
        )
        _update_range_ranks(
            rank_table,
            np.maximum(symbols.support_end[new_idx] - window, 0),
            symbols.support_start[new_idx] + 1,
            ranks,
        )
        hashes.append(symbols.name[new_idx])
        starts.append(symbols.start[new_idx])
    anchor_idx = _resolve_best_ranks(rank_table)[:n_windows] % (1 << _INDEX_BITS)
    return (
        np.concatenate(hashes)[anchor_idx],
        np.concatenate(starts)[anchor_idx] + offset,
    )


def _update_range_ranks(
    rank_table: np.ndarray, starts: np.ndarray, stops: np.ndarray, ranks: np.ndarray
) -> None:
    """Apply a range-max update to each window range ``[start, stop)`` using two power-of-two blocks."""
    rows = np.frexp(stops - starts)[1].astype(np.int64) - 1
    for block_starts in (starts, stops - (1 << rows)):
        np.maximum.at(
            rank_table.reshape(-1), rows * rank_table.shape[1] + block_starts, ranks
        )


def _resolve_best_ranks(rank_table: np.ndarray) -> np.ndarray:
    for row in range(len(rank_table) - 1, 0, -1):
        half = 1 << (row - 1)
        np.maximum(rank_table[row - 1], rank_table[row], out=rank_table[row - 1])
        np.maximum(
            rank_table[row - 1, half:],
            rank_table[row, :-half],
            out=rank_table[row - 1, half:],
        )
    return rank_table[0]
