"""Tests for substring deduplication against a brute-force reference that stores every window."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    mutate_words,
    deduplicate_texts_by_id,
    generate_words,
    split_words,
)
from wattloom.llm import substrings
from wattloom.llm.arrays import splitmix64
from wattloom.llm.recompression import compute_window_anchors
from wattloom.llm.substrings import remove_repeated_passages


def brute_force_dedup(rows: list[tuple], window: int) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id, text in deduplicate_texts_by_id(rows).items():
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        result[doc_id] = (
            len(words),
            removed,
            [word for position, word in enumerate(words) if position not in removed],
        )
    return result


def run_substring_dedup(spark, rows: list[tuple], window: int) -> dict[int, tuple]:
    result = {}
    for row in remove_repeated_passages(
        create_documents_df(spark, rows), window
    ).collect():
        removed = {
            position for span in row.removed for position in range(span.start, span.end)
        }
        assert row.n_removed == len(removed) and row.doc_id not in result
        result[row.doc_id] = row.n_words, removed, split_words(row.text)
    return result


@settings(max_examples=300, deadline=None)
@given(st.data(), st.integers(1, 6), st.integers(1, 24))
def test_window_anchor_is_independent_of_context(data, alphabet_size, window):
    symbols = data.draw(
        st.lists(st.integers(1, alphabet_size), min_size=window, max_size=window + 12)
    )
    word_hashes = splitmix64(np.array(symbols, np.uint64))
    for start, (anchor, position) in enumerate(
        zip(*compute_window_anchors(word_hashes, window))
    ):
        assert (anchor, position) == next(
            zip(
                *compute_window_anchors(
                    word_hashes[start : start + window], window, start
                )
            )
        )


def test_anchors_are_high_level_symbols_shared_by_adjacent_windows():
    word_hashes = splitmix64(np.arange(1, 20_001, dtype=np.uint64))
    anchors, _ = compute_window_anchors(word_hashes, 20)
    assert not np.isin(anchors, word_hashes).any()
    assert len(set(anchors)) < len(word_hashes) / 3


@pytest.mark.parametrize("window", [20, 5, 1])
def test_removes_exactly_the_words_in_duplicate_windows(spark, window, monkeypatch):
    monkeypatch.setattr(substrings, "WORDS_PER_PARSE", 700)
    rng = Random(window)
    passage = generate_words(rng, 60)
    base_words = generate_words(rng, 300)
    texts = [
        generate_words(rng, 9) + passage[rng.randrange(25) :][: rng.randrange(17, 40)]
        for _ in range(120)
    ]
    texts += [mutate_words(rng, base_words, rng.randrange(9)) for _ in range(30)]
    texts += [generate_words(rng, 900, vocabulary=2) for _ in range(6)]
    texts += [
        ["a"] * 19,
        ["a"] * 20,
        ["a"] * 90,
        ["x", "y", "z"] * 30,
        passage * 2,
        [word.upper() for word in passage],
    ]
    texts = [rng.choice([" ", "\n", " \t\r\x0b\x0c"]).join(words) for words in texts]
    texts += [None, "", "  ", "é 😀 \x1c \x00 z"]
    ids = rng.sample(range(-50, 10**15), len(texts))
    rows = [
        *zip(ids, texts),
        (None, texts[0]),
        (ids[0], texts[0]),
        (ids[1], "a lesser text"),
    ]
    assert run_substring_dedup(spark, rows, window) == brute_force_dedup(rows, window)


def test_detects_duplicate_at_end_of_very_long_text(spark):
    words = generate_words(Random(0), 450_000)
    rows = [(1, " ".join(words + words[1_000:1_025]))]
    assert run_substring_dedup(spark, rows, 20) == {
        1: (450_025, set(range(450_000, 450_025)), words)
    }


def test_preserves_whitespace_in_remaining_text(spark):
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, [(1, "a b c"), (2, " x\n\na  b\tc\ny  z\n")]),
        window=3,
    )
    assert {row.doc_id: row.text for row in deduped_df.collect()} == {
        1: "a b c",
        2: " x\n\ny  z\n",
    }


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, [], 20) == {}
