"""Test the Jaccard similarity join and connected components against a brute-force all-pairs comparison."""

from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.building import create_df, collect_sorted_rows
from tests.llm.corpora import (
    create_documents_df,
    mutate_words,
    deduplicate_texts_by_id,
    generate_words,
    get_component_min_ids,
    split_words,
)
from wattloom.llm.components import connected_components
from wattloom.llm.frames import staging
from wattloom.llm.jaccard import drop_near_duplicates, jaccard_components
from wattloom.llm.shingles import FREQUENCY_CELLS, GlobalOrders, ShingleSets
from wattloom.sources import parquet


def brute_force_components(
    rows: list[tuple], n_words: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in deduplicate_texts_by_id(rows).items():
        words = split_words(text.encode().lower().decode())
        shingles[doc_id] = {
            tuple(words[i : i + n_words])
            for i in range(max(len(words) - n_words + 1, bool(words)))
        }
    adjacency = {
        id_a: {
            id_b
            for id_b, b in shingles.items()
            if a and id_b != id_a and 100 * len(a & b) >= threshold_pct * len(a | b)
        }
        for id_a, a in shingles.items()
    }
    min_ids = get_component_min_ids(adjacency)
    return [
        (doc_id, len(shingles[doc_id]), min_ids[doc_id], len(adjacency[doc_id]))
        for doc_id in shingles
    ]


def make_edge_case_corpus() -> list[tuple]:
    rng = Random(7)
    base = generate_words(rng, 150)
    shared_prefix = generate_words(rng, 60)
    chain = generate_words(rng, 400)
    long_doc = generate_words(rng, 12_000)
    texts = [mutate_words(rng, base, rng.randrange(5)) for _ in range(110)]
    texts += [shared_prefix + generate_words(rng, rng.randrange(12)) for _ in range(80)]
    texts += [chain[start : start + 100] for start in range(0, 120, 4)]
    texts += [
        generate_words(rng, rng.randrange(1, 14), vocabulary=2) for _ in range(80)
    ]
    for size in range(8, 200, 9):
        original = generate_words(rng, size)
        texts += [
            original,
            original[: size * 9 // 10],
            original[size // 5 :],
            mutate_words(rng, original, 2),
        ]
    texts = [
        " ".join(words) for words in [*texts, long_doc, mutate_words(rng, long_doc, 50)]
    ]
    texts += [None, None, "", " \t\n", "One two", "one\nTWO ", "É é", "é é", "a b c"]
    ids = rng.sample(range(-500, 10**12), len(texts))
    return [
        *zip(ids, texts),
        (None, texts[0]),
        (ids[0], texts[0]),
        (ids[1], "a lesser text"),
    ]


@pytest.mark.parametrize(
    ("n_words", "percent", "chunk_docs"), [(3, 90, 16), (5, 80, 512), (1, 55, 8)]
)
def test_link_counts_and_components_match_brute_force(
    spark, n_words, percent, chunk_docs
):
    rows = make_edge_case_corpus()
    result_df = jaccard_components(
        create_documents_df(spark, rows), n_words, percent / 100, chunk_docs=chunk_docs
    )
    assert collect_sorted_rows(result_df) == brute_force_components(
        rows, n_words, percent
    )


def test_components_match_brute_force_without_link_counts_or_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(parquet, "MAX_BROADCAST_ROWS", -1)
    rows = make_edge_case_corpus()
    result_df = jaccard_components(
        create_documents_df(spark, rows), 3, 0.9, count_links=False, chunk_docs=16
    )
    assert collect_sorted_rows(result_df) == [
        row[:3] for row in brute_force_components(rows, 3, 90)
    ]


def test_threshold_is_inclusive_and_lowest_id_is_kept(spark):
    words = [f"w{i}" for i in range(14)]
    docs = create_documents_df(
        spark,
        [
            (2, " ".join(words)),
            (1, " ".join(words[:12])),
            (3, " ".join(words[3:])),
            (4, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(1,), (3,), (4,)]


def test_finds_all_similar_pairs_among_small_sets_of_mixed_sizes(spark):
    rng, texts = Random(11), []
    for _ in range(60):
        variants = [generate_words(rng, rng.randrange(10, 50), vocabulary=10**6)]
        for _ in range(20):
            variants.append(
                mutate_words(rng, rng.choice(variants), rng.randrange(1, 4))
            )
        texts += variants
    rows = list(enumerate(map(" ".join, texts)))
    assert collect_sorted_rows(
        jaccard_components(create_documents_df(spark, rows), 1, 0.8)
    ) == brute_force_components(rows, 1, 80)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(create_documents_df(spark, [])).isEmpty()


def test_additional_orderings_prune_prefix_filter_candidates():
    rng = Random(1)
    shingle_sets = ShingleSets.of(
        pa.array(
            [" ".join(generate_words(rng, 30, vocabulary=12)) for _ in range(200)]
        ),
        2,
    )
    orders = GlobalOrders.from_frequencies(
        np.zeros(FREQUENCY_CELLS), Fraction(9, 10), 3
    )
    doc_indices = np.arange(200)
    candidate_masks = [
        np.triu(
            orders.prefixes(shingle_sets, order).overlaps(doc_indices, doc_indices), 1
        )
        > 0
        for order in range(3)
    ]
    assert np.logical_and.reduce(candidate_masks).sum() < candidate_masks[0].sum() / 4


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = Random(3).sample(range(1_000), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(5_000, leaf) for leaf in range(2_000, 2_300)],
        (7_000, 7_000),
    ]
    with staging(spark) as stage:
        parents = dict(
            collect_sorted_rows(
                connected_components(create_df(spark, edges, "a long, b long"), stage)
            )
        )
    expected = {node: min(chain) for node in chain} | {
        node: 2_000 for node in [*range(2_000, 2_300), 5_000]
    }
    assert parents == {
        node: parent for node, parent in expected.items() if node != parent
    }
