"""Tests for embedding deduplication and nearest-neighbour search against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.building import create_df, collect_sorted_rows
from tests.llm.corpora import get_component_min_ids, with_conflicting_columns
from wattloom.llm.embedding_dedup import embedding_components
from wattloom.llm.neighbours import NeighbourIndex
from wattloom.llm.quantiser import Quantiser, normalize_rows
from wattloom.llm.queries import embedding_duplicates
from wattloom.llm.small_world import NO_NODE, SmallWorld

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<double>").repartition(3)
    )


def make_clustered_vectors(dim: int, count: int) -> np.ndarray:
    """Generate random vectors with a third in one cluster, some pairs near the similarity threshold, and duplicates."""
    rng = np.random.default_rng(dim)
    vectors = rng.normal(size=(count, dim))
    vectors[: count // 3] = vectors[0] + 0.22 * rng.normal(size=(count // 3, dim))
    vectors[-200:] = 3 * vectors[-400:-200] + rng.uniform(
        0.6, 1.2, (200, 1)
    ) * rng.normal(size=(200, dim))
    vectors[-230:-200] = vectors[-1]
    return rng.permutation(vectors)


@pytest.mark.parametrize(("width", "reach"), [(64, 0.5), (5, 1.0)])
def test_edges_and_components_match_brute_force(spark, width, reach):
    vectors = make_clustered_vectors(width, 1_200)
    is_similar = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    adjacency = {
        vec_id: set(np.flatnonzero(row).tolist()) - {vec_id}
        for vec_id, row in enumerate(is_similar)
    }
    min_ids = get_component_min_ids(adjacency)
    components_df = embedding_components(
        create_embeddings_df(spark, enumerate(vectors.tolist())),
        reach=reach,
        chunk_rows=100,
    )
    assert collect_sorted_rows(components_df) == [
        (vec_id, len(adjacency[vec_id]), min_ids[vec_id], min_ids[vec_id] == vec_id)
        for vec_id in adjacency
    ]


def test_dedup_query_finds_pairs_far_across_cluster_boundaries(spark, tmp_path):
    rng = np.random.default_rng(0)
    base_vectors = normalize_rows(rng.normal(size=(600, 6)))
    offsets = rng.normal(size=(600, 6))
    offsets = normalize_rows(
        offsets - base_vectors * (base_vectors * offsets).sum(axis=1, keepdims=True)
    )
    vectors = np.vstack(
        [base_vectors, 0.951 * base_vectors + math.sqrt(1 - 0.951**2) * offsets]
    )
    adjacency = {
        vec_id: set(np.flatnonzero(row).tolist()) - {vec_id}
        for vec_id, row in enumerate(vectors @ vectors.T >= 0.95)
    }
    min_ids = get_component_min_ids(adjacency)
    embeddings_df = create_df(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = collect_sorted_rows(embedding_duplicates(spark, str(tmp_path)))
    assert sum(row[1] for row in actual) == sum(map(len, adjacency.values()))
    assert actual == [
        (vec_id, len(adjacency[vec_id]), min_ids[vec_id], min_ids[vec_id] == vec_id)
        for vec_id in adjacency
    ]


def test_quantiser_prunes_most_vectors_without_false_negatives():
    unit_vectors = normalize_rows(make_clustered_vectors(64, 3_000))
    quantiser = Quantiser.fit(unit_vectors[:1_000], n_lists=1, subspace_width=8)
    is_candidate = quantiser.may_be_within(
        0.1**0.5,
        unit_vectors,
        0,
        *quantiser.encode(unit_vectors, np.zeros(len(unit_vectors), int)),
    )
    cosines = unit_vectors @ unit_vectors.T
    assert (
        is_candidate[cosines >= 0.95].all()
        and is_candidate[cosines < 0.5].mean() < 0.02
    )


def test_dedup_isolates_invalid_vectors_and_accepts_any_scale_or_dimension(spark):
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        (20, [1e200, 0.0]),
        (21, [1e-200]),
        (21, [1e-200]),
        (None, [1.0]),
        (22, [-1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(12)] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]
    assert (
        collect_sorted_rows(embedding_components(create_embeddings_df(spark, rows)))
        == expected
    )


def test_search_has_high_recall_and_exact_distances(spark):
    vectors = make_clustered_vectors(64, 12_000)
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    results = collect_sorted_rows(
        NeighbourIndex.build(embeddings_df).search(
            embeddings_df.where("vec_id % 20 = 0"), block_rows=250
        )
    )
    hits = 0
    for query_id in range(0, len(vectors), 20):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(*results[query_id // 2 : query_id // 2 + 10])
        assert ranks == tuple(range(1, 11)) and sorted(zip(scores, ids)) == list(
            zip(scores, ids)
        )
        np.testing.assert_allclose(scores, distances[list(ids)], rtol=1e-12)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10].tolist()))
    assert hits / len(results) > 0.95


@pytest.mark.parametrize("count", [1, 2, 5, 700])
def test_graph_nodes_have_distinct_same_layer_neighbours_and_no_self_loops(count):
    graph = SmallWorld.build(
        np.random.default_rng(count).normal(size=(count, 8)), degree=4, n_candidates=16
    )
    assert [len(layer) for layer in graph.layers] == graph.layer_sizes.tolist()
    for layer in graph.layers:
        for node, slots in enumerate(layer):
            neighbours = slots[slots != NO_NODE].tolist()
            assert (
                len(set(neighbours) & (set(range(len(layer))) - {node}))
                == len(neighbours)
                >= (len(layer) > 1)
            )


def test_graph_search_finds_neighbours_of_unseen_queries_across_distant_clusters():
    rng = np.random.default_rng(0)
    points = 50 * rng.normal(size=(40, 16))[rng.integers(40, size=2_200)] + rng.normal(
        size=(2_200, 16)
    )
    queries, vectors = points[:200], points[200:]
    actual, _ = SmallWorld.build(vectors, degree=16, n_candidates=64).search(
        queries, beam=32
    )
    expected = np.linalg.norm(vectors - queries[:, None], axis=2).argsort(axis=1)
    assert (actual[:, :10] == expected[:, :10]).mean() > 0.95


def test_extreme_outlier_does_not_degrade_graph_search():
    points = np.random.default_rng(1).normal(size=(2_100, 16))
    queries = points[:100]
    vectors = np.vstack([points[100:], np.full(16, 3e38)])
    actual, _ = SmallWorld.build(vectors, degree=16, n_candidates=64).search(
        queries, beam=64
    )
    expected = np.linalg.norm(vectors - queries[:, None], axis=2).argsort(axis=1)
    assert (actual[:, :10] == expected[:, :10]).mean() > 0.95


def test_search_breaks_ties_by_smallest_id_and_skips_invalid_vectors(spark):
    rows = [
        *enumerate(INVALID_VECTORS),
        *[(vec_id, [1.0, 0.0]) for vec_id in range(10, 50)],
        (7, [4.0, 4.0]),
        (8, [2.0]),
        (8, [2.0]),
    ]
    embeddings_df = create_embeddings_df(spark, [*rows, (None, [1.0, 0.0])])
    index = NeighbourIndex.build(embeddings_df, shard_rows=10)
    assert collect_sorted_rows(
        index.search(embeddings_df.where("vec_id IN (2, 3, 7, 11)"), k=3)
    ) == [
        (7, 1, 8, math.sqrt(20)),
        (7, 2, 10, 5),
        (7, 3, 11, 5),
        *[
            (11, rank, neighbour_id, 0)
            for rank, neighbour_id in enumerate([10, 12, 13], 1)
        ],
    ]
    assert index.search(embeddings_df.where("vec_id = 8"), k=100).count() == 41


def test_empty_input_returns_no_rows(spark):
    empty_df = create_embeddings_df(spark, [])
    assert embedding_components(empty_df).isEmpty()
    assert (
        NeighbourIndex.build(empty_df)
        .search(create_embeddings_df(spark, [(1, [1.0])]))
        .isEmpty()
    )
