"""Test source mixing: targets against a reference budget redistribution, and the sample against its specification."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import expr

from tests.building import collect_sorted_rows
from tests.llm.corpora import create_documents_df
from wattloom.llm.mixing import mix_sources, plan_mix, text_quality_score


def compute_expected_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped: dict = {}
    while len(capped) < len(sizes):
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in sizes.keys() - capped.keys()
        )
        targets = {
            source: weights[source] * budget_per_weight for source in sizes
        } | capped
        newly_capped = {
            source: max_epochs * size
            for source, size in sizes.items()
            if targets[source] > max_epochs * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped
    return capped


@pytest.mark.parametrize("budget_share", [0.4, 1.5, 3.0])
def test_sampled_sizes_are_within_half_a_document_of_capped_targets(
    spark, budget_share
):
    rng = Random(0)
    doc_counts = {
        "": 9,
        "B": 4,
        "a": 300,
        "a ": 40,
        "empty": 3,
        "～": 60,
        "😀": 70,
        None: 25,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, None if source == "empty" else "w \n" * rng.randrange(40), source)
        for doc_id, source in enumerate(sources)
    ]
    plan = plan_mix(
        create_documents_df(spark, [*rows, rows[0], (None, "no id", "a")]),
        (3, 1, 2),
        budget_share,
    ).collect()

    assert sorted((row.doc_id, row.size) for row in plan) == [
        (doc_id, len((text or "").split())) for doc_id, text, _ in rows
    ]
    sizes = {
        source: sum(row.size for row in plan if row.source == source)
        for source in doc_counts
    }
    targets = compute_expected_targets(
        sizes,
        dict(zip(doc_counts, (3, 1, 2) * 3)),
        budget_share * sum(sizes.values()),
        2,
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 20
        epochs = int(target // sizes[source]) if target else 0
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 2)}


def test_sampling_is_independent_of_partitioning_and_weighted_by_quality(spark):
    docs = create_documents_df(spark, [(doc_id, "w", "a") for doc_id in range(4_000)])
    quality = expr("if(doc_id % 2 = 0, 3.0, 1.0)")
    plans = [plan_mix(df, [1], 0.1, quality=quality) for df in (docs, docs.coalesce(1))]
    first_run, second_run = (
        collect_sorted_rows(plan, "doc_id", "copies") for plan in plans
    )
    sample_counts = Counter(doc_id % 2 for doc_id, copies in first_run if copies)
    assert (
        first_run == second_run
        and sample_counts.total() == 400
        and 2.3 < sample_counts[0] / sample_counts[1] < 3.5
    )


def test_mix_repeats_whole_rows_and_drops_sources_without_a_weight(spark):
    docs = create_documents_df(
        spark,
        [(1, "w " * 300_000, "long"), (2, "w", None), (3, "w " * 300_001, "unnamed")],
    )
    mixed_df = mix_sources(docs, {"long": 1, None: 1})
    assert mixed_df.columns == docs.columns
    assert collect_sorted_rows(mixed_df, "doc_id") == [(1,), (1,), (2,), (2,)]


def test_duplicate_lines_and_symbols_lower_quality_score(spark):
    docs = create_documents_df(
        spark, [(1, "plain words"), (2, "same\nsame"), (3, "a###")]
    )
    assert collect_sorted_rows(
        docs.select("doc_id", text_quality_score(docs.text).alias("quality"))
    ) == [(1, 1), (2, 0.5), (3, 0.25)]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(create_documents_df(spark, []), [1]).isEmpty()
