"""Tests for toxicity grammar matching and accuracy on held-out documents. The abusive examples are synthetic."""

from random import Random

import pyarrow as pa
import pytest

from tests.building import create_df, collect_sorted_rows
from tests.llm.corpora import (
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from wattloom.llm.abuse_grammar import FEATURES, Lexicon, compose_grammar
from wattloom.llm.toxicity import drop_toxic, fit_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def grammar():
    return compose_grammar()


@pytest.mark.parametrize(
    ("text", "features"),
    [
        ("What an IDIOT!", "insult"),
        ("You are an idiot", "insult aimed"),
        ("idiot, you", "insult aimed"),
        ("You are not an idiot", "insult negated"),
        ("Not now. Idiot", "insult"),
        ("She said you are an idiot", "insult reported"),
        ("The word “idiot” is rude", "insult reported"),
        ('"Sorry"\nYou’re an idiot', "insult aimed"),
        ("I will kill you", "threat aimed intended"),
        ("I would never hurt you", ""),
        ("He shouted that he will kill her", ""),
        ("Kill the stuck process before you leave", ""),
        ("you dunderheads", "insult aimed doubt"),
    ],
)
def test_clause_features_depend_on_full_pattern(grammar, text, features):
    weights = (
        Lexicon({"idiot": 1.0}, {"dunder": 0.8})
        .match(pa.array([text]), grammar)
        .features.sum(axis=0)
    )
    assert [
        name for name, weight in zip(FEATURES, weights) if weight
    ] == features.split()


def test_falls_back_to_seed_grammar_without_labels_and_keeps_edge_case_rows(spark):
    model = fit_toxicity(
        create_documents_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "ok"),
        (3, "You are not an idiot."),
        (4, "Take out the trash."),
        (4, "so"),
    ]
    toxic_rows = [
        (5, "You are an idiot."),
        (6, "I will kill you"),
        (7, "fine. " * 500_000 + "You stupid moron! " * 9),
    ]
    docs_df = create_documents_df(spark, clean_rows + toxic_rows)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert set(collect_sorted_rows(filtered_df, "doc_id", "text")) == set(clean_rows)
    assert drop_toxic(create_documents_df(spark, []), model).isEmpty()


def test_learns_new_insults_and_stems_without_overfitting_to_near_duplicates(spark):
    rng = Random(0)

    def generate_text(is_toxic: bool, suffixes: str) -> str:
        words = generate_words(rng, 60, 300) + [
            f"zorg{rng.choice(suffixes)}" for _ in range(3 * is_toxic)
        ]
        return " ".join(rng.sample(words, len(words)))

    train_rows = [
        (doc_id, generate_text(doc_id % 8 == 0, "abcdef"), int(doc_id % 8 == 0))
        for doc_id in range(400)
    ]
    train_rows += [
        (doc_id, f"{train_rows[0][1]} by quiet meadow paths we w{doc_id}", 1)
        for doc_id in range(400, 440)
    ]
    labels_df = create_df(
        spark,
        [(doc_id, toxic) for doc_id, _, toxic in train_rows]
        + [(None, 1), (1, None), (10**9, 1)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(
        create_documents_df(spark, [row[:2] for row in train_rows]),
        labels_df.withColumn("text", labels_df.toxic),
    )

    holdout_rows = [
        (doc_id, generate_text(doc_id % 2, "uvwxyz") + " by quiet meadow paths")
        for doc_id in range(100)
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, holdout_rows))
    assert collect_sorted_rows(drop_toxic(docs_df, model), "doc_id") == [
        (doc_id,) for doc_id in range(0, 100, 2)
    ]
    assert "meadow" not in model.lexicon.words
