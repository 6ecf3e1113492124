"""Tests for the built-in corpus queries and the corpus pipeline on the sample data."""

import hashlib
import html
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.building import collect_sorted_rows
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import create_documents_df
from wattloom.llm import queries, queries_sql
from wattloom.llm.frames import staging
from wattloom.llm.pii_patterns import KINDS, pattern_spans
from wattloom.llm.tokens import TOKEN_DTYPE

QUERIES = [
    corpus_pipeline.run,
    queries.repeated_passage_removal,
    queries.source_mix,
    queries.toxicity_scores,
    queries.embedding_duplicates,
    queries.page_languages,
    queries.personal_data_spans,
    queries.nearest_neighbours,
    queries.page_main_texts,
    queries.similar_documents,
    queries.packed_pieces,
]


@pytest.fixture(scope="module")
def result_of(spark, medium_dir):
    """Run all queries concurrently, since each spends most of its time waiting on small inputs."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(lambda run=query: run(spark, medium_dir).toArrow())
            for query in QUERIES
        }
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def beside(result_of, medium_dir):
    def join_with_input(query, table: str) -> pd.DataFrame:
        input_pdf = pd.read_parquet(f"{medium_dir}/{table}.parquet")
        joined_pdf = (
            result_of(query)
            .to_pandas()
            .merge(input_pdf, on=input_pdf.columns[0], suffixes=("", "_given"))
        )
        assert set(joined_pdf[input_pdf.columns[0]]) == set(
            input_pdf[input_pdf.columns[0]]
        )
        return joined_pdf

    return join_with_input


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passage_removal, queries_sql.WORDS_AFTER_SUBSTRING_DEDUP),
        (queries.similar_documents, queries_sql.JACCARD_COMPONENTS),
    ],
    ids=["passages", "documents"],
)
def test_exact_queries_match_reference_sql(result_of, medium_dir, query, sql):
    assert_same_rows(result_of(query), run_sql(sql, medium_dir))


def test_source_mix_upsamples_corpus_by_50_percent(beside):
    plan = beside(queries.source_mix, "documents")
    assert plan.taken.sum() == pytest.approx(1.5 * plan["size"].sum(), rel=0.01)
    assert (plan.taken <= 2 * plan["size"]).all()


def test_toxicity_has_high_recall_and_few_false_positives_on_holdout(beside):
    scored = beside(queries.toxicity_scores, "labels")
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored.doc_id
    ]
    flag_rates = scored[scored.held_out].groupby("toxic").predicted.mean()
    assert flag_rates[1] > 0.85 and flag_rates[0] < 0.03


def test_vector_searches_return_results_for_every_query(beside, result_of):
    ids = beside(queries.embedding_duplicates, "embeddings").vec_id
    neighbour_counts = Counter(
        result_of(queries.nearest_neighbours)["query_id"].to_pylist()
    )
    assert neighbour_counts == dict.fromkeys(ids[ids % 100 == 0], 10)


def test_detected_language_matches_declared_language(beside):
    pages = beside(queries.page_languages, "pages")
    assert (pages.text_lang == pages.declared_lang).mean() > 0.98 and (
        pages.lang == pages.declared_lang
    ).mean() > 0.99


def test_pii_output_hashes_and_retains_all_pattern_spans(beside):
    for row in beside(queries.personal_data_spans, "documents").itertuples():
        base_spans = [
            f"{KINDS[span.kind]}:{span.start}:{span.end}"
            for span in pattern_spans(row.text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(
            base_spans
        ) and set(base_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]|AKIA", row.text)


def test_main_text_matches_article_element(beside):
    for row in beside(queries.page_main_texts, "pages").itertuples():
        article = row.html.partition("<article>")[2].partition("</article>")[0]
        blocks = [
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("<p>|<h1>", article)
        ]
        assert row.text == "\n\n".join(
            " ".join(block) for block in blocks if block
        ) and row.n_chars == len(row.text)


def test_packed_checksums_match_tokenizer_ids(beside):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    for _, pieces in beside(queries.packed_pieces, "documents").groupby("doc_id"):
        ids = np.array(
            [*tokenizer.encode(pieces.text.iloc[0], add_special_tokens=False).ids, 0],
            TOKEN_DTYPE,
        )
        assert pieces.length.sum() == len(ids)
        assert pieces.ids_crc32.tolist() == [
            zlib.crc32(ids[start : start + length])
            for start, length in zip(pieces.start, pieces.length)
        ]


def test_packed_sequences_reflect_every_pipeline_stage(result_of):
    pieces = result_of(corpus_pipeline.run).to_pandas().sort_values("start")
    scores = result_of(queries.toxicity_scores).to_pandas()
    components = result_of(queries.similar_documents).to_pandas()
    assert not scores[scores.doc_id.isin(pieces.doc_id)].predicted.any()
    assert components[components.doc_id.isin(pieces.doc_id)].component_id.is_unique
    assert set(pieces["copy"]) == {0, 1} and pieces.doc_id.nunique() > 0.6 * len(scores)
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    packed = pieces[pieces["copy"] == 0].groupby("doc_id").token_ids.agg(b"".join)
    texts = [
        tokenizer.decode(np.frombuffer(token_bytes, TOKEN_DTYPE)[:-1])
        for token_bytes in packed
    ]
    assert not any(map(pattern_spans, texts)) and any(
        "[EMAIL]" in text for text in texts
    )


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "no rows"])
def test_every_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, is_empty):
    # The insult and the email address are synthetic test data.
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "You stupid idiot!"),
        *[(4, "ann@example.org")] * 2,
    ]
    docs_df = create_documents_df(
        spark,
        [] if is_empty else [*rows, (5, "word " * 100_000, "a"), (6, "WORD " * 9, "a")],
    )
    columns, ids_per_stage = docs_df.columns, []
    with staging(spark) as stage:
        for _, step in corpus_pipeline.STAGES:
            assert docs_df.columns == columns
            docs_df = stage(step(spark, docs_df, small_dir)).rows
            ids_per_stage.append(
                [
                    doc_id
                    for (doc_id,) in collect_sorted_rows(
                        docs_df.select("doc_id").distinct()
                    )
                ]
            )
    expected = [
        [1, 2, 4, 5, 6, None],
        [1, 2, 4, 5],
        [1, 2, 4, 5],
        [1, 2, 4, 5],
        [1, 2, 4, 5],
    ]
    assert ids_per_stage == ([[]] * 5 if is_empty else expected)
