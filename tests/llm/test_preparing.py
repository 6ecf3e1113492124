"""Test that the corpus pipeline job persists stage outputs and resumes after an interruption."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

import corpus_pipeline


def test_interrupted_job_resumes_without_rerunning_completed_stages(
    spark, small_dir, medium_dir, tmp_path, monkeypatch, stop_at_publish, capsys
):
    input_counts = []

    def passthrough_stage(spark, docs, data_dir):
        input_counts.append(docs.count())
        return docs

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("all", passthrough_stage), corpus_pipeline.STAGES[-1]],
    )
    with stop_at_publish("packing"):
        corpus_pipeline.prepare_corpus(spark, small_dir, str(tmp_path))
    corpus_pipeline.main(["--data-dir", small_dir, "--output-path", str(tmp_path)])
    _, (_, _, pieces_path), (_, n_sequences, sequences_path) = (
        corpus_pipeline.prepare_corpus(spark, small_dir, str(tmp_path))
    )

    assert (
        len(input_counts) == 1
        and f"all: {input_counts[0]} rows" in capsys.readouterr().out
    )
    packed_totals = (
        spark.read.parquet(pieces_path)
        .agg(count_distinct("sequence_id"), F.sum("length"))
        .first()
    )
    assert tuple(packed_totals) == (
        n_sequences,
        spark.read.parquet(sequences_path).agg(F.sum("n_tokens")).first()[0],
    )
    with pytest.raises(ValueError, match="holds results for"):
        corpus_pipeline.prepare_corpus(spark, medium_dir, str(tmp_path))
