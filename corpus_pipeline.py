"""Build training sequences from raw documents: filter toxic text, deduplicate, mask PII, mix sources and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. Null text is treated as empty: it is never flagged as toxic or as a duplicate, and has
zero weight in the mix. Long texts are not truncated, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from wattloom.llm.frames import read_table, staging, materialize
from wattloom.llm.jaccard import drop_near_duplicates
from wattloom.llm.mixing import mix_sources
from wattloom.llm.packing import pack_documents, build_padded_sequences
from wattloom.llm.pii import PersonalDataFinder, mask_personal_data
from wattloom.llm.queries import (
    MIX_CONFIG,
    TOXICITY_THRESHOLD,
    resolve_tokenizer_path,
    train_toxicity_model,
)
from wattloom.llm.toxicity import drop_toxic
from wattloom.session import build_session
from wattloom.sources.parquet import write_parquet
from wattloom.sources.versions import VersionedOutput


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 over 5-word shingles).

    Rows with a null ID are dropped. Among rows with the same ID, the one whose text sorts last is kept.
    """
    return drop_near_duplicates(docs, n_words=5, threshold=0.8)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped, and text without PII is unchanged."""
    return mask_personal_data(docs, PersonalDataFinder.for_corpus(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the configured source mix, emitting each document zero to two times with its original ID."""
    return mix_sources(docs, **MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens, returning each piece with its token IDs and their CRC32."""
    return pack_documents(docs, resolve_tokenizer_path()).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", deduplicate),
    ("personal_data", mask),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_transform) = STAGES
    with staging(spark) as stage:
        for _, transform in cleaning_stages:
            docs = stage(transform(spark, docs, sf_dir)).rows
        return materialize(final_transform(spark, docs, sf_dir)).rows


def pad(spark: SparkSession, pieces: DataFrame, sf_dir: str) -> DataFrame:
    """Concatenate the packed pieces into padded training sequences."""
    return build_padded_sequences(pieces)


def prepare_corpus(
    spark: SparkSession, data_dir: str, output_path: str
) -> list[tuple[str, int, str]]:
    """Run all stages and pad the sequences, persisting each stage's output under ``output_path``.

    Returns the name, row count and Parquet path of each output. An output is published only once it is fully written,
    and an interrupted job resumes after the last published stage. Use a new ``output_path`` if the documents change.
    """
    docs = read_table(spark, data_dir, "documents")
    results = []
    for name, transform in [*STAGES, ("sequences", pad)]:
        output = VersionedOutput(spark, f"{output_path}/{name}")
        if not output.latest_number():
            version_dir = output.new_folder()
            write_result = write_parquet(
                transform(spark, docs, data_dir), output.resolve(version_dir)
            )
            output.publish(
                {
                    "data_dir": data_dir,
                    "folder": version_dir,
                    "rows": write_result.count,
                }
            )
        manifest = output.latest()
        if manifest["data_dir"] != data_dir:
            raise ValueError(f"{output_path} holds results for {manifest['data_dir']}")
        path = output.resolve(manifest["folder"])
        docs = spark.read.parquet(path)
        results.append((name, manifest["rows"], path))
    return results


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output-path",
        required=True,
        help="where the results go; give it again to resume",
    )
    args = parser.parse_args(argv)
    for name, row_count, path in prepare_corpus(
        build_session(), args.data_dir, args.output_path
    ):
        print(f"{name}: {row_count} rows in {path}")


if __name__ == "__main__":
    main()
