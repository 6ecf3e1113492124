"""Queries that run the corpus operators over full tables with production settings.

The data directory contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``<name>.parquet``. The queries
return checksums and counts for auditing; call the operators directly to get texts, spans and token IDs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from wattloom.llm.embedding_dedup import embedding_components
from wattloom.llm.extraction import MainTextExtractor
from wattloom.llm.frames import WHITESPACE_PATTERN, read_table
from wattloom.llm.jaccard import jaccard_components
from wattloom.llm.language import LanguageModel, identify_languages
from wattloom.llm.mixing import plan_mix
from wattloom.llm.neighbours import NeighbourIndex
from wattloom.llm.packing import pack_documents
from wattloom.llm.pii import PersonalDataFinder
from wattloom.llm.pii_patterns import PATTERN_KINDS
from wattloom.llm.substrings import remove_repeated_passages
from wattloom.llm.toxicity import ToxicityModel, fit_toxicity

TOXICITY_THRESHOLD = 0.3
MIX_CONFIG = {"weights": (3, 1, 2), "budget_share": 1.5, "max_epochs": 2}
TOKENIZER_FILE = "byte_bpe_50k.json"


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    train_labels_df = read_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's word counts and a hash of its remaining words."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    normalized_text = trim(regexp_replace("text", WHITESPACE_PATTERN, " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix 1.5 times the corpus size."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), **MIX_CONFIG)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    score = train_toxicity_model(spark, data_dir).score("text")
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count, connected component and keep flag at cosine similarity >= 0.95."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using its markup, its URL and a text model trained on all documents."""
    model = LanguageModel.fit(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, along with counts and a hash of the regex-matched spans."""
    docs_df = read_table(spark, data_dir, "documents")
    spans_df = docs_df.select(
        "doc_id", PersonalDataFinder.for_corpus(docs_df).spans("text").alias("found")
    )
    regex_spans = F.filter("found", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(regex_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    digest = sha2(format_spans(regex_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        digest,
        format_spans(col("found")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of each vector whose ID is divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings_df).search(
        embeddings_df.where("vec_id % 100 = 0"), k=10
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages_df = read_table(spark, data_dir, "pages")
    texts_df = pages_df.select(
        "page_id",
        "url",
        MainTextExtractor.fit(pages_df).main_text("html").alias("text"),
    )
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's edge count and connected component at Jaccard similarity >= 0.9 on 3-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), n_words=3, threshold=0.9
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's token ID checksum and position in a packed sequence of up to 1,024 tokens."""
    chunks_df = pack_documents(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(tokenizer_dir)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
