"""Helpers for building small synthetic test corpora."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "size key range row count copies copy shard start high score cell toxic source_no name bytes a.b".split()


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text, source, lang) rows, with conflicting columns added."""
    return with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: Random, n_words: int, vocabulary: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def mutate_words(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` in which each edit replaces one word with zero to two random words."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = generate_words(rng, rng.randrange(3))
    return words


def deduplicate_texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Drop null IDs and keep the text that sorts last for each ID, as the keyed operators do."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))


def get_component_min_ids(adjacency: dict[int, set[int]]) -> dict[int, int]:
    min_ids: dict[int, int] = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in min_ids:
                min_ids[node] = root
                stack += adjacency[node]
    return min_ids
