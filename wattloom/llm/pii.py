"""Find and mask personal data: a semi-Markov random field adds to what the standard patterns find."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, regexp_extract_all

from wattloom.llm.arrays import slice_bounds
from wattloom.llm.frames import hash_sample, text_function, text_or_empty
from wattloom.llm.pii_examples import Example, made_up_examples
from wattloom.llm.pii_features import candidates
from wattloom.llm.pii_patterns import KINDS, Span, pattern_spans
from wattloom.llm.semi_markov import OUTSIDE, SemiMarkovField

# Dense numbers give several candidates per character, so this much text is labelled at a time. A longer text is
# labelled in parts, each of which sees well beyond its own ends.
PART_CHARACTERS, PART_MARGIN = 30_000, 2_000
WORDS_PER_SAMPLE_DOC = 40

SPANS = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class PersonalDataFinder:
    """Its column functions take any text column, and so leave rows, ids and all other columns as they are."""

    field: SemiMarkovField

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> "PersonalDataFinder":
        """Learn from short lines and the spans of their entities."""
        segments, starts, ends = candidates([text for text, _ in examples])
        true = {
            (row, span.start, span.end): span.kind
            for row, (_, spans) in enumerate(examples)
            for span in spans
        }
        kinds = [
            true.get(place, OUTSIDE)
            for place in zip(segments.sequence.tolist(), starts.tolist(), ends.tolist())
        ]
        return cls(SemiMarkovField.fit(segments, np.array(kinds), len(KINDS)))

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, sample_docs: int = 200, n_examples: int = 4000
    ) -> "PersonalDataFinder":
        """Learn from made-up entities set among words from at most ``sample_docs`` documents, chosen by hash."""
        sample = hash_sample(
            docs.select(text_or_empty("text").alias("text")), sample_docs
        )
        words = F.slice(
            regexp_extract_all("text", lit(r"\b\p{L}{1,20}\b"), 0),
            1,
            WORDS_PER_SAMPLE_DOC,
        )
        ordinary = [word for (own,) in sample.select(words).collect() for word in own]
        return cls.fit(made_up_examples(ordinary, n_examples))

    def spans(self, text: str | Column) -> Column:
        """Each whole text's spans, by start and then kind: ``kind``, ``start``, ``end`` and ``by_pattern``.

        Places are in code points, end exclusive. All spans of the patterns stay, also where their kinds overlap.
        The field adds its entities that overlap none of them: disguised addresses, local phone numbers, credentials,
        introduced names and more. Null and empty texts have no spans, and long ones are read to their end.
        """

        def described(texts: pa.Array) -> pa.Array:
            rows = [[] for _ in range(len(texts))]
            for row, _, spans in self._find(texts):
                rows[row] = [
                    (KINDS[span.kind], span.start, span.end, by_pattern)
                    for span, by_pattern in spans
                ]
            return pa.array(rows, _SPANS)

        return text_function(described, SPANS)(text)

    def masked(self, text: str | Column) -> Column:
        """The text with a mark such as ``[EMAIL]`` for each span; overlapping spans share one. Null stays null."""

        def changed(texts: pa.Array) -> pa.Array:
            rows = [None] * len(texts)
            for row, whole, spans in self._find(texts):
                parts, done = [], 0
                for span, _ in spans:
                    if span.start >= done:
                        parts += [
                            whole[done : span.start],
                            f"[{KINDS[span.kind].upper()}]",
                        ]
                    done = max(done, span.end)
                rows[row] = "".join([*parts, whole[done:]]) if spans else None
            return pa.array(rows, pa.string())

        return coalesce(text_function(changed, "string")(text), text)

    def label(self, texts: Sequence[str]) -> list[list[Span]]:
        """The field's own best labelling of each whole text."""
        parts = [
            (
                row,
                max(0, own - PART_MARGIN),
                own,
                min(len(text), own + PART_CHARACTERS + PART_MARGIN),
            )
            for row, text in enumerate(texts)
            for own in range(0, len(text), PART_CHARACTERS)
        ]
        entities = [[] for _ in texts]
        sizes = pa.array([end - first for _, first, _, end in parts], pa.int64())
        for start, stop in slice_bounds(sizes, PART_CHARACTERS):
            regions = [
                texts[row][first:end] for row, first, _, end in parts[start:stop]
            ]
            segments, starts, ends = candidates(regions, self.field)
            for segment, kind in self.field.decode(segments):
                row, first, own, _ = parts[start + segments.sequence[segment]]
                if own <= first + starts[segment] < own + PART_CHARACTERS:
                    entities[row].append(
                        Span(
                            first + int(starts[segment]),
                            kind,
                            first + int(ends[segment]),
                        )
                    )
        return entities

    def _find(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, str, list[tuple[Span, bool]]]]:
        """For every text: its row, itself and its sorted spans."""
        wholes = texts.to_pylist()
        for row, (text, entities) in enumerate(zip(wholes, self.label(wholes))):
            known = pattern_spans(text)
            starts, reach = [span.start for span in known], [
                0,
                *accumulate((span.end for span in known), max),
            ]
            added = [
                span
                for span in entities
                if reach[bisect_left(starts, span.end)] <= span.start
            ]
            yield row, text, sorted(
                [(span, True) for span in known] + [(span, False) for span in added]
            )


def mask_personal_data(docs: DataFrame, finder: PersonalDataFinder) -> DataFrame:
    """All rows and columns, with ``text`` masked and ``n_chars``, if there is one, counted anew."""
    masked = docs.withColumn("text", finder.masked("text"))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
