"""Main text extraction from web pages, using a bidirectional LSTM to classify each text block."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length

from wattloom.llm.arrays import Words, lengths_to_offsets, offsets_to_parent_indices
from wattloom.llm.frames import hash_sample, make_text_udf, text_or_empty
from wattloom.llm.html_blocks import (
    CONTENT_IS_NEARER,
    IN_FURNITURE,
    PATH_BITS,
    Block,
    Box,
    page_blocks,
)
from wattloom.llm.lstm import BidirectionalLstm
from wattloom.llm.page_layouts import MAIN_CONTENT_MARKER, SyntheticPageGenerator

WORD_HASH_BUCKETS = 32
N_NUMERIC_FEATURES = 15
MAX_SAMPLE_PAGE_BYTES = 200_000


@dataclass(frozen=True)
class MainTextExtractor:
    network: BidirectionalLstm

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        sample_pages: int = 400,
        synthetic_pages: int = 1500,
        steps: int = 500,
        width: int = 24,
    ) -> "MainTextExtractor":
        """Train with weak supervision on a hash sample of at most ``sample_pages`` pages of up to 200 kB each.

        Blocks of the sampled pages are labelled where their markup is unambiguous. Their words are also used to
        generate ``synthetic_pages`` pages with other layouts, a third of which have no semantic markup.
        """
        sample = pages.select(text_or_empty("html").alias("html"))
        sample = sample.where(octet_length("html") <= MAX_SAMPLE_PAGE_BYTES)
        sample = [row.html for row in hash_sample(sample, sample_pages).collect()]
        return cls.fit_to(sample, synthetic_pages, steps, width)

    @classmethod
    def fit_to(
        cls, sample: Sequence[str], synthetic_pages: int, steps: int, width: int
    ) -> "MainTextExtractor":
        parsed = list(map(page_blocks, sample))
        generator = SyntheticPageGenerator(
            [
                word
                for blocks in parsed
                for block in blocks
                for word in block.text.split()
            ]
        )
        labelled = [
            (blocks, _labels_from_markup(blocks)) for blocks in parsed if blocks
        ]
        labelled += [
            _labels_from_markers(page_blocks(generator.page()))
            for _ in range(synthetic_pages)
        ]

        inputs, offsets = _featurize_blocks([blocks for blocks, _ in labelled])
        network = BidirectionalLstm.untrained(inputs.shape[1], width)
        network.train(
            list(
                zip(np.split(inputs, offsets[1:-1]), [labels for _, labels in labelled])
            ),
            steps,
        )
        return cls(network)

    def extract(self, pages: Sequence[str]) -> list[str]:
        parsed = [page_blocks(page) for page in pages]
        is_main = iter(
            (self.network.probabilities(*_featurize_blocks(parsed)) >= 0.5).tolist()
        )
        return [
            "\n\n".join([block.text for block in blocks if next(is_main)])
            for blocks in parsed
        ]

    def main_text(self, html: str | Column) -> Column:
        """Return a column with each page's main content blocks, in page order and separated by blank lines.

        Character references are decoded, and whitespace within a block is collapsed to single spaces. Null or empty
        HTML and pages without main content yield an empty string. Pages are parsed in full regardless of length or
        nesting depth. This is a column function, so it does not affect the row count or other columns.
        """
        return make_text_udf(
            lambda pages: pa.array(self.extract(pages.to_pylist()), pa.string()),
            "string",
        )(html)


def _labels_from_markup(blocks: list[Block]) -> np.ndarray:
    """Derive weak labels from markup: 1 for content, 0 for boilerplate and NaN for unlabelled blocks.

    Content nested in boilerplate is unlabelled, as is unmarked text unless the page marks up its main content.
    """
    block_flags = [
        (bool(block.path & CONTENT_IS_NEARER), bool(block.path & IN_FURNITURE))
        for block in blocks
    ]
    labels = {
        (True, False): 1.0,
        (False, True): 0.0,
        (False, False): 0.0 if (True, False) in block_flags else math.nan,
    }
    return np.array([labels.get(flags, math.nan) for flags in block_flags])


def _labels_from_markers(blocks: list[Block]) -> tuple[list[Block], np.ndarray]:
    unmarked = [
        block._replace(text=block.text.replace(MAIN_CONTENT_MARKER, ""))
        for block in blocks
    ]
    return unmarked, np.array(
        [MAIN_CONTENT_MARKER in block.text for block in blocks], float
    )


def _featurize_blocks(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Return per-block features (tag path bits, hashed word frequencies, numeric features) and the page offsets."""
    blocks = [block for page in pages for block in page]
    paths = np.frombuffer(
        b"".join([block.path.to_bytes(PATH_BITS // 8) for block in blocks]), np.uint8
    )
    words = Words.of(
        pc.ascii_lower(pa.array([block.text for block in blocks], pa.string()))
    )
    buckets = offsets_to_parent_indices(words.offsets) * WORD_HASH_BUCKETS + (
        words.names() % WORD_HASH_BUCKETS
    ).astype(np.int64)
    word_features = np.bincount(
        buckets, minlength=len(blocks) * WORD_HASH_BUCKETS
    ).reshape(-1, WORD_HASH_BUCKETS)
    word_features = word_features / (words.counts[:, None] + 4)
    numeric_features = np.array(
        [row for page in pages if page for row in _compute_numeric_features(page)]
    ).reshape(-1, N_NUMERIC_FEATURES)
    features = np.hstack(
        [np.unpackbits(paths).reshape(-1, PATH_BITS), word_features, numeric_features],
        dtype=np.float32,
    )
    return features, lengths_to_offsets([len(page) for page in pages])


def _compute_numeric_features(blocks: list[Block]) -> list[tuple]:
    """Compute text and layout features for each block of a page."""
    non_link_chars = [len(block.text) - block.link_characters for block in blocks]
    char_offsets = lengths_to_offsets(non_link_chars).tolist()
    chars_by_box: Counter[Box] = Counter()
    for block, n_chars in zip(blocks, non_link_chars):
        chars_by_box[block.box] += n_chars
    largest_box = max(chars_by_box, key=chars_by_box.get)
    total = char_offsets[-1] + 1

    def text_fraction(box: Box) -> float:
        return (
            char_offsets[-1 if box.end is None else box.end] - char_offsets[box.first]
        ) / total

    def contains(box: Box, index: int) -> bool:
        return box.first <= index and (box.end is None or index < box.end)

    rows = []
    for index, (text, _, link_characters, box) in enumerate(blocks):
        prev_box = blocks[max(index - 1, 0)].box
        text_features = (
            math.log1p(len(text)) / 3 - 1,
            link_characters / (len(text) + 1),
            text[-1:] in ".!?",
            "©" in text,
        )
        size_features = (
            non_link_chars[index] / total,
            chars_by_box[box] / total,
            text_fraction(box),
            text_fraction(box.outer or box),
        )
        position_features = (
            box is largest_box,
            contains(largest_box, index),
            contains(largest_box.outer or largest_box, index),
        )
        transition_features = (
            box is prev_box,
            box.outer is prev_box.outer,
            math.tanh((box.depth - prev_box.depth) / 2),
        )
        rows.append(
            (
                1,
                *text_features,
                *size_features,
                *position_features,
                *transition_features,
            )
        )
    return rows
