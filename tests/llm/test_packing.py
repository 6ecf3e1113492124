"""Test sequence packing: an exact round trip of the token IDs, and cut points against a brute-force search."""

import os
from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.building import collect_sorted_rows
from tests.llm.corpora import create_documents_df, generate_words
from wattloom.llm.packing import choose_cuts, pack_documents, build_padded_sequences
from wattloom.llm.queries import resolve_tokenizer_path
from wattloom.llm.tokens import TOKEN_DTYPE, TokenEncoder

EDGE_CASE_STRINGS = [
    *" \n\t\r.,'!-aZ9ésßжÐ×中😀\x00\x1c\x85\xa0 　",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[Tokenizer, TokenEncoder]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return tokenizer, TokenEncoder(tokenizer.to_str())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_ids_match_reference_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_choose_cuts_minimizes_cost(segments):
    positions = np.cumsum([0, *[length for length, _ in segments]])
    penalties = dict(zip(positions, [0, *[penalty for _, penalty in segments]]))

    def cost(cuts) -> float:
        return sum(
            8 - (b - a) + penalties[b] if b - a <= 8 else np.inf
            for a, b in pairwise(cuts)
        )

    candidate_cuts = [
        (0, *inner, positions[-1])
        for n in range(len(segments))
        for inner in combinations(positions[1:-1], n)
    ]
    assert cost(choose_cuts(positions, np.array(list(penalties.values())), 8)) == min(
        map(cost, candidate_cuts)
    )


def generate_sentences(rng: Random, count: int) -> str:
    return " ".join(
        " ".join(generate_words(rng, rng.randrange(1, 9))) + "." for _ in range(count)
    )


def test_packing_round_trips_tokens_in_order_with_little_padding(spark):
    rng = Random(0)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    rows = [
        (i * 10**10, generate_sentences(rng, rng.randrange(200)))
        for i in range(-5, 120)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "x " * 5_000),
        (4, generate_sentences(rng, 90_000)),
        (None, "no id"),
        rows[9],
        rows[9],
    ]
    packed_df = pack_documents(
        create_documents_df(spark, rows), resolve_tokenizer_path(), shard_bytes=100_000
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()

    unpacked = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in pieces:
        assert (piece.start, piece.offset) == (
            len(unpacked[piece.doc_id, piece.copy]),
            sequence_lengths[piece.sequence_id],
        )
        unpacked[piece.doc_id, piece.copy] += np.frombuffer(
            piece.token_ids, TOKEN_DTYPE
        ).tolist()
        sequence_lengths[piece.sequence_id] += piece.length
        assert (
            unpacked[piece.doc_id, piece.copy][-1] in (0, tokenizer.token_to_id("."))
            or piece.doc_id == 3
        )
    expected_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in rows
    }
    assert len(unpacked) == len(rows) and all(
        actual_ids == expected_ids[doc_id]
        for (doc_id, _), actual_ids in unpacked.items()
    )
    assert all(piece.doc_tokens == len(expected_ids[piece.doc_id]) for piece in pieces)
    assert [doc_id for doc_id, copy in unpacked if not copy] == [
        None,
        *sorted(expected_ids.keys() - {None}),
    ]
    assert max(sequence_lengths.values()) <= 1024 and sum(
        sequence_lengths.values()
    ) > 0.98 * 1024 * len(sequence_lengths)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    docs = create_documents_df(spark, [(1, "a b c d e"), (2, "a b c")])
    sequences_df = build_padded_sequences(
        pack_documents(docs, resolve_tokenizer_path(), sequence_length=8, end_id=9), 8
    )
    input_ids = sorted(row.input_ids for row in sequences_df.collect())
    assert input_ids == [[64, 275, 269, 9], [64, 275, 269, 288, 304, 9, 0, 0]]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            pack_documents(create_documents_df(spark, []), resolve_tokenizer_path())
        )
        == []
    )
