"""Generate candidate PII spans and extract span-level features."""

import re
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa

from wattloom.llm.arrays import (
    array_from_buffers,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from wattloom.llm.pii_patterns import LUHN_DOUBLED
from wattloom.llm.semi_markov import NUM_FEATURE_BUCKETS, Segments, SemiMarkovField

MAX_ENTITY_TOKENS = 16

# Context words that suggest a nearby entity, grouped by cue class.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau mme sra",
    "street": "street avenue ave road rd lane drive boulevard blvd",
    "credential": "password passwd pwd passphrase token secret api_key apikey access_key bearer",
    "at": "at @",
    "dot": "dot",
    "domain": "com org net edu gov io",
}
# Tokens with a provider prefix get the word shape of a key, even if they contain only letters.
SECRET_KEY_PREFIXES = ("AKIA",)

_WORD_CHAR_RE = re.compile(r"[\w\u0300-\u036f]")
_SYMBOL_RE = re.compile(r"\S|\n")
_CUE_CLASS = {word: cue for cue, words in CUE_WORDS.items() for word in words.split()}
_LUHN_DOUBLED = np.array(LUHN_DOUBLED)
_MAX_DIGITS = 21
_HASH_BASE = 0x9E3779B97F4A7C15
_SLOT_SHIFT = 64 - (NUM_FEATURE_BUCKETS - 1).bit_length()


class _TokenAttributes(NamedTuple):
    word: int
    shape: int
    outline: int
    is_word: bool
    is_plain: bool
    may_open: bool
    digits: int
    is_octet: bool
    is_at: bool
    is_dot: bool
    is_break: bool


def _get_token_attributes(token: str) -> _TokenAttributes:
    word, is_word, is_number = (
        token.lower(),
        token[0].isalnum(),
        token.isascii() and token.isdigit(),
    )
    cue = _CUE_CLASS.get(word) or _CUE_CLASS.get(word.rpartition("_")[2])
    length_bucket = min(len(token) // 4, 11)
    if is_number:
        coarse_shape, shape = "9", f"9:{min(len(token), 20)}"
        word = f"{shape}:{token[0] == '0'}"
    elif token.isalpha() and not token.startswith(SECRET_KEY_PREFIXES):
        coarse_shape, shape = "x", (
            "Xx"
            if token.istitle()
            else f"X:{length_bucket}" if token.isupper() else "x"
        )
    elif is_word:
        coarse_shape, shape, word = (
            "x9",
            f"x9:{length_bucket}:{token.isupper()}:{not word.strip('0123456789abcdef')}",
            word[:4],
        )
    else:
        coarse_shape = shape = token
    if cue:
        coarse_shape, shape = cue, f"{cue}:{shape}"
    return _TokenAttributes(
        *(crc32(feature.encode()) for feature in (word, shape, coarse_shape)),
        is_word=is_word and not is_number,
        is_plain=is_word and cue not in ("at", "dot"),
        may_open=is_word or token in "+(",
        digits=len(token) * is_number,
        is_octet=is_number and len(token) <= 3 and int(token) <= 255,
        is_at=cue == "at",
        is_dot=cue == "dot" or token == ".",
        is_break=token == "\n",
    )


def _tokenize(text: str) -> tuple[np.ndarray, np.ndarray, _TokenAttributes]:
    """Return token start offsets, end offsets and attributes.

    A token is a run of word characters and combining accents, a single symbol or a newline.
    """
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    char_classes = np.zeros(code_points.max() + 1, np.uint8)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        char_classes[code_point] = (
            2
            if _WORD_CHAR_RE.match(chr(code_point))
            else bool(_SYMBOL_RE.match(chr(code_point)))
        )
    char_classes = char_classes.take(code_points)
    in_token = char_classes > 0
    is_boundary = np.concatenate(
        [[True], char_classes[:-1] + char_classes[1:] < 4, [True]]
    )
    starts = np.flatnonzero(in_token & is_boundary[:-1])
    ends = np.flatnonzero(in_token & is_boundary[1:]) + 1

    encoded = array_from_buffers(
        code_points[in_token], 4 * lengths_to_offsets(ends - starts), pa.binary()
    ).dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    occurrence_idx = np.zeros(len(encoded.dictionary), np.int64)
    occurrence_idx[token_ids] = np.arange(len(token_ids))
    vocabulary = [
        text[start:end]
        for start, end in zip(
            starts[occurrence_idx].tolist(), ends[occurrence_idx].tolist()
        )
    ]
    return (
        starts,
        ends,
        _TokenAttributes(*_build_attribute_columns(vocabulary).take(token_ids, axis=1)),
    )


def _build_attribute_columns(tokens: list[str]) -> np.ndarray:
    """Build the attribute matrix, with one column per token.

    Non-cue words with the same casing differ only in their word hash, so their other attributes are computed once
    from a single-letter placeholder.
    """
    words = [token.lower() for token in tokens]
    canonical_tokens = [
        (
            ("x" if token == word else "X" if token.istitle() else token)
            if token.isalpha() and word not in _CUE_CLASS
            else token
        )
        for token, word in zip(tokens, words)
    ]
    token_to_id = {
        token: idx
        for idx, token in enumerate(dict.fromkeys(["x", "X", *canonical_tokens]))
    }
    token_ids = np.fromiter(
        map(token_to_id.get, canonical_tokens), np.int64, len(tokens)
    )
    columns = np.array(
        [
            _get_token_attributes(unicodedata.normalize("NFC", token))
            for token in token_to_id
        ],
        np.int64,
    ).T.take(token_ids, 1)
    columns[0] = np.where(
        token_ids < 2,
        np.fromiter(map(crc32, map(str.encode, words)), np.int64, len(words)),
        columns[0],
    )
    return columns


class CandidateSpans(NamedTuple):
    """Candidate segments and their code point offsets within each input text."""

    segments: Segments
    starts: np.ndarray
    ends: np.ndarray


def find_candidate_spans(
    texts: Sequence[str], model: SemiMarkovField | None = None
) -> CandidateSpans:
    """Enumerate single-line spans of up to ``MAX_ENTITY_TOKENS`` tokens that do not end in a symbol.

    If ``model`` is given, prune spans that are guaranteed to score lower than labelling their tokens as outside.
    Pruning does not change the model's best labelling.
    """
    joined_text = "\n\n" + "".join(f"{text}\n\n" for text in texts)
    text_starts = 2 + lengths_to_offsets([len(text) + 2 for text in texts])
    token_starts, token_ends, attrs = _tokenize(joined_text)

    line_breaks = np.flatnonzero(attrs.is_break)
    span_starts = np.flatnonzero(attrs.may_open)
    max_ends = np.minimum(
        line_breaks[np.searchsorted(line_breaks, span_starts)],
        span_starts + MAX_ENTITY_TOKENS,
    )
    plain_offsets = lengths_to_offsets(attrs.is_plain)
    span_counts = plain_offsets[max_ends] - plain_offsets[span_starts]
    first = np.repeat(span_starts, span_counts)
    last = np.flatnonzero(attrs.is_plain)[
        concat_ranges(plain_offsets[span_starts], span_counts)
    ]

    has_leading_space = np.append(True, token_starts[1:] > token_ends[:-1]) | (
        np.roll(attrs.is_break, 1) > 0
    )
    digits = "".join(
        joined_text[token_starts[idx] : token_ends[idx]]
        for idx in np.flatnonzero(attrs.digits)
    )
    features = _SpanFeatures(attrs, has_leading_space | attrs.is_break, digits)
    if model is not None:
        keep_mask = model.may_win(features.ceilings(model, first, last))
        first, last = first[keep_mask], last[keep_mask]
    text_idx = np.searchsorted(text_starts, token_starts[first], side="right") - 1
    text_offsets = text_starts[text_idx]
    segment_starts = first - np.searchsorted(token_starts, text_offsets)
    segments = Segments(
        text_idx, segment_starts, last - first + 1, features.slots(first, last)
    )
    return CandidateSpans(
        segments, token_starts[first] - text_offsets, token_ends[last] - text_offsets
    )


class _SpanFeatures:
    """Span features in four groups: first token, last token, counts and word shape sequence.

    The first three groups are shared by many spans, so their scores are computed once and reused.
    """

    def __init__(
        self, attrs: _TokenAttributes, has_leading_space: np.ndarray, digits: str
    ):
        word = attrs.word
        shape = attrs.shape
        coarse_shape = attrs.outline
        prev_word_idx = np.roll(
            np.maximum.accumulate(
                np.arange(len(word)) * (attrs.is_word | attrs.is_break)
            ),
            1,
        )
        self._word = word
        self._previous = np.roll(word, 1)
        self._outline_before = coarse_shape[prev_word_idx]
        self._digits = digits
        self._digit_offsets = lengths_to_offsets(attrs.digits)
        self._opening = _hash_features(
            "opening",
            (np.zeros_like(word),),
            (
                np.roll(shape, 1),
                np.roll(has_leading_space, 1),
                has_leading_space,
                coarse_shape,
            ),
            *[
                (column,)
                for column in (word, shape, word[prev_word_idx], shape[prev_word_idx])
            ],
            (np.roll(word, 2), self._previous),
        )
        self._closing = _hash_features(
            "closing",
            (
                np.roll(shape, -1),
                np.roll(has_leading_space, -1),
                np.roll(has_leading_space, -2),
                coarse_shape,
            ),
            *[(column,) for column in (word, shape, np.roll(word, -1))],
        )

        # Bit-pack the counts so one prefix sum covers them all: six bits each, with the digit count in the high bits.
        gap_counts = (
            has_leading_space << 6 | (attrs.is_plain & np.roll(attrs.is_plain, 1)) << 12
        )
        token_counts = (
            1,
            attrs.is_word,
            attrs.is_at,
            attrs.is_dot,
            np.minimum(attrs.digits, _MAX_DIGITS),
        )
        token_counts = sum(
            count << 6 * field_idx for field_idx, count in enumerate(token_counts, 3)
        )
        self._counts = _PrefixSum(token_counts + gap_counts, not_at_start=gap_counts)
        self._octets = _PrefixSum(attrs.is_octet)

        # Polynomial rolling hash of shapes and spacing. Dividing by the starting power makes it position-independent.
        powers, self._inverse_powers = (
            np.cumprod(np.full(len(word), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        self._spellings = [
            _PrefixSum(
                splitmix64((2 * shapes + has_leading_space).view(np.uint64)) * powers
            )
            for shapes in (shape, coarse_shape)
        ]

    def slots(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        boundary_features = [buckets[first] for buckets in self._opening] + [
            buckets[last] for buckets in self._closing
        ]
        span_features = _hash_count_features(
            self._tallies(first, last)
        ) + self._spelled(first, last)
        return np.column_stack(boundary_features + span_features).astype(np.uint16)

    def ceilings(
        self, model: SemiMarkovField, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each span's score across all entity kinds."""
        encoded_counts = pa.array(self._tallies(first, last)).dictionary_encode()
        upper_bounds = model.ceilings(
            _hash_count_features(encoded_counts.dictionary.to_numpy())
        ).take(encoded_counts.indices.to_numpy())
        upper_bounds += (
            model.ceilings(self._opening)[first] + model.ceilings(self._closing)[last]
        )
        for buckets in self._spelled(first, last):
            upper_bounds += model.top_weights[buckets]
        return upper_bounds

    def _tallies(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return each span's bit-packed counts. The lowest bit is set if its digits fail the Luhn check."""
        packed_counts = self._counts.over(first, last)
        digit_rows = np.flatnonzero(packed_counts >= 1 << 42)
        packed_counts[digit_rows] += ~_passes_luhn(
            self._digits, self._digit_offsets, first[digit_rows], last[digit_rows]
        )
        return packed_counts

    def _spelled(self, first: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
        inverse_powers = self._inverse_powers[first]
        shape_hash, coarse_shape_hash = (
            prefix_sum.over(first, last) * inverse_powers
            for prefix_sum in self._spellings
        )
        return _hash_features(
            "spelled",
            (shape_hash,),
            (coarse_shape_hash, self._octets.over(first, last)),
            (coarse_shape_hash, self._word[first]),
            (coarse_shape_hash, self._outline_before[first]),
            (shape_hash, self._previous[first]),
        )


class _PrefixSum:
    """Prefix sums for inclusive range queries, excluding the first token's ``not_at_start`` contribution."""

    def __init__(self, values: np.ndarray, not_at_start: np.ndarray | int = 0):
        self._after = np.cumsum(values)
        self._before = self._after - values + not_at_start

    def over(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self._after[last] - self._before[first]


def _hash_count_features(packed_counts: np.ndarray) -> list[np.ndarray]:
    fails_luhn, n_spaces, n_plain_gaps, n_tokens, n_words, n_ats, n_dots = (
        packed_counts >> shift & 63 for shift in range(0, 42, 6)
    )
    n_digits = np.minimum(packed_counts >> 42, _MAX_DIGITS)
    n_words = np.minimum(n_words, 4)
    n_plain_gaps = np.minimum(n_plain_gaps, 4)
    return _hash_features(
        "counted",
        (n_tokens, n_spaces),
        (n_digits, n_words),
        ((n_digits >= 13).astype(np.int64), n_words, fails_luhn),
        (np.minimum(n_ats, 2), np.minimum(n_dots, 1), n_plain_gaps),
        (n_words, n_plain_gaps),
    )


def _hash_features(group: str, *templates: tuple[np.ndarray, ...]) -> list[np.ndarray]:
    """Hash each feature template's 64-bit integer columns to bucket indices."""
    buckets = []
    for template_idx, (head, *rest) in enumerate(templates):
        hashes = head.view(np.uint64) ^ crc32(f"{group} {template_idx}".encode()) << 32
        hashes *= _HASH_BASE
        for column in rest:
            hashes ^= column.view(np.uint64)
            hashes *= _HASH_BASE
        hashes >>= _SLOT_SHIFT
        buckets.append(hashes.view(np.int64))
    return buckets


def _passes_luhn(
    digits: str, token_offsets: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return whether each span's digits pass the Luhn check.

    The doubled positions depend on where the span ends, so one prefix sum is computed per parity.
    """
    values = np.frombuffer(digits.encode(), np.uint8) - ord("0")
    parity = np.arange(len(values)) % 2
    prefix_sums = np.array(
        [
            lengths_to_offsets(
                np.where(parity == doubled_parity, _LUHN_DOUBLED[values], values)
            )
            for doubled_parity in (0, 1)
        ]
    )
    start = token_offsets[first]
    end = token_offsets[last + 1]
    return (prefix_sums[end % 2, end] - prefix_sums[end % 2, start]) % 10 == 0
