"""Encode batches of texts as token ids, with a cache so that each distinct word is tokenized only once."""

import codecs
import json
import re
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wattloom.llm.arrays import (
    array_from_buffers,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
)

TOKEN_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 1_000_000

# The byte-level pre-tokenizer never splits a run of letters, with or without a leading space.
_SIMPLE_WORD_PATTERN = re.compile(
    r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481]+"
)
# A byte-level vocabulary maps visible bytes to themselves and all others to code points starting at U+0100.
_INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _INVISIBLE_BYTES.index(b) if b in _INVISIBLE_BYTES else b)
    for b in range(256)
)

_IS_VISIBLE = np.isin(np.arange(256), range(0x21, 0x7F))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# In UTF-8, all non-ASCII whitespace starts with 0xC2, 0xE1, 0xE2 or 0xE3.
_STARTS_VISIBLE = _IS_VISIBLE | np.isin(
    np.arange(256), [*range(0xC3, 0xE1), *range(0xE4, 0x100)]
)


class TokenEncoder:
    """Produces the same ids as a ``tokenizers`` tokenizer without added special tokens, truncation or padding.

    Byte-level BPE never merges across word boundaries, so texts are split into words and each word's ids are
    cached, which is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _preserves_word_boundaries(json.loads(tokenizer_json))
        self._cache = _WordIdCache(self._tokenizer)
        ids = range(self._tokenizer.get_vocab_size())
        decoded = [self._tokenizer.decode([id_]) for id_ in ids]
        self._ends_line = np.array(
            [text.endswith(("\n", "。", "！", "？")) for text in decoded]
        )
        self._ends_in_stop = np.array(
            [text.rstrip("\"')”’»").endswith((".", "!", "?", "…")) for text in decoded]
        )
        self._starts_with_space = np.array(
            [text.startswith(" ") or not self._by_words for text in decoded]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_words:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(
                chain.from_iterable(ids), TOKEN_DTYPE
            ), lengths_to_offsets([len(token_ids) for token_ids in ids])
        data, text_offsets = utf8_bytes(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        encoded_words = pc.dictionary_encode(
            array_from_buffers(data, boundaries, pa.string())
        )
        if len(self._cache) > MAX_CACHED_WORDS:
            self._cache.clear()
        packed_ids = list(
            map(
                self._cache.__getitem__,
                encoded_words.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        token_counts = (
            np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
            // TOKEN_DTYPE.itemsize
        )
        codes = encoded_words.indices.to_numpy()
        ids = np.frombuffer(b"".join(packed_ids), TOKEN_DTYPE)[
            concat_ranges(lengths_to_offsets(token_counts)[codes], token_counts[codes])
        ]
        return (
            ids,
            lengths_to_offsets(token_counts[codes])[
                np.searchsorted(boundaries, text_offsets)
            ],
        )

    def ends_sentence(self, ids: np.ndarray) -> np.ndarray:
        """Return whether each token ends a line, or ends in sentence-final punctuation followed by a space."""
        return self._ends_line[ids] | self._ends_in_stop[ids] & np.roll(
            self._starts_with_space[ids], -1
        )


class _WordIdCache(dict):
    """Caches each word's token ids as packed bytes. Simple words call the model directly, at a third of the cost."""

    def __init__(self, tokenizer: Tokenizer):
        self._encode = tokenizer.encode
        self._merge = tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        if _SIMPLE_WORD_PATTERN.fullmatch(word):
            ids = [
                token.id
                for token in self._merge(
                    codecs.charmap_decode(word.encode(), None, _BYTE_TO_UNICODE)[0]
                )
            ]
        else:
            ids = self._encode(word, add_special_tokens=False).ids
        packed_ids = self[word] = array("I", ids).tobytes()
        return packed_ids


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and config["model"]["type"] == "BPE"
        and not any(
            config["model"].get(key)
            for key in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            re.fullmatch(r"<[A-Za-z0-9_|/]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer always splits, regardless of the surrounding text."""
    previous, current = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & _IS_VISIBLE[
        previous
    ]
    is_boundary[1:-1] |= ((current == ord(".")) | (current == ord(","))) & _IS_LETTER[
        previous
    ]
    is_boundary[:-2] |= (previous == ord(" ")) & _STARTS_VISIBLE[current]
    is_boundary[2:-1] |= (
        _IS_VISIBLE[data[:-2]] & (data[1:-1] == ord("\n")) & _STARTS_VISIBLE[data[2:]]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
