"""Batch tokenization using a byte-level BPE file from the ``tokenizers`` library."""

import json
import re
from itertools import chain, pairwise

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

from matchform.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    non_whitespace_mask,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_SENTENCE_ENDS = (".", "!", "?", '."', '!"', '?"', ".)", "…")
_WORDS_PER_CALL = 256
# Rank-based merging is quadratic in the word length.
_LONG_WORD_THRESHOLD = 200
# The byte-level pre-tokenizer's split regex, and the bytes that it maps to themselves.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Largest byte that occurs in the UTF-8 encoding of the Latin blocks.
_LAST_LATIN_BYTE = 0xC8


class ByteBPE:
    """Tokenizer that matches ``tokenizers`` output but encodes each distinct word only once.

    The byte-level pre-tokenizer always splits before the last whitespace preceding a word, and
    merges never cross a split. A text's token ids are therefore the concatenated ids of its words.

    Latin words use ``tiktoken``, which applies the same merges four times as fast. Other words
    fall back to ``tokenizers``, since the two libraries may use different Unicode versions.
    """

    def __init__(self, content: bytes):
        config = json.loads(content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            != ("ByteLevel", False)
            or not pre_tokenizer.get("use_regex", True)
            or any(
                t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"])
                for t in added_tokens
            )
        ):
            raise ValueError(
                "expected a byte-level BPE that leaves white space as it is"
            )
        self._library = Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()

        added_lead_bytes = [token["content"].encode()[0] for token in added_tokens]
        self._starts_word = np.arange(256) > 32
        self._starts_word[_UNICODE_SPACE_LEAD_BYTES + added_lead_bytes] = False
        self._by_rank = _build_rank_encoding(config["model"])
        self._needs_library = np.arange(256) > (
            _LAST_LATIN_BYTE if self._by_rank else -1
        )
        self._needs_library[added_lead_bytes] = True

        ids = range(self._library.get_vocab_size())
        self._lengths = np.array([len(self._library.id_to_token(i)) for i in ids])
        for token in added_tokens:
            self._lengths[token["id"]] = len(token["content"].encode())
        decoded_tokens = [self._library.decode([i]) for i in ids]
        self._stops = np.array(
            [text.endswith(_SENTENCE_ENDS) for text in decoded_tokens]
        )
        self._breaks = np.array(
            [text.endswith(("\n", "。")) for text in decoded_tokens]
        )
        self._spaced = np.array([text.startswith(" ") for text in decoded_tokens])

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of UTF-8 texts into a flat array of token ids and per-text offsets."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = ~non_whitespace_mask(data[:-1]) & self._starts_word.take(
            data[1:]
        )
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_column(data, word_offsets).dictionary_encode()
        ids, id_offsets = self._encode_words(*flatten_binary_column(words.dictionary))
        word_indices = words.indices.to_numpy()
        token_counts = np.diff(id_offsets)[word_indices]
        text_offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(word_offsets, offsets)
        ]
        return ids[concat_ranges(id_offsets[word_indices], token_counts)], text_offsets

    def sentence_starts(self, ids: np.ndarray) -> np.ndarray:
        """Return positions after a line break, or after end punctuation followed by a space."""
        is_sentence_end = (
            self._breaks[ids[:-1]] | self._stops[ids[:-1]] & self._spaced[ids[1:]]
        )
        return np.flatnonzero(is_sentence_end) + 1

    def _encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches. A word with no leading split point starts a new batch."""
        starts, raw = offsets[:-1], data.tobytes()
        second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
        needs_fallback = np.logical_or.reduceat(self._needs_library.take(data), starts)
        needs_fallback |= np.diff(offsets) > _LONG_WORD_THRESHOLD
        starts_batch = (
            non_whitespace_mask(data[starts])
            | ~self._starts_word[second_bytes]
            | run_start_mask(needs_fallback)
        )
        starts_batch[::_WORDS_PER_CALL] = True
        texts = (
            raw[a:b].decode()
            for a, b in pairwise([*starts[starts_batch].tolist(), len(raw)])
        )
        encoded = map(self._encode_text, texts, needs_fallback[starts_batch])
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return ids, np.searchsorted(lengths_to_offsets(self._lengths[ids]), offsets)

    def _encode_text(self, text: str, needs_fallback: bool) -> list[int]:
        if needs_fallback:
            return self._library.encode(text, add_special_tokens=False).ids
        return self._by_rank.encode_ordinary(text)


def _build_rank_encoding(model: dict) -> Encoding | None:
    """Build an equivalent ``tiktoken`` encoding, or return None if ids are not in merge order."""
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged = ["".join(pair) for pair in merges]
    if [model["vocab"][token] for token in merged] != list(
        range(256, 256 + len(merged))
    ):
        return None
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE)
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE}
    char_to_byte |= {chr(code): byte for code, byte in enumerate(non_printable, 256)}
    ranks = {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged]
    }
    return Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
