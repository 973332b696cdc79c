"""Pre-tokenize texts into words, processing each distinct piece of text only once."""

import re
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import to_binary_array, raw_bytes
from tallyhouse.llm.merges import PLACEHOLDER, token_to_bytes
from tallyhouse.llm.vocabularies import (
    TokenizerFile,
    has_plain_added_tokens,
    get_stage_steps,
)
from tallyhouse.llm.words import Words

# The split pattern of word-level BPE tokenizers. None of its alternatives matches whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers whose output for a word does not depend on its context.
_LOWERCASE = {"type": "Lowercase"}
_PER_WORD_NORMALIZERS = [
    {"type": "NFC"},
    _LOWERCASE,
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Both the word-level and byte-level patterns split Latin letters and trailing punctuation into two words.
_PLAIN_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]+)?")


class EncodedPieces(NamedTuple):
    """Text ``t`` consists of ``distinct[code]`` for each code in ``codes[offsets[t]:offsets[t + 1]]``."""

    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def ignores_whitespace(settings: dict) -> bool:
    """Return whether a tokenizer drops all whitespace and tokenizes each word independently of its context."""
    first_step, *other_steps = get_stage_steps(settings, "pre_tokenizer") or [None]
    byte_mapping_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": False,
    }
    return (
        first_step == _WORD_SPLIT
        and all(step.items() >= byte_mapping_config.items() for step in other_steps)
        and all(
            step in _PER_WORD_NORMALIZERS
            for step in get_stage_steps(settings, "normalizer")
        )
        and has_plain_added_tokens(settings)
    )


class ByteLevelPreTokenizer:
    """Splits out a byte-level tokenizer's added tokens, then normalizes and pre-tokenizes with ``tokenizers``."""

    def __init__(self, tokenizer: TokenizerFile):
        settings = tokenizer.settings()
        hf_tokenizer = Tokenizer.from_buffer(tokenizer.content.value)
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self._lowercases = _LOWERCASE in get_stage_steps(settings, "normalizer")
        self._is_word_level = ignores_whitespace(settings)
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        self._is_byte_level = (
            settings["pre_tokenizer"].items() >= byte_level_config.items()
            and not settings["normalizer"]
        )
        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def cut(self, texts: pa.Array) -> EncodedPieces:
        """Split texts into dictionary-encoded pieces, only at whitespace known not to affect tokenization."""
        if self._is_word_level:
            words = Words(texts)
            return EncodedPieces(
                _to_numpy_strings(words.vocabulary), words.codes, words.offsets
            )
        data, offsets = raw_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._is_byte_level:
            is_boundary[_find_boundary_spaces(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, boundaries).dictionary_encode()
        return EncodedPieces(
            _to_numpy_strings(encoded.dictionary),
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def words(self, pieces: Iterable[str]) -> tuple[pa.ListArray, list[int]]:
        """Return each piece's words as bytes, with placeholders for added tokens, and the added token ids."""
        added_ids = []
        is_known_pattern = self._is_word_level or self._is_byte_level

        def pre_tokenize(piece: str) -> list[bytes | str]:
            if is_known_pattern and (match := _PLAIN_WORD.fullmatch(piece)):
                letters = match[1].lower() if self._lowercases else match[1]
                return [letters, match[2]] if match[2] else [letters]
            piece_words = []
            for part in filter(None, self._around_added.split(piece)):
                if part in self._added:
                    piece_words.append(PLACEHOLDER)
                    added_ids.append(self._added[part])
                else:
                    normalized = (
                        self._normalizer.normalize_str(part)
                        if self._normalizer
                        else part
                    )
                    piece_words += [
                        token_to_bytes(word)
                        for word, _ in self._splitter.pre_tokenize_str(normalized)
                    ]
            return piece_words

        return (
            pa.array(list(map(pre_tokenize, pieces)), pa.list_(pa.large_binary())),
            added_ids,
        )


def _find_boundary_spaces(data: np.ndarray) -> np.ndarray:
    """Find spaces known to follow non-whitespace, where the byte-level pattern always starts a new match."""
    spaces = np.flatnonzero(data[3:] == ord(" ")) + 3
    last, second_last, third_last = (data[spaces - lag] for lag in (1, 2, 3))
    # In UTF-8, all non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    return spaces[
        (0x20 < last) & (last < 0x7F)
        | (0xC2 < second_last) & (second_last < 0xE0)
        | (0xE3 < third_last)
    ]


def _to_numpy_strings(pieces: pa.Array) -> np.ndarray:
    return pieces.view(pa.large_string()).to_numpy(zero_copy_only=False)
