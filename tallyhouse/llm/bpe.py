"""Encode and decode a corpus with a byte-level BPE tokenizer.

Texts are split into pieces. Pieces missing from the worker's cache are split into words, and words
are split at forced boundaries into fragments. BPE merges are applied to each fragment independently.
"""

import hashlib
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_list_array, raw_bytes
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.merges import (
    CODEPOINT_TO_BYTE,
    ID_BYTES,
    MergeTable,
    token_to_bytes,
)
from tallyhouse.llm.pieces import ByteLevelPreTokenizer
from tallyhouse.llm.tasks import Columns, with_arrow_columns
from tallyhouse.llm.vocabularies import (
    TokenizerFile,
    has_plain_added_tokens,
    get_stage_steps,
)

# Limits of the per-worker token id cache: approximate entry count before it is cleared, and maximum piece length.
REMEMBERED_PIECES = 300_000
LONGEST_REMEMBERED = 32

_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
# Byte-level vocabulary characters for the bytes that can occur in UTF-8.
_REQUIRED_ALPHABET = [
    chr(codepoint)
    for codepoint, byte in CODEPOINT_TO_BYTE.items()
    if byte < 0xC0 or 0xC2 <= byte <= 0xF4
]


def encode(
    documents: DataFrame, tokenizer: TokenizerFile, round_trip: bool = False
) -> DataFrame:
    """Tokenize each full text, adding ``ids`` and ``n_tokens``, plus ``decoded`` if ``round_trip`` is set.

    ``ids_sha256`` is the checksum of the ids as little-endian 32-bit integers, as a training loader stores them.
    The ids match those of the ``tokenizers`` library without added special tokens, truncation or padding.
    A special token's string inside a text is encoded as that token. A null or empty text has no tokens.
    Rows are encoded independently, with no deduplication or shuffle.
    """
    _check_supported(tokenizer)
    schema = "ids array<int>, n_tokens long, ids_sha256 string" + (
        ", decoded string" if round_trip else ""
    )
    encode_batch = partial(_encode_texts, tokenizer=tokenizer, round_trip=round_trip)
    return with_arrow_columns(documents, encode_batch, schema, sanitize_text())


def decode(encoded: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, including special tokens.

    A null list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    _check_supported(tokenizer)
    return with_arrow_columns(
        encoded,
        partial(_decode_ids, tokenizer=tokenizer),
        "decoded string",
        F.col("ids"),
    )


def is_supported(tokenizer: TokenizerFile) -> bool:
    """Return whether a tokenizer is plain byte-level BPE, with or without an end-of-word suffix."""
    settings = tokenizer.settings()
    model = settings.get("model", {})
    pre_tokenizers = get_stage_steps(settings, "pre_tokenizer")
    if (
        model.get("type") != "BPE"
        or any(map(model.get, _UNSUPPORTED_OPTIONS))
        or not model["merges"]
    ):
        return False
    suffixes = ("", model.get("end_of_word_suffix") or "")
    return (
        [step["type"] for step in pre_tokenizers[-1:]] == ["ByteLevel"]
        and (settings["decoder"] or pre_tokenizers[-1])["type"] == "ByteLevel"
        and all(
            char + suffix in model["vocab"]
            for char in _REQUIRED_ALPHABET
            for suffix in suffixes
        )
        and CODEPOINT_TO_BYTE.keys() >= set(map(ord, "".join(model["vocab"])))
        and has_plain_added_tokens(settings)
    )


class _Codec:
    def __init__(self, tokenizer: TokenizerFile):
        settings = tokenizer.settings()
        self._finder = ByteLevelPreTokenizer(tokenizer)
        self._merges = MergeTable(settings["model"])
        self._remembered: dict[str, bytes] = {}
        self._decodes_bytes = settings["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in settings["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in settings["added_tokens"]
        }
        self._spellings = pa.array(
            [
                self._spelling(id_to_token.get(token_id))
                for token_id in range(max(id_to_token) + 1)
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = self._finder.cut(texts)
        data, offsets = raw_bytes(self._packed_ids(pieces.distinct).take(pieces.codes))
        return pa.ListArray.from_arrays(
            (offsets[pieces.offsets] // ID_BYTES).astype(np.int32), data.view(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        row_indices = (
            pc.list_parent_indices(ids).filter(token_bytes.is_valid()).to_numpy()
        )
        joined = pc.binary_join(
            to_list_array(row_indices, len(ids), token_bytes.drop_null()),
            b"" if self._decodes_bytes else b" ",
        )
        if self._decodes_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.view(pa.string())

    def _packed_ids(self, pieces: np.ndarray) -> pa.Array:
        cached_ids = pa.array(
            list(map(self._remembered.get, pieces)), pa.large_binary()
        )
        cache_misses = pieces[np.asarray(cached_ids.is_null())]
        new_ids = self._merges.encode(*self._finder.words(cache_misses))
        if len(self._remembered) > REMEMBERED_PIECES:
            self._remembered.clear()
        new_entries = zip(cache_misses, new_ids.to_numpy(zero_copy_only=False))
        self._remembered.update(
            (piece, ids)
            for piece, ids in new_entries
            if len(piece) <= LONGEST_REMEMBERED
        )
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def _spelling(self, token: str | None) -> bytes | None:
        if token is None:
            return None
        return (
            token_to_bytes(token)
            if self._decodes_bytes and CODEPOINT_TO_BYTE.keys() >= set(map(ord, token))
            else token.encode()
        )


# Built once per Python worker and reused across tasks.
_codec = lru_cache(maxsize=1)(_Codec)


def count_tokens(texts: pa.Array, tokenizer: TokenizerFile) -> Columns:
    """Return ``n_tokens`` for each text in a batch."""
    return dict(n_tokens=pc.list_value_length(_codec(tokenizer).encode(texts)))


def _encode_texts(
    texts: pa.Array, tokenizer: TokenizerFile, round_trip: bool
) -> Columns:
    codec = _codec(tokenizer)
    ids = codec.encode(texts)
    uint32_rows = np.split(
        ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1]
    )
    return dict(
        ids=ids,
        n_tokens=pc.list_value_length(ids),
        ids_sha256=[hashlib.sha256(row).hexdigest() for row in uint32_rows],
        decoded=codec.decode(ids) if round_trip else None,
    )


def _decode_ids(ids: pa.Array, tokenizer: TokenizerFile) -> Columns:
    return dict(decoded=_codec(tokenizer).decode(ids))


def _check_supported(tokenizer: TokenizerFile) -> None:
    if not is_supported(tokenizer):
        raise ValueError(
            f"The tokenizer must be byte-level BPE, with none of {', '.join(_UNSUPPORTED_OPTIONS)}."
        )
