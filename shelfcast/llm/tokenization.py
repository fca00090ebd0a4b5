"""Wrappers for pretrained tokenizers that encode each distinct pre-token once.

A tokenizer first splits text into pre-tokens (roughly words) and never merges across their boundaries. A text's token
ids are therefore the concatenated ids of its pre-tokens, so the expensive merge step only needs to run once per
distinct pre-token.
"""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from codecs import charmap_decode
from functools import cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from shelfcast.llm.arrays import (
    to_binary_array,
    distinct,
    flatten_bytes,
    find_indices,
    shifted,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_SPACE = ord(" ")
_CACHED_BYTES = 6 << 20
_PRE_TOKEN_BATCH_SIZE = 500
# Contraction suffixes that byte-level BPE keeps attached to their leading apostrophe.
_CONTRACTIONS = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# One example of each character class in byte-level BPE: letters, numbers, whitespace and everything else.
_CLASS_EXAMPLES = "a1\t!"
_WHITE, _OTHER = 2, 3


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], file_name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a SentencePiece ``.model`` or Hugging Face ``.json`` tokenizer. Executors do not need a copy of the file."""
    content = Path(path).read_bytes()
    if path.endswith(".model"):
        return SentencePieceTokenizer(content)
    return (
        ByteLevelTokenizer(content)
        if ByteLevelTokenizer.suits(json.loads(content))
        else JsonTokenizer(content)
    )


class Tokenizer(ABC):
    """Produces the underlying library's default token ids, without added special tokens, truncation or padding."""

    def __init__(self, content: bytes) -> None:
        self._content = content
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def __reduce__(self) -> tuple:
        return type(self), (self._content,)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of ``texts`` and the offsets of each text."""
        data, offsets = flatten_bytes(self.normalize(texts))
        text_starts = np.zeros(len(data) + 1, bool)
        text_starts[offsets] = True
        boundaries = np.flatnonzero(self._cuts(data, text_starts))
        return to_binary_array(data, boundaries).view(
            pa.large_string()
        ), np.searchsorted(boundaries, offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and the offsets of each text."""
        pre_tokens, offsets = self.split(texts)
        vocabulary, indices = distinct(pre_tokens)
        packed, byte_offsets = flatten_bytes(self._packed_ids(vocabulary).take(indices))
        return packed.view(np.int32), byte_offsets[offsets] // 4

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Normalize ``texts`` before pre-tokenization. Does nothing by default."""
        return texts

    @abstractmethod
    def encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        """Return the underlying library's token ids for each pre-token."""

    @abstractmethod
    def _cuts(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return a mask of each pre-token's first byte and the end position, as ``text_starts`` is for texts."""

    def _packed_ids(self, vocabulary: pa.Array) -> pa.Array:
        """Return the ids of each distinct pre-token packed into a byte string, encoding only cache misses."""
        indices = find_indices(vocabulary, self._known)
        uncached = vocabulary.filter(indices < 0)
        packed = [self._known_ids]
        indices[indices < 0] = len(self._known) + np.arange(len(uncached))
        for start in range(0, len(uncached), _PRE_TOKEN_BATCH_SIZE):
            batch = (
                uncached.slice(start, _PRE_TOKEN_BATCH_SIZE)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = pa.array(self.encode_pre_tokens(batch), pa.large_list(pa.int32()))
            packed.append(
                to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())
            )
        cached = pa.concat_arrays([self._known, uncached])
        cached_ids = pa.concat_arrays(packed)
        # When the cache is full, evict the newest entries: the pre-tokens seen first tend to be the frequent ones.
        offsets = flatten_bytes(cached)[1]
        n_retained = (
            len(cached)
            if offsets[-1] <= _CACHED_BYTES
            else np.searchsorted(offsets[1:], _CACHED_BYTES * 2 // 3)
        )
        self._known, self._known_ids = cached[:n_retained], cached_ids[:n_retained]
        return cached_ids.take(indices)


class JsonTokenizer(Tokenizer):
    """Generic Hugging Face tokenizer. Texts are split on spaces if it discards them, and otherwise left whole."""

    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()

    def encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                pre_tokens, add_special_tokens=False
            )
        ]

    def _cuts(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        first_ids, second_ids, spaced_ids = self.encode_pre_tokens(["a", "b", " a  b "])
        return (
            _find_space_boundaries(data, text_starts)
            if first_ids + second_ids == spaced_ids
            else text_starts
        )


class ByteLevelTokenizer(JsonTokenizer):
    """Byte-level BPE tokenizer with vectorized pre-tokenization, which splits where the character class changes."""

    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        self._added_ids = {
            token.content: [token_id]
            for token_id, token in self._library.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added_tokens = re.compile(
            b"|".join(re.escape(token.encode()) for token in longest_first) or b"(?!)"
        )
        # The vocabulary maps printable bytes to themselves and all other bytes to code points starting at 256.
        printable = set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        placeholder_codes = count(256)
        self._alphabet = "".join(
            chr(byte if chr(byte) in printable else next(placeholder_codes))
            for byte in range(256)
        )
        self._ascii_classes = bytes(map(_character_class, range(128))) + bytes(128)

    @staticmethod
    def suits(settings: dict) -> bool:
        """Return whether the tokenizer config uses plain byte-level pre-tokenization."""
        pre_tokenizer = settings["pre_tokenizer"] or {}
        unsupported_options = ("single_word", "lstrip", "rstrip")
        return (
            settings["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token[option]
                for token in settings["added_tokens"]
                for option in unsupported_options
            )
        )

    def encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        """Encode pre-tokens directly with the BPE model. Skipping the redundant split halves the run time."""
        tokenize = self._library.model.tokenize
        get_added_ids = self._added_ids.get
        alphabet = self._alphabet
        return [
            get_added_ids(pre_token)
            or [
                token.id
                for token in tokenize(
                    charmap_decode(pre_token.encode(), "strict", alphabet)[0]
                )
            ]
            for pre_token in pre_tokens
        ]

    def _cuts(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        raw = data.tobytes()
        # Added tokens, such as end-of-text markers, divide a text into segments that are pre-tokenized independently.
        added_spans = _spans_within_parts(self._added_tokens, raw, text_starts)
        segment_starts = text_starts.copy()
        segment_starts[[offset for span in added_spans for offset in span]] = True

        classes = self._classes(raw)
        is_whitespace = classes == _WHITE
        # The last whitespace character before a word is its own pre-token, or joins the word if it is a plain space.
        is_last_whitespace = (
            is_whitespace & ~shifted(is_whitespace, -1) & ~segment_starts[1:]
        )
        for _ in range(2):
            is_continuation = is_last_whitespace & (data & 0xC0 == 0x80)
            is_last_whitespace = is_last_whitespace & ~is_continuation | shifted(
                is_continuation, -1
            )
        is_class_change = (classes != shifted(classes, 1)) & (
            shifted(data, 1) != _SPACE
        )
        is_boundary = (
            np.append(is_class_change | is_last_whitespace, True) | segment_starts
        )

        for start, end in _spans_within_parts(_CONTRACTIONS, raw, segment_starts):
            if is_boundary[start]:
                is_boundary[start + 1], is_boundary[end] = False, True
        for start, end in added_spans:
            is_boundary[start + 1 : end] = False
        return is_boundary

    def _classes(self, raw: bytes) -> np.ndarray:
        data = np.frombuffer(raw, np.uint8)
        classes = np.frombuffer(raw.translate(self._ascii_classes), np.uint8).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        alphabet, indices = distinct(pa.array(code_points))
        class_lookup = np.array(
            [_character_class(code) for code in alphabet.to_pylist()], np.uint8
        )
        classes[non_ascii] = np.repeat(
            class_lookup[indices], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
        return classes


class SentencePieceTokenizer(Tokenizer):
    """Lossless SentencePiece tokenizer that preserves whitespace and uses byte fallback for unknown characters."""

    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        probe = " A  \N{LATIN SMALL LIGATURE FI}\t"
        preserves_text = self.processor.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARK
        )
        if not preserves_text or not self.processor.is_byte(
            self.processor.piece_to_id("<0x00>")
        ):
            raise ValueError(
                "the SentencePiece model must have identity normalization and byte fallback"
            )
        self.spellings = [
            self._spelling(piece_id)
            for piece_id in range(self.processor.get_piece_size())
        ]
        self._pieces_span_words = any(
            b" " in piece_bytes.lstrip(b" ") for piece_bytes in self.spellings
        )
        self._line_break_ids = len(self.processor.encode("\n"))

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Replace the SentencePiece whitespace marker with a space and prepend a space to each non-empty text."""
        return with_leading_space(pc.replace_substring(texts, SPACE_MARK, " "))

    def encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        # Prepend a newline, which never merges, to absorb the dummy prefix space that SentencePiece would add.
        return [
            self.processor.encode(f"\n{pre_token}")[self._line_break_ids :]
            for pre_token in pre_tokens
        ]

    def _cuts(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        return (
            text_starts
            if self._pieces_span_words
            else _find_space_boundaries(data, text_starts)
        )

    def _spelling(self, piece_id: int) -> bytes:
        """Decode a piece to bytes. Control pieces and the unknown piece decode to an empty byte string."""
        piece = self.processor.id_to_piece(piece_id)
        if self.processor.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if self.processor.is_control(piece_id) or self.processor.is_unknown(piece_id):
            return b""
        return piece.replace(SPACE_MARK, " ").encode()


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each non-empty text."""
    return pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )


def _find_space_boundaries(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    is_space = data == _SPACE
    return np.append(is_space & ~shifted(is_space, 1), True) | text_starts


def _spans_within_parts(
    pattern: re.Pattern[bytes], raw: bytes, segment_starts: np.ndarray
) -> list[tuple[int, int]]:
    """Return the spans matching ``pattern``, excluding those that cross a segment boundary."""
    spans = (match.span() for match in pattern.finditer(raw))
    return [
        (start, end)
        for start, end in spans
        if not segment_starts[start + 1 : end].any()
    ]


@cache
def _character_class(code: int) -> int:
    """Classify a code point using the tokenizers library, since its Unicode version may differ from Python's."""
    pre_tokenize = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    ).pre_tokenize_str
    return next(
        (
            class_id
            for class_id, example in enumerate(_CLASS_EXAMPLES)
            if len(pre_tokenize(example + chr(code))) == 1
        ),
        _OTHER,
    )
