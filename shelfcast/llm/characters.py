"""Text batches stored as a flat array of code points for vectorized processing with NumPy."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import offsets_from_lengths

# Character class bit flags. MARK covers combining marks, such as accents encoded as separate code points.
LETTER, CAPITAL, MARK, DIGIT, SPACE, PUNCTUATION, SENTENCE_END = (
    1 << bit for bit in range(7)
)

# Sentence terminators, and the full set of prose punctuation that includes them.
_SENTENCE_TERMINATORS = ".!?…。！？।؟"
_PROSE_PUNCTUATION = _SENTENCE_TERMINATORS + ",;:'\"()-–—‘’“”„«»¿¡、，：；（）「」،"
_MARKS_END = 0x20000
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIXER = np.uint64(0xD6E8FEB86659FD93)
_DEFAULT_POWER_COUNT = 1_200_000


@dataclass(frozen=True)
class CharacterBatch:
    """Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``. A newline is appended to each, so no word spans two texts."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> CharacterBatch:
        """Decode an Arrow string array, which must not contain nulls."""
        strings = texts.to_numpy(zero_copy_only=False)
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        return cls(
            code_points("\n".join([*strings, ""])), offsets_from_lengths(lengths + 1)
        )

    @cached_property
    def traits(self) -> np.ndarray:
        """The character class flags of each code point."""
        return character_flags(self.codes)

    def have(self, flags: int) -> np.ndarray:
        """Return a mask of the characters with any of ``flags`` set."""
        return self.traits & flags != 0

    def lowered(self) -> CharacterBatch:
        """Lowercase each character, preserving text lengths."""
        return CharacterBatch(_lowercase_table().take(self.codes), self.bounds)

    def keeping(self, mask: np.ndarray) -> CharacterBatch:
        """Filter characters by ``mask``, which must include the last character of each text."""
        dropped = np.flatnonzero(~mask)
        return CharacterBatch(
            self.codes[mask], self.bounds - np.searchsorted(dropped, self.bounds)
        )

    def letters_only(self) -> CharacterBatch:
        """Return lowercased runs of letters, each followed by a space. A text without letters becomes one space."""
        is_letter = self.have(LETTER | MARK)
        mask = is_letter.copy()
        mask[1:] |= is_letter[:-1]
        mask[self.bounds[1:] - 1] |= ~np.logical_or.reduceat(
            is_letter, self.bounds[:-1]
        )
        return CharacterBatch(
            np.where(is_letter, self.lowered().codes, np.uint32(ord(" "))), self.bounds
        ).keeping(mask)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow string array, dropping each text's trailing separator."""
        joined = self.codes.astype("<u4", copy=False).tobytes().decode("utf-32-le")
        offsets = self.bounds.tolist()
        return pa.array(
            [joined[start : end - 1] for start, end in zip(offsets, offsets[1:])],
            pa.string(),
        )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def character_flags(codes: np.ndarray) -> np.ndarray:
    """Look up the character class flags of each code point."""
    return _character_flag_table().take(codes)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit rolling hash for each span of ``values``."""
    powers, inverse_powers = _hash_powers(max(len(values) + 1, _DEFAULT_POWER_COUNT))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(powers[: len(values)] * values, out=prefix_sums[1:])
    return mix_hashes(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit hashes so that each output bit depends on every input bit."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MIXER
    return hashes ^ hashes >> np.uint64(32)


@lru_cache(maxsize=1)
def _hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the powers of the hash base and of its inverse, modulo ``2**64``."""
    inverse = np.uint64(pow(int(_HASH_BASE), -1, 1 << 64))
    return np.cumprod(np.full(count, _HASH_BASE)), np.cumprod(np.full(count, inverse))


@cache
def _character_flag_table() -> np.ndarray:
    all_chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    flags = np.zeros(len(all_chars), np.uint8)
    flags[np.strings.isalpha(all_chars)] |= LETTER
    flags[np.strings.isupper(all_chars)] |= CAPITAL
    flags[
        [
            code
            for code in range(_MARKS_END)
            if unicodedata.category(chr(code))[0] == "M"
        ]
    ] |= MARK
    flags[np.strings.isnumeric(all_chars) & (flags == 0)] |= DIGIT
    flags[np.strings.isspace(all_chars)] |= SPACE
    flags[code_points(_PROSE_PUNCTUATION)] |= PUNCTUATION
    flags[code_points(_SENTENCE_TERMINATORS)] |= SENTENCE_END
    return flags


@cache
def _lowercase_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(_character_flag_table() & CAPITAL)
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table
