"""Noisy-channel deobfuscation of words written with leetspeak, inserted separators or repeated letters.

Each character in an ambiguous span has a few candidates: itself, a lookalike letter, or a deletion. Each candidate has
a channel cost for the obfuscation it implies. Viterbi decoding finds the lattice path that minimizes the channel cost
plus the character language model cost. Decoding is vectorized across the distinct spans in a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import (
    offsets_from_lengths,
    to_binary_array,
    distinct,
    flatten_bytes,
    concat_ranges,
    runs,
    shifted,
)
from shelfcast.llm.character_model import (
    HISTORY_BITS,
    CharacterModel,
    extend_histories,
    to_symbols,
)
from shelfcast.llm.characters import (
    DIGIT,
    LETTER,
    MARK,
    SPACE,
    CharacterBatch,
    code_points,
    character_flags,
)
from shelfcast.llm.tasks import with_text_columns

# Common leetspeak substitutions, followed by Cyrillic homoglyphs of Latin letters.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "+": "t",
    "!": "il",
    "|": "il",
    "*": "aeiou",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
}
# In order: symbols allowed anywhere in a word, symbols that cannot end a word, and separators between letters.
_LOOKALIKE_SIGNS = "@$€+"
_NON_FINAL_LOOKALIKE_SIGNS = "!|"
_SEPARATORS = ".-_*~/·\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"

# Channel costs, as negative log probabilities.
_LOOKALIKE_COST = 1.5
_FOREIGN_LETTER_COST = 5.0
_SIGN_IN_WORD_COST = 2.0
_SIGN_BESIDE_LETTER_COST = 1.0
_SEPARATOR_COST = 1.0
_ELONGATION_COST = 0.7
_DOUBLING_COST = 6.0

_NO_CHARACTER = 0
_SPAN_BATCH_SIZE = 4096


def with_restored_text(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add or replace ``restored_text``: the full ``text``, lowercased and deobfuscated. Null is treated as empty."""
    return with_text_columns(
        docs, "text", _deobfuscate_batch, model, "restored_text string"
    )


def deobfuscate(batch: CharacterBatch, model: CharacterModel) -> CharacterBatch:
    """Return the most likely original of each text, in lowercase. Unambiguous words are passed through."""
    batch = batch.lowered()
    starts, ends = _find_ambiguous_spans(batch)
    positions = concat_ranges(starts, ends - starts)
    spans, inverse_indices = distinct(
        to_binary_array(batch.codes[positions], offsets_from_lengths(ends - starts))
    )
    if not len(spans):
        return batch
    # A chunk takes as many decoding steps as its longest span, so sort by length to group long spans together.
    order = np.argsort(-np.diff(flatten_bytes(spans)[1]), kind="stable")
    spans, inverse_indices = spans.take(order), np.argsort(order)[inverse_indices]
    chunks = (
        spans.slice(start, _SPAN_BATCH_SIZE)
        for start in range(0, len(spans), _SPAN_BATCH_SIZE)
    )
    decoded = pa.concat_arrays(
        [Lattice.of(chunk).best_readings(model) for chunk in chunks]
    )
    codes = batch.codes.copy()
    keep_mask = np.ones(len(batch.codes), bool)
    codes[positions] = flatten_bytes(decoded.take(inverse_indices))[0].view(np.uint32)
    keep_mask[positions] = codes[positions] != _NO_CHARACTER
    return CharacterBatch(codes, batch.bounds).keeping(keep_mask)


@dataclass(frozen=True)
class Lattice:
    """Decoding lattice for a batch of spans. Character ``i`` has candidates ``readings[choices[i]:choices[i + 1]]``."""

    span_bounds: np.ndarray
    choices: np.ndarray
    readings: np.ndarray
    channel_costs: np.ndarray

    @classmethod
    def of(cls, spans: pa.Array) -> Lattice:
        """Build the lattice from spans encoded as the raw bytes of their code points."""
        span_bytes, byte_offsets = flatten_bytes(spans)
        # Append a space to each span so the model scores the final word boundary and all paths merge into one state.
        codes = np.insert(span_bytes.view(np.uint32), byte_offsets[1:] // 4, ord(" "))
        span_bounds = byte_offsets // 4 + np.arange(len(byte_offsets))
        is_letter = character_flags(codes) & (LETTER | MARK) != 0
        is_separator = np.isin(codes, code_points(f" {_SEPARATORS}"))
        adjacent_letters = shifted(is_letter, 1).astype(int) + shifted(is_letter, -1)
        keep_costs = (~is_letter & ~is_separator) * (
            _SIGN_IN_WORD_COST + adjacent_letters * _SIGN_BESIDE_LETTER_COST
        )
        candidates = [(np.arange(len(codes)), codes, keep_costs)]

        def add_candidates(mask: np.ndarray, code: int, cost: float) -> None:
            positions = np.flatnonzero(mask)
            candidates.append(
                (
                    positions,
                    np.full(len(positions), code, np.uint32),
                    np.full(len(positions), cost),
                )
            )

        for lookalike, replacements in LOOKALIKES.items():
            cost = _FOREIGN_LETTER_COST if lookalike.isalpha() else _LOOKALIKE_COST
            for letter in replacements:
                add_candidates(codes == ord(lookalike), ord(letter), cost)
        is_separator[span_bounds[1:] - 1] = False
        is_repeat = (codes == shifted(codes, 1)) & (codes != ord(" "))
        is_elongated = is_repeat & (shifted(is_repeat, 1) | shifted(is_repeat, -1))
        add_candidates(is_separator, _NO_CHARACTER, _SEPARATOR_COST)
        add_candidates(is_elongated, _NO_CHARACTER, _ELONGATION_COST)
        add_candidates(is_repeat & ~is_elongated, _NO_CHARACTER, _DOUBLING_COST)

        positions, candidate_codes, costs = map(
            np.concatenate, zip(*candidates, strict=True)
        )
        order = np.argsort(positions, kind="stable")
        return cls(
            span_bounds,
            offsets_from_lengths(np.bincount(positions)),
            candidate_codes[order],
            costs[order],
        )

    def best_readings(self, model: CharacterModel) -> pa.Array:
        """Run Viterbi decoding and return each span's minimum-cost path, one code point per input character."""
        lengths = np.diff(self.span_bounds)
        symbols = to_symbols(self.readings)
        span_ids = np.arange(len(lengths))
        histories = np.zeros(len(lengths), np.uint64)
        costs = np.zeros(len(lengths))
        backpointers = []
        for step in range(lengths.max()):
            active = np.flatnonzero(lengths[span_ids] > step)
            positions = self.span_bounds[span_ids[active]] + step
            edge_counts = self.choices[positions + 1] - self.choices[positions]
            parents = np.repeat(active, edge_counts)
            edges = concat_ranges(self.choices[positions], edge_counts)
            span_ids = span_ids[parents]
            histories = histories[parents]
            emits = self.readings[edges] != _NO_CHARACTER
            costs = (
                costs[parents]
                + self.channel_costs[edges]
                + emits * model.costs(histories, symbols[edges])
            )
            histories = np.where(
                emits, extend_histories(histories, symbols[edges]), histories
            )
            survivors = _argmin_per_state(
                span_ids.astype(np.uint64) << HISTORY_BITS | histories, costs
            )
            span_ids = span_ids[survivors]
            histories = histories[survivors]
            costs = costs[survivors]
            backpointers.append((span_ids, parents[survivors], edges[survivors]))

        path = np.zeros(self.span_bounds[-1], np.uint32)
        states = np.zeros(0, np.int64)
        for step, (span_ids, parents, edges) in reversed(list(enumerate(backpointers))):
            states = np.concatenate(
                [states, np.flatnonzero(lengths[span_ids] == step + 1)]
            )
            path[self.span_bounds[span_ids[states]] + step] = self.readings[
                edges[states]
            ]
            states = parents[states]
        return to_binary_array(
            np.delete(path, self.span_bounds[1:] - 1), offsets_from_lengths(lengths - 1)
        )


def _argmin_per_state(states: np.ndarray, costs: np.ndarray) -> np.ndarray:
    order = np.lexsort((costs, states))
    return order[np.append(True, np.diff(states[order]) != 0)]


def _find_ambiguous_spans(batch: CharacterBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of words or spaced-out character runs with a letter and multiple decodings."""
    is_letter = batch.have(LETTER | MARK)
    is_digit = batch.have(DIGIT)
    special_positions = np.flatnonzero(
        ~batch.have(LETTER | SPACE) | (batch.codes > 0xFF)
    )

    def matches_any(characters: str) -> np.ndarray:
        mask = np.zeros(len(batch.codes), bool)
        mask[special_positions] = np.isin(
            batch.codes[special_positions], code_points(characters)
        )
        return mask

    in_word = is_letter | is_digit | matches_any(_LOOKALIKE_SIGNS)
    in_word |= matches_any(_NON_FINAL_LOOKALIKE_SIGNS) & shifted(in_word, -1)
    is_isolated = (
        (in_word | matches_any(_NON_FINAL_LOOKALIKE_SIGNS))
        & ~shifted(in_word, 1)
        & ~shifted(in_word, -1)
    )
    is_gap = matches_any(_SEPARATORS) & shifted(in_word, 1) & shifted(in_word, -1)
    is_censored = batch.codes == ord("*")
    is_censored &= (
        shifted(is_censored, -1) & shifted(is_letter, 1) & shifted(is_letter, -2)
    )
    is_gap |= is_censored | shifted(is_censored, 1)
    is_gap |= (
        (batch.codes == ord(" ")) & shifted(is_isolated, 1) & shifted(is_isolated, -1)
    )
    in_span = in_word | is_gap | shifted(is_gap, 1) | shifted(is_gap, -1)
    is_ambiguous = in_span & (
        is_gap
        | matches_any("".join(LOOKALIKES))
        | (batch.codes == shifted(batch.codes, 1))
    )

    starts, ends = runs(in_span)
    span_ids = np.unique(
        np.searchsorted(ends, np.flatnonzero(is_ambiguous), side="right")
    )
    starts, ends = starts[span_ids], ends[span_ids]
    has_letter = np.logical_or.reduceat(
        is_letter, np.column_stack([starts, ends]).ravel()
    )[::2]
    return starts[has_letter], ends[has_letter]


def _deobfuscate_batch(model: CharacterModel, texts: pa.Array) -> dict:
    return {"restored_text": deobfuscate(CharacterBatch.of(texts), model).to_arrow()}
