"""Text quality signals and the heuristic labeling functions that vote on them. None uses a language-specific word list."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import (
    segment_value_counts,
    segment_ids,
    runs,
    shifted,
    segment_sums,
)
from shelfcast.llm.characters import (
    CAPITAL,
    DIGIT,
    LETTER,
    MARK,
    SENTENCE_END,
    SPACE,
    CharacterBatch,
    mix_hashes,
    span_hashes,
)
from shelfcast.llm.weak_labels import ABSTAIN, BAD, GOOD

# Smooth ratios by adding this many words to the denominator, so that very short texts do not give extreme values.
_SMOOTHING_WORDS = 8
_SMOOTHING_CHARACTERS = 5 * _SMOOTHING_WORDS
_NGRAM_SIZE = 4


class LabelingFunction(NamedTuple):
    """Votes good if its signal is at most ``good_up_to``, bad if it is at least ``bad_from``, and abstains otherwise."""

    signal: str
    good_up_to: float
    bad_from: float


# The overlap is intentional: each kind of low-quality text should trigger several, while false positives tend to be isolated.
LABELING_FUNCTIONS = (
    LabelingFunction("non_letters", 0.12, 0.25),
    LabelingFunction("symbols", 0.025, 0.06),
    LabelingFunction("digits", 0.1, 0.35),
    LabelingFunction("capitals", 0.15, 0.35),
    LabelingFunction("words_with_symbols", 0.08, 0.2),
    LabelingFunction("words_without_letters", 0.12, 0.25),
    LabelingFunction("words_in_capitals", 0.1, 0.3),
    LabelingFunction("words_with_stacked_signs", 0.08, 0.2),
    LabelingFunction("words_repeated_at_once", 0.08, 0.2),
    LabelingFunction("repeated_phrases", 0.2, 0.4),
    LabelingFunction("words_in_repeated_lines", 0.2, 0.45),
    LabelingFunction("vocabulary_shortfall", 0.15, 0.28),
    LabelingFunction("commonest_word", 0.13, 0.22),
    LabelingFunction("sentence_length", 0.3, 0.5),
)


@dataclass(frozen=True)
class TextProfiles:
    """Each text's bag of hashed words and its row of ``signals``, from 0 to 1 in ``LABELING_FUNCTIONS`` order."""

    signals: np.ndarray
    has_letters: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray
    word_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextProfiles:
        """Profile each full text. Words are split on whitespace and compared in lowercase."""
        chars = CharacterBatch.of(texts)
        is_visible = ~chars.have(SPACE)
        is_letter = chars.have(LETTER | MARK)
        is_upper = chars.have(CAPITAL)
        starts, ends = runs(is_visible)
        offsets = np.searchsorted(starts, chars.bounds)
        word_totals = np.diff(offsets)
        visible_totals = segment_sums(ends - starts, offsets)
        hashes = span_hashes(chars.lowered().codes, starts, ends)
        words, word_counts, vocab_offsets = segment_value_counts(
            _truncate_hashes(hashes), offsets
        )

        def count_per_text(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(mask), chars.bounds))

        def count_per_word(mask: np.ndarray) -> np.ndarray:
            return np.bincount(
                np.searchsorted(ends, np.flatnonzero(mask), side="right"),
                minlength=len(starts),
            )

        is_non_alnum = is_visible & ~chars.have(LETTER | MARK | DIGIT)
        is_symbol = chars.traits == 0
        max_word_repeats = np.zeros(len(texts), np.int64)
        np.maximum.at(max_word_repeats, segment_ids(vocab_offsets), word_counts - 1)
        char_level_counts = {
            "non_letters": count_per_text(is_visible & ~is_letter),
            "symbols": count_per_text(is_symbol),
            "digits": count_per_text(chars.have(DIGIT)),
            "capitals": count_per_text(is_upper),
        }
        word_level_counts = {
            "words_with_symbols": segment_sums(count_per_word(is_symbol) > 0, offsets),
            "words_without_letters": segment_sums(
                count_per_word(is_visible & ~is_letter) == ends - starts, offsets
            ),
            "words_in_capitals": segment_sums(
                count_per_word(is_upper & shifted(is_upper, 1)) > 0, offsets
            ),
            "words_with_stacked_signs": segment_sums(
                count_per_word(is_non_alnum & (chars.codes == shifted(chars.codes, 1)))
                > 0,
                offsets,
            ),
            "commonest_word": max_word_repeats,
            **_count_repetitions(chars, starts, hashes, offsets),
        }
        mean_sentence_length = word_totals / (
            count_per_text(chars.have(SENTENCE_END)) + 1
        )
        signals = {
            **{
                name: total / (visible_totals + _SMOOTHING_CHARACTERS)
                for name, total in char_level_counts.items()
            },
            **{
                name: total / (word_totals + _SMOOTHING_WORDS)
                for name, total in word_level_counts.items()
            },
            # Vocabulary grows as a power of text length (Heaps' law), so a ratio of logs avoids penalising long texts.
            "vocabulary_shortfall": 1
            - np.log(np.diff(vocab_offsets) + 2) / np.log(word_totals + 2),
            "sentence_length": mean_sentence_length / (mean_sentence_length + 100),
        }
        signal_matrix = np.column_stack(
            [signals[labeling_fn.signal] for labeling_fn in LABELING_FUNCTIONS]
        )
        return cls(
            signal_matrix,
            char_level_counts["non_letters"] < visible_totals,
            words,
            word_counts,
            vocab_offsets,
        )

    def votes(self) -> np.ndarray:
        """Return the label matrix, with one row per text and one column per labeling function."""
        _, good_thresholds, bad_thresholds = zip(*LABELING_FUNCTIONS, strict=True)
        return np.select(
            [self.signals <= good_thresholds, self.signals >= bad_thresholds],
            [GOOD, BAD],
            ABSTAIN,
        )


def _count_repetitions(
    chars: CharacterBatch, starts: np.ndarray, hashes: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Count the words in each text that repeat the previous word, end a duplicate n-gram, or are in a duplicate line."""
    word_positions = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
    ngram_hashes = hashes
    for lag in range(1, _NGRAM_SIZE):
        ngram_hashes = mix_hashes(ngram_hashes) + shifted(hashes, lag) * (
            word_positions >= lag
        )
    distinct_ngram_counts = np.diff(
        segment_value_counts(_truncate_hashes(mix_hashes(ngram_hashes)), offsets)[2]
    )

    line_offsets = np.unique(
        np.searchsorted(starts, [0, *np.flatnonzero(chars.codes == ord("\n"))])
    )
    line_keys = segment_ids(offsets)[line_offsets[:-1]] << 32 | _truncate_hashes(
        span_hashes(hashes, line_offsets[:-1], line_offsets[1:])
    )
    line_keys, first_indices = np.unique(line_keys, return_index=True)
    deduped_word_counts = np.bincount(
        line_keys >> 32,
        np.diff(line_offsets)[first_indices],
        minlength=len(offsets) - 1,
    )
    return {
        "words_repeated_at_once": segment_sums(
            (hashes == shifted(hashes, 1)) & (word_positions > 0), offsets
        ),
        "repeated_phrases": np.diff(offsets) - distinct_ngram_counts,
        "words_in_repeated_lines": np.diff(offsets) - deduped_word_counts,
    }


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int64)
