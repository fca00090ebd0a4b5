"""Within-word character n-gram language model, with corpus-wide counts stored in a fixed-size hash table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import shifted
from shelfcast.llm.characters import (
    DIGIT,
    LETTER,
    MARK,
    CharacterBatch,
    character_flags,
)
from shelfcast.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    split_text_batches,
    sanitize_text,
)

NGRAM_ORDER = 5
# A history packs the preceding symbols into one integer. Symbol 0 marks the end of a word, and history 0 its start.
SYMBOL_BITS = 12
HISTORY_BITS = SYMBOL_BITS * (NGRAM_ORDER - 1)

_BUCKET_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Pseudo-count given to the next lower order's estimate, and the alphabet size of the uniform base distribution.
_BACKOFF_WEIGHT = 4.0
_ALPHABET_SIZE = 64
_MAX_COST = 12.0


@dataclass(frozen=True)
class CharacterModel:
    """Hashed n-gram and history counts for all orders. Each order is smoothed with the next lower order."""

    counts: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> CharacterModel:
        """Count n-grams in the ``text`` tokens that have no digits or symbols. With none, the model is uniform."""
        partial_counts = map_batches(
            docs.select(sanitize_text("text")), _tally, "bucket long, count double"
        )
        totals = (
            partial_counts.groupBy("bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(1 << _BUCKET_BITS, np.float32)
        counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
        return cls(counts)

    def costs(self, histories: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's negative log probability given its history. Non-letters between words cost 0."""
        probs = np.full(len(symbols), 1 / _ALPHABET_SIZE, np.float32)
        for order in range(NGRAM_ORDER):
            history_buckets, ngram_buckets = _ngram_buckets(histories, symbols, order)
            history_counts = self.counts.take(history_buckets)
            ngram_counts = np.minimum(self.counts.take(ngram_buckets), history_counts)
            probs = (ngram_counts + _BACKOFF_WEIGHT * probs) / (
                history_counts + _BACKOFF_WEIGHT
            )
        return -np.log(probs.clip(np.exp(-_MAX_COST))) * ((histories | symbols) != 0)


def to_symbols(codes: np.ndarray) -> np.ndarray:
    """Map code points to model symbols, using 0 for non-letters."""
    return (
        (codes % ((1 << SYMBOL_BITS) - 1) + 1)
        * (character_flags(codes) & (LETTER | MARK) != 0)
    ).astype(np.uint64)


def extend_histories(histories: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Append a symbol to each history, resetting it at word boundaries."""
    return (histories << SYMBOL_BITS | symbols) % (1 << HISTORY_BITS) * (symbols != 0)


def _ngram_buckets(
    histories: np.ndarray, symbols: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets for the last ``order`` symbols of each history, without and with the next symbol."""
    history_hashes = (
        (histories & (1 << SYMBOL_BITS * order) - 1) * NGRAM_ORDER + (order + 1)
    ) * _HASH_MULTIPLIER
    ngram_hashes = (history_hashes + symbols) * _HASH_MULTIPLIER
    return (history_hashes >> 64 - _BUCKET_BITS).view(np.int64), (
        ngram_hashes >> 64 - _BUCKET_BITS
    ).view(np.int64)


def _tally(batches: Batches) -> Batches:
    totals = np.zeros(1 << _BUCKET_BITS)
    for batch in split_text_batches(batches, 4 * SLICE_BYTES):
        tokens = pc.ascii_split_whitespace(batch["text"]).flatten().value_counts()
        chars = CharacterBatch.of(tokens.field("values"))
        # Exclude tokens with digits or symbols: they may be the obfuscated spellings the model is meant to decode.
        is_plain = ~np.logical_or.reduceat(
            chars.have(DIGIT) | (chars.traits == 0), chars.bounds[:-1]
        )
        words = chars.letters_only()
        weights = np.repeat(
            tokens.field("counts").to_numpy() * is_plain.astype(float),
            np.diff(words.bounds),
        )
        symbols = to_symbols(words.codes)
        histories = np.zeros_like(symbols)
        for _ in range(NGRAM_ORDER - 1):
            histories = shifted(extend_histories(histories, symbols), 1)
        weights[(histories | symbols) == 0] = 0
        ngrams = pa.table(
            {"ngram": histories << SYMBOL_BITS | symbols, "weight": weights}
        )
        ngrams = ngrams.group_by("ngram", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        histories, symbols = np.divmod(ngrams["ngram"].to_numpy(), 1 << SYMBOL_BITS)
        for order in range(NGRAM_ORDER):
            for buckets in _ngram_buckets(histories, symbols, order):
                np.add.at(totals, buckets, ngrams["weight_sum"].to_numpy())
    nonzero_buckets = np.flatnonzero(totals)
    yield pa.record_batch({"bucket": nonzero_buckets, "count": totals[nonzero_buckets]})
