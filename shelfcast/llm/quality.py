"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labeling functions vote on every document. Expectation-maximisation on the corpus-wide counts of their vote
patterns estimates the accuracy of each. The resulting posterior labels then train a logistic regression on hashed words
and hashed signal bins, which also classifies the documents on which the labeling functions abstain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from shelfcast.llm.arrays import (
    offsets_from_lengths,
    to_list_array,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from shelfcast.llm.characters import mix_hashes
from shelfcast.llm.groups import bounded_sample
from shelfcast.llm.quality_signals import LABELING_FUNCTIONS, TextProfiles
from shelfcast.llm.tasks import filter_by_text, with_text_columns
from shelfcast.llm.weak_labels import LabelModel, sigmoid

TRAINING_ROWS = 10_000
NUM_HASH_BUCKETS = 1 << 15
QUALITY_THRESHOLD = 0.5

_PLACE_VALUES = 3 ** np.arange(len(LABELING_FUNCTIONS))
# A signal activates one feature per bin edge it reaches. The first is always active and serves as the intercept.
_SIGNAL_BIN_EDGES = np.array(
    [
        0,
        0.01,
        0.02,
        0.04,
        0.06,
        0.08,
        0.1,
        0.15,
        0.2,
        0.25,
        0.3,
        0.35,
        0.4,
        0.5,
        0.6,
        0.7,
        0.8,
    ]
)
_SGD_STEPS = 1000
_BATCH_SIZE = 64
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class HashedFeatures:
    """A CSR sparse matrix: row ``i`` holds the ``buckets`` and ``values`` from ``bounds[i]`` to ``bounds[i + 1]``."""

    buckets: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, profiles: TextProfiles) -> HashedFeatures:
        """Build hashed features from each text's signal bins and words. The word features have unit L2 norm."""
        word_rows = segment_ids(profiles.word_bounds)
        word_values = np.sqrt(
            profiles.word_counts
            / segment_sums(profiles.word_counts, profiles.word_bounds)[word_rows]
        )
        bin_rows, bin_ids = np.nonzero(
            (profiles.signals[:, :, None] >= _SIGNAL_BIN_EDGES).reshape(
                len(profiles.signals), -1
            )
        )
        row_indices = np.concatenate([word_rows, bin_rows])
        buckets = (
            np.concatenate(
                [profiles.words, mix_hashes(bin_ids.astype(np.uint64)).view(np.int64)]
            )
            % NUM_HASH_BUCKETS
        )
        order = np.argsort(row_indices, kind="stable")
        values = np.concatenate([word_values, np.ones(len(bin_ids))])
        return cls(
            buckets[order].astype(np.int16),
            values[order].astype(np.float32),
            offsets_from_lengths(np.bincount(row_indices)),
        )

    def take(self, row_indices: np.ndarray) -> HashedFeatures:
        """Return the rows at ``row_indices``, in the given order."""
        row_lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], row_lengths)
        return HashedFeatures(
            self.buckets[entry_indices],
            self.values[entry_indices],
            offsets_from_lengths(row_lengths),
        )

    def chances(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's predicted probability under a logistic regression with the given ``weights``."""
        return sigmoid(segment_sums(weights[self.buckets] * self.values, self.bounds))


@dataclass(frozen=True)
class QualityClassifier:
    """The label model and the weights of the logistic regression trained on its posteriors."""

    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs_df: DataFrame, training_rows: int = TRAINING_ROWS, seed: int = 42
    ) -> QualityClassifier:
        """Fit the classifier on the unlabeled ``text`` of ``docs_df``.

        The label model uses all distinct texts. The regression is fitted on at most ``training_rows`` documents,
        sampled by ``doc_id``. Empty input gives a classifier that scores 0.5 for every text containing a letter.
        """
        label_model = fit_label_model(docs_df)
        sample_df = bounded_sample(
            docs_df.select("doc_id", "text"), "doc_id", training_rows, seed
        )
        schema = "good double, buckets array<short>, values array<float>"
        examples = with_text_columns(
            sample_df, "text", _build_training_examples, label_model, schema
        )
        examples = examples.select(
            xxhash64("text").alias("order"), "good", "buckets", "values"
        ).toArrow()
        return cls(label_model, _fit_weights(examples.sort_by("order"), seed))

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add or replace ``quality_score``, the probability that the full ``text`` is high-quality prose.

        A text that is null or has no letters scores 0. Rows are scored independently, so duplicates get the same score.
        """
        return with_text_columns(
            docs_df, "text", _scores, self.weights, "quality_score double"
        )

    def accepted(
        self, docs_df: DataFrame, min_score: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``min_score``, with their columns unchanged."""
        return filter_by_text(docs_df, self.score, col("quality_score") >= min_score)


def fit_label_model(docs_df: DataFrame) -> LabelModel:
    """Estimate labeling function accuracies on all texts, deduplicated so that copies cannot bias the estimates.

    Only one count per vote pattern is collected, and the number of labeling functions bounds the number of patterns.
    """
    patterns_df = with_text_columns(
        docs_df.select("text"),
        "text",
        _encode_vote_patterns,
        _PLACE_VALUES,
        "pattern long",
    )
    counts = (
        patterns_df.select("pattern", xxhash64("text"))
        .distinct()
        .groupBy("pattern")
        .count()
    )
    counts = counts.toArrow().sort_by("pattern")
    return LabelModel.fit(
        counts["pattern"].to_numpy()[:, None] // _PLACE_VALUES % 3,
        counts["count"].to_numpy(),
    )


def _encode_vote_patterns(place_values: np.ndarray, texts: pa.Array) -> dict:
    return {"pattern": TextProfiles.of(texts).votes() @ place_values}


def _build_training_examples(label_model: LabelModel, texts: pa.Array) -> dict:
    profiles = TextProfiles.of(texts)
    features = HashedFeatures.of(profiles)
    return {
        "good": label_model.chance_of_good(profiles.votes()),
        "buckets": to_list_array(features.buckets, features.bounds),
        "values": to_list_array(features.values, features.bounds),
    }


def _scores(weights: np.ndarray, texts: pa.Array) -> dict:
    profiles = TextProfiles.of(texts)
    return {
        "quality_score": HashedFeatures.of(profiles).chances(weights)
        * profiles.has_letters
    }


def _fit_weights(examples: pa.Table, seed: int) -> np.ndarray:
    """Fit the weights with mini-batch SGD, minimising cross-entropy against the posterior labels."""
    weights = np.zeros(NUM_HASH_BUCKETS)
    rng = np.random.default_rng(seed)
    if not len(examples):
        return weights
    buckets, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("buckets", "values")
    )
    features = HashedFeatures(
        buckets,
        values,
        offsets_from_lengths(pc.list_value_length(examples["buckets"]).to_numpy()),
    )
    soft_labels = examples["good"].to_numpy()
    for step_size in np.linspace(_LEARNING_RATE, 0, _SGD_STEPS) / _BATCH_SIZE:
        row_indices = rng.integers(len(soft_labels), size=_BATCH_SIZE)
        batch = features.take(row_indices)
        errors = np.repeat(
            batch.chances(weights) - soft_labels[row_indices], np.diff(batch.bounds)
        )
        weights -= step_size * np.bincount(
            batch.buckets, errors * batch.values, minlength=NUM_HASH_BUCKETS
        )
    return weights
