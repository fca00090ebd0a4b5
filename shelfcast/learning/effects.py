"""Target encoding: represents each store, product and attribute by its smoothed effect on a target."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, get, lit, rint

from shelfcast.columns import ATTRIBUTES, SERIES_KEY
from shelfcast.functions.draws import random_bucket
from shelfcast.operators.categories import ValueLookup, totals_by_value
from shelfcast.sources.folders import Folder
from shelfcast.sources.scratch import materialize

ENCODED_FEATURES = (*SERIES_KEY, *ATTRIBUTES)
EFFECT_COLUMNS = tuple(f"{feature}_effect" for feature in ENCODED_FEATURES)

NUM_FOLDS = 5
# An effect is shrunk as if the value had this many additional rows at the global mean.
SMOOTHING_ROWS = 5
# Targets are quantized to multiples of this so that sums do not depend on the order of addition.
_RESOLUTION = 2.0**-12


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes each value as the smoothed deviation of its mean target from the global training ``mean``.

    Training rows are encoded out of fold to prevent target leakage. Each value has an array of effects: one per fold,
    computed with that fold held out, followed by one computed from all rows.
    """

    mean: float
    effects: ValueLookup

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: Column,
        fold: Column,
        broadcast_bytes: float = math.inf,
    ) -> TargetEncoder:
        """Fit the effects on ``target``. ``fold`` comes from ``random_fold``; see ``ValueLookup`` for ``broadcast_bytes``."""
        quantized_df = df.select(
            *ENCODED_FEATURES,
            rint(target / _RESOLUTION).alias("ticks"),
            fold.alias("fold"),
        )
        mean = (quantized_df.agg(avg("ticks")).first()[0] or 0.0) * _RESOLUTION
        totals_df = totals_by_value(
            quantized_df,
            ENCODED_FEATURES,
            {"ticks": col("ticks"), "rows": lit(1)},
            ["fold"],
        )

        def out_of_fold_effect(held_out_fold: int) -> Column:
            is_included = (col("fold") != held_out_fold).cast("int")
            target_sum = F.sum(is_included * col("ticks")) * _RESOLUTION
            row_count = F.sum(is_included * col("rows"))
            return (target_sum - row_count * mean) / (row_count + SMOOTHING_ROWS)

        effects = array(*map(out_of_fold_effect, range(NUM_FOLDS + 1))).alias("effect")
        effects_df = materialize(totals_df.groupBy("feature", "value").agg(effects))
        return cls(mean, ValueLookup(effects_df, "effect", broadcast_bytes))

    def transform(self, df: DataFrame, fold: Column | None = None) -> DataFrame:
        """Add the ``EFFECT_COLUMNS``, using 0 for unseen values. Pass ``fold`` only for training rows."""
        effect_index = lit(NUM_FOLDS) if fold is None else fold
        joined_df = self.effects.attach(df, ENCODED_FEATURES)
        return joined_df.withColumns(
            {
                name: coalesce(get(name, effect_index), lit(0.0))
                for name in EFFECT_COLUMNS
            }
        )

    def save(self, folder: Folder) -> None:
        """Save the effects, with the global mean in the column metadata."""
        folder.write_table(
            self.effects.table.withMetadata("effect", {"mean": self.mean})
        )

    @classmethod
    def load(cls, folder: Folder) -> TargetEncoder:
        """Load an encoder written by ``save``."""
        effects_df = folder.read_table()
        return cls(
            effects_df.schema["effect"].metadata["mean"],
            ValueLookup(effects_df, "effect"),
        )


def random_fold(key_cols: tuple[str, ...], seed: int) -> Column:
    """Assign rows to random folds. Rows with the same key share a fold, which prevents leakage between them."""
    return random_bucket(key_cols, seed, "fold", NUM_FOLDS)
