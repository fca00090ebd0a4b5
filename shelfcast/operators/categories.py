"""Categorical features: totals per value, vocabularies and encodings.

Store cardinality grows with the data, so vocabularies are joined as tables instead of being held in memory in a single
process, as they are in MLlib's ``StringIndexer`` and ``TargetEncoder``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    lit,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from shelfcast.columns import (
    CALENDAR_FEATURES,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    WEEKLY_KEY,
    PRODUCT_ATTRIBUTES,
    STORE_ATTRIBUTES,
)
from shelfcast.execution import broadcast_if_small, estimate_row_bytes
from shelfcast.operators.attributes import with_product_attributes
from shelfcast.operators.ordering import with_running_totals
from shelfcast.sources.scratch import materialize

# Features grouped by dimension: a family's cardinality is bounded by the number of products, stores or days.
_FEATURE_FAMILIES = (
    ("product_id", *PRODUCT_ATTRIBUTES),
    ("store_id", *STORE_ATTRIBUTES),
    CALENDAR_FEATURES,
)


def totals_by_value(
    df: DataFrame,
    features: Sequence[str],
    measures: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum ``measures`` for every value of every feature, in one pass over ``df``.

    Rows are pre-aggregated by feature family, so each is processed at most three times rather than once per feature.

    Returns:
        One row per ``feature``, non-null ``value`` (cast to string) and combination of ``group_cols``.
    """
    families = [
        members
        for family in _FEATURE_FAMILIES
        if (members := [name for name in family if name in features])
    ]
    if unknown_features := set(features).difference(*families):
        raise ValueError(f"not categorical features: {sorted(unknown_features)}")
    by_family = df.groupingSets(
        [[*family, *group_cols] for family in families], *features, *group_cols
    ).agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
    as_strings = by_family.withColumns(
        {name: col(name).cast("string") for name in features}
    )
    return (
        as_strings.unpivot([*group_cols, *measures], list(features), "feature", "value")
        .filter(col("value").isNotNull())
        .groupBy("feature", "value", *group_cols)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def build_vocabulary(
    df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Assign zero-based codes to each feature's values, sorting integers numerically and strings by code point."""
    integer_features = [
        name for name in features if isinstance(df.schema[name].dataType, IntegralType)
    ]
    value_counts = totals_by_value(df, features, {"row_count": lit(1)}).withColumn(
        "number",
        when(col("feature").isin(integer_features), col("value").try_cast("bigint")),
    )
    indexed = with_running_totals(
        value_counts, ["feature"], ["number", "value"], {"position": lit(1)}
    )
    return indexed.select(
        "feature", "value", (col("position") - 1).alias("code"), "row_count"
    )


class ValueLookup:
    """A materialized lookup table that maps each unique ``feature`` and ``value`` to ``payload_col``.

    A feature whose entries exceed ``broadcast_bytes`` uses a shuffle hash join even if Spark could broadcast it.
    """

    def __init__(
        self, table: DataFrame, payload_col: str, broadcast_bytes: float = math.inf
    ) -> None:
        self.table = table.select("feature", "value", payload_col)
        self._payload = payload_col
        self._broadcast_bytes = broadcast_bytes
        sizes = (
            self.table.groupBy("feature")
            .agg(F.count("*"), F.sum(estimate_row_bytes(self.table)))
            .collect()
        )
        self._value_counts = {feature: count for feature, count, _ in sizes}
        self._bytes = {feature: size for feature, _, size in sizes}

    def value_count(self, feature: str) -> int:
        """Return the number of values of ``feature`` in the lookup table."""
        return self._value_counts.get(feature, 0)

    def attach(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add a ``<feature>_<payload_col>`` column for each of ``features``. Unmatched values get null."""
        dtypes = dict(df.dtypes)
        for feature in features:
            lookup = self.table.filter(col("feature") == feature).select(
                col("value").try_cast(dtypes[feature]).alias(feature),
                col(self._payload).alias(f"{feature}_{self._payload}"),
            )
            size = self._bytes.get(feature, 0)
            hinted = (
                lookup.hint("shuffle_hash")
                if size > self._broadcast_bytes
                else broadcast_if_small(lookup, size)
            )
            is_string = dtypes[feature] == "string"
            df = (
                _join_on_hash(df, hinted, feature)
                if is_string
                else df.join(hinted, feature, "left")
            )
        return df


def _join_on_hash(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Left join on a hash of the string column ``join_key``, since numeric keys are much faster to look up.

    The strings are also compared to rule out hash collisions, using a range predicate so that Spark does not add them
    to the equi-join key.
    """
    left_key = col(join_key)
    right_key = col("_text")
    condition = (
        (xxhash64(left_key) == xxhash64(right_key))
        & (left_key >= right_key)
        & (left_key <= right_key)
    )
    return df.join(lookup.withColumnRenamed(join_key, "_text"), condition, "left").drop(
        "_text"
    )


def encode(df: DataFrame, vocabulary: ValueLookup) -> DataFrame:
    """Encode each row's categorical features and count its out-of-vocabulary values."""
    codes = [f"{feature}_code" for feature in CATEGORICAL_FEATURES]
    unseen_count = len(codes) - F.size(array_compact(array(*codes)))
    return vocabulary.attach(df, CATEGORICAL_FEATURES).select(
        *WEEKLY_KEY, *codes, unseen_count.alias("unseen_count")
    )


def training_matrix(features: DataFrame, vocabulary: ValueLookup) -> DataFrame:
    """Assemble the label and an array of all model features for each row.

    The array column's metadata holds the feature names, categorical flags and vocabulary sizes.
    Parquet preserves this metadata, so a saved matrix is self-describing.
    """
    names = [*CATEGORICAL_FEATURES, *NUMERIC_FEATURES]
    metadata = {
        "names": names,
        "categorical": [name in CATEGORICAL_FEATURES for name in names],
        "vocabulary_sizes": [vocabulary.value_count(name) for name in names],
    }
    feature_cols = [
        *(f"{name}_code" for name in CATEGORICAL_FEATURES),
        *NUMERIC_FEATURES,
    ]
    return vocabulary.attach(features, CATEGORICAL_FEATURES).select(
        *WEEKLY_KEY,
        col("quantity_sum").alias("label"),
        array(*(col(name).cast("double") for name in feature_cols)).alias(
            "features", metadata=metadata
        ),
    )


def expanding_target_encoding(
    weekly: DataFrame, products: DataFrame, smoothing: float = 20.0
) -> DataFrame:
    """Encode high-cardinality features as the mean ``quantity_sum`` of earlier weeks to avoid target leakage.

    ``prior_mean`` is the mean of all earlier rows. Store, product, brand and manufacturer means are shrunk towards it,
    with ``smoothing`` as the prior's pseudo-count. All but the store mean are computed on product-week aggregates, so
    the materialized ``weekly`` rows are shuffled only once.
    """
    prior = col("prior_mean")
    earlier_sum = col("earlier_sum")
    earlier_rows = col("earlier_rows")
    smoothed = prior + (earlier_sum - earlier_rows * prior) / (earlier_rows + smoothing)
    weekly_with_count = weekly.withColumn("rows", lit(1))

    totals = _weekly_totals(weekly_with_count, "product_id")
    product_weeks = materialize(
        with_product_attributes(totals, products, ("brand", "manufacturer"))
    )
    means = product_weeks.join(_prior_week_totals(product_weeks), "week_start").select(
        *product_weeks.columns,
        zeroifnull(try_divide(earlier_sum, earlier_rows)).alias("prior_mean"),
    )
    output_cols = {
        "product_id": "product_mean",
        "brand": "brand_mean",
        "manufacturer": "manufacturer_mean",
    }
    for feature, output_col in output_cols.items():
        joined = means.join(
            _prior_week_totals(product_weeks, feature), [feature, "week_start"]
        )
        means = joined.select(*means.columns, smoothed.alias(output_col))
    means = materialize(
        means.select("product_id", "week_start", "prior_mean", *output_cols.values())
    )
    size = means.agg(F.sum(estimate_row_bytes(means))).first()[0] or 0

    return (
        weekly.join(
            _prior_week_totals(weekly_with_count, "store_id"),
            ["store_id", "week_start"],
        )
        .join(broadcast_if_small(means, size), ["product_id", "week_start"])
        .select(
            *WEEKLY_KEY,
            "prior_mean",
            smoothed.alias("store_mean"),
            *output_cols.values(),
        )
    )


def _weekly_totals(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols, "week_start").agg(
        *(F.sum(name).alias(name) for name in ("quantity_sum", "rows"))
    )


def _prior_week_totals(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute running totals over preceding weeks. Pre-aggregation limits each window partition to one row per week."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return _weekly_totals(df, *group_cols).select(
        *group_cols,
        "week_start",
        zeroifnull(F.sum("quantity_sum").over(window))
        .cast("double")
        .alias("earlier_sum"),
        zeroifnull(F.sum("rows").over(window)).alias("earlier_rows"),
    )
