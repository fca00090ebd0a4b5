"""Profiling and diagnostics for series and features before model training."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    median,
    month,
    pmod,
    rint,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from shelfcast.columns import LAGS, SERIES_KEY, WEEKLY_KEY, ROLLING_MEAN, ROLLING_STD
from shelfcast.execution import split_codegen_method, join_lookup
from shelfcast.functions.amounts import (
    wmape_from_totals,
    mean_in_units,
    total,
    sum_or_zero,
)
from shelfcast.functions.calendar import weeks_between
from shelfcast.functions.series import (
    sum_columns,
    history_features,
    series_window,
    recent_value_columns,
)
from shelfcast.operators.features import with_lagged_quantities
from shelfcast.operators.ordering import with_running_totals
from shelfcast.operators.unions import with_placeholders
from shelfcast.sources.scratch import materialize

# Sentinel ``month`` value for the rollup row that covers all months.
ALL_MONTHS = 0
SPIKE_DEVIATIONS = 3

_LIMB_BASE = 10**14
_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_RANK_BYTES = 24


def series_profile(weekly: DataFrame, start: date) -> DataFrame:
    """Compute each series' length, longest runs of weeks with and without sales, and quantity statistics."""
    window = series_window()
    gap = weeks_between(lag("week_start").over(window), "week_start") - 1
    is_run_start = ~col("gap").eqNullSafe(0)
    run_start = F.max(when(is_run_start, col("week_start"))).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    weeks = weekly.select(
        *WEEKLY_KEY,
        col("quantity_sum").cast("double").alias("quantity"),
        gap.alias("gap"),
    )
    return (
        weeks.withColumn("run", weeks_between(run_start, "week_start") + 1)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("sales_weeks"),
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.max("run").alias("longest_run"),
            F.max(zeroifnull("gap")).alias("longest_gap"),
            (weeks_between(F.max("week_start"), lit(start)) - 1).alias("idle_weeks"),
            avg("quantity").alias("mean_quantity"),
            median("quantity").alias("median_quantity"),
            stddev_samp("quantity").alias("std_quantity"),
        )
    )


def demand_spikes(weekly: DataFrame) -> DataFrame:
    """Return the weeks that exceed their rolling mean by more than ``SPIKE_DEVIATIONS`` rolling standard deviations.

    Weeks whose lookback window is incomplete or has zero variance are never flagged.
    """
    quantity = col("quantity_sum")
    lags = recent_value_columns()
    is_candidate = lags[-1].isNotNull() & (least(*lags) < greatest(*lags))
    is_candidate &= quantity > greatest(*lags)
    spikes = _filter_outliers(
        with_lagged_quantities(weekly).filter(is_candidate), quantity, lags
    )
    return (
        spikes.withColumns(history_features(lags))
        .select(*WEEKLY_KEY, quantity.cast("double"), ROLLING_MEAN, ROLLING_STD)
        .withColumn("z_score", try_divide(quantity - col(ROLLING_MEAN), ROLLING_STD))
    )


def _filter_outliers(
    df: DataFrame, quantity: Column, lags: Sequence[Column]
) -> DataFrame:
    """Keep rows whose ``quantity`` is over k = ``SPIKE_DEVIATIONS`` standard deviations from the mean of n ``lags``.

    A square root would introduce rounding error for values exactly on the threshold. With d as the differences from
    the lagged values, the test is (n - 1 + n * k^2) * sum(d)^2 - n^2 * k^2 * sum(d^2) > 0, which is exact in integer
    hundredths. The squares can overflow a 38-digit decimal, so each d is split into two limbs in base ``_LIMB_BASE``,
    and the left-hand side into three.
    """
    n = len(lags)
    k_squared = SPIKE_DEVIATIONS**2
    base = lit(_LIMB_BASE)

    def carry(number: Column) -> Column:
        return ((number - pmod(number, base)) / base).cast(_INTEGER_DECIMAL_TYPE)

    def bilinear_form(left: Sequence[Column], right: Sequence[Column]) -> Column:
        dot_product = sum_columns(x * y for x, y in zip(left, right, strict=True))
        return sum_columns(left) * sum_columns(right) * (
            n - 1 + n * k_squared
        ) - dot_product * (n**2 * k_squared)

    diffs = [((quantity - value) * 100).cast(_INTEGER_DECIMAL_TYPE) for value in lags]
    high_limbs = {f"high_{i}": carry(diff) for i, diff in enumerate(diffs)}
    low_limbs = {f"low_{i}": pmod(diff, base) for i, diff in enumerate(diffs)}
    high = list(map(col, high_limbs))
    low = list(map(col, low_limbs))
    limbs = {
        "top": bilinear_form(high, high),
        "middle": bilinear_form(high, low) * 2,
        "bottom": bilinear_form(low, low),
    }
    is_positive = col("top") + carry(col("middle") + carry(col("bottom") - 1)) >= 0
    # With a plain filter, predicate pushdown would inline the limb expressions and evaluate each many times.
    flagged = (
        df.withColumns(high_limbs | low_limbs)
        .withColumns(limbs)
        .withColumn("stands_out", split_codegen_method(is_positive))
    )
    return flagged.filter("stands_out").select(df.columns)


def one_step_scores(weekly: DataFrame) -> DataFrame:
    """Score the last value and the rolling mean as forecasts of the next sales week, per month and overall."""
    lags = recent_value_columns()
    predictors = {
        LAGS[0]: mean_in_units(lags[0], 1),
        ROLLING_MEAN: mean_in_units(sum_columns(lags), len(lags)),
    }
    errors = [
        total(F.abs(col("quantity_sum") - zeroifnull(prediction))).alias(name)
        for name, prediction in predictors.items()
    ]
    monthly_totals = (
        with_lagged_quantities(weekly)
        .groupBy(month("first_sale_date").alias("month"))
        .agg(
            count("*").alias("row_count"),
            total("quantity_sum").alias("actual"),
            *errors,
        )
        .withColumn("month", explode(array("month", lit(ALL_MONTHS))))
        .transform(with_placeholders, [{"month": ALL_MONTHS}], "month int")
    )
    return (
        monthly_totals.unpivot(
            ["month", "row_count", "actual"], list(predictors), "predictor", "abs_error"
        )
        .groupBy("predictor", "month")
        .agg(
            sum_or_zero("row_count").alias("row_count"),
            total("actual").alias("actual"),
            total("abs_error").alias("abs_error"),
        )
        .withColumn("wmape", wmape_from_totals(col("abs_error"), col("actual")))
    )


def correlations(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Compute each feature's Pearson and Spearman correlation with ``target``; null if either column is constant.

    ``df`` is read three times and should be materialized.
    """

    def pearson(feature: str) -> Column:
        both_vary = (F.min(feature) < F.max(feature)) & (F.min(target) < F.max(target))
        denominator = stddev_pop(feature) * stddev_pop(target)
        return when(
            both_vary, try_divide(covar_pop(feature, target), denominator)
        ).alias(feature)

    pearson_df = df.agg(count("*").alias("row_count"), *map(pearson, features))
    return pearson_df.unpivot("row_count", list(features), "feature", "pearson").join(
        _rank_correlations(df, features, target), "feature", "left"
    )


def _rank_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute each feature's Spearman correlation with ``target``.

    Ranks distinct values rather than rows, so a frequent value such as 0 adds only one row to the sort. Only the
    target's ranks are joined back, because the covariance needs just their sum per feature value.
    """
    quantized = df.select([_quantize(name).alias(name) for name in (*features, target)])
    target_ranks = _with_centred_rank(quantized.groupBy(target).count(), [], target)
    target_ranks = materialize(
        target_ranks.select(target, col("rank").alias("target_rank"))
    )
    ranked = join_lookup(
        quantized.filter(isnotnull(target)),
        target_ranks,
        target,
        target_ranks.count() * _RANK_BYTES,
    )
    target_rank = col("target_rank")
    rank = col("rank")
    value_stats = (
        ranked.unpivot("target_rank", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            count("*").alias("count"),
            F.sum(target_rank).alias("target_ranks"),
            F.sum(target_rank * target_rank).alias("target_squares"),
        )
    )
    denominator = sqrt(F.sum(col("count") * rank * rank) * F.sum("target_squares"))
    return (
        _with_centred_rank(value_stats, ["feature"], "value")
        .groupBy("feature")
        .agg(
            try_divide(F.sum(rank * col("target_ranks")), denominator).alias("spearman")
        )
    )


def _with_centred_rank(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``rank``: each value's average rank minus the overall mean rank. Assumes equal total ``count`` per group."""
    cumulative = with_running_totals(
        counts, group_cols, [value_col], {"reached": col("count")}
    )
    row_count = (
        cumulative.groupBy(*group_cols)
        .agg(F.sum("count").alias("rows"))
        .agg(F.max("rows"))
        .scalar()
    )
    return cumulative.withColumn(
        "rank", col("reached") - (col("count") + row_count) / 2
    )


def drift(train: DataFrame, forecast: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean in both datasets and its exact two-sample Kolmogorov-Smirnov statistic."""
    splits = {"train": col("is_train"), "forecast": ~col("is_train")}
    combined = train.select(lit(True).alias("is_train"), *features).unionByName(
        forecast.select(lit(False).alias("is_train"), *features)
    )
    value_stats = (
        combined.unpivot("is_train", list(features), "feature", "value")
        .groupBy("feature", _quantize("value").alias("threshold"))
        .agg(
            *(
                count_if(in_split).alias(f"{split}_rows")
                for split, in_split in splits.items()
            ),
            *(
                F.sum(when(in_split, col("value"))).alias(f"{split}_sum")
                for split, in_split in splits.items()
            ),
        )
    )
    count_cols = {f"{split}_reached": col(f"{split}_rows") for split in splits}
    cumulative = with_running_totals(
        value_stats, ["feature"], ["threshold"], count_cols
    )
    sizes = cumulative.groupBy("feature").agg(
        *(F.sum(f"{split}_rows").alias(f"{split}_size") for split in splits)
    )
    train_cdf, forecast_cdf = (
        try_divide(f"{split}_reached", f"{split}_size") for split in splits
    )
    # Safe to broadcast: the table has one row per feature.
    return (
        cumulative.join(broadcast(sizes), "feature")
        .transform(
            with_placeholders,
            [{"feature": name} for name in features],
            "feature string",
        )
        .groupBy("feature")
        .agg(
            *(
                try_divide(F.sum(f"{split}_sum"), F.sum(f"{split}_rows")).alias(
                    f"{split}_mean"
                )
                for split in splits
            ),
            F.max(F.abs(train_cdf - forecast_cdf)).alias("distance"),
        )
    )


def _quantize(column: str) -> Column:
    """Convert to integer millionths so that values differing only by floating-point noise compare equal."""
    return rint(col(column) * 1e6)
