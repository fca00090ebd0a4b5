"""Bootstrap confidence intervals for WMAPE, computed by resampling stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    percentile,
    sequence,
    struct,
    when,
)

from shelfcast.execution import repartition_for_fanout
from shelfcast.functions.amounts import wmape_from_totals, total
from shelfcast.functions.draws import poisson_count, random_bits
from shelfcast.operators.accuracy import ALL_WEEKS, with_all_weeks_rollup, error_totals
from shelfcast.settings import Horizon
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.scratch import materialize


def wmape_interval(
    cells: DataFrame,
    horizon: Horizon,
    seed: int,
    confidence: float = 0.95,
    num_replicates: int = 2000,
) -> DataFrame:
    """Compute WMAPE per week and overall, with confidence bounds from a bootstrap over stores.

    Sampling with replacement would require collecting all stores on one node. The Poisson bootstrap draws each store's
    weight in each replicate independently, so all replicates are aggregated in a single pass (Chamandy et al., 2012).
    """
    weeks = [ALL_WEEKS, *horizon.steps]
    store_totals = materialize(
        with_all_weeks_rollup(cells).groupBy("week", "store_id").agg(*error_totals())
    )
    observed = store_totals.groupBy("week").agg(
        count("*").alias("store_count"),
        wmape_from_totals(total("abs_error"), total("actual")).alias("wmape"),
    )
    tail = (1 - confidence) / 2
    bounds = (
        _replicate_scores(store_totals, weeks, num_replicates, seed)
        .groupBy("week")
        .agg(
            percentile("wmape", tail).alias("wmape_low"),
            percentile("wmape", 1 - tail).alias("wmape_high"),
        )
    )
    week_spine = create_literal_df(
        cells.sparkSession, ({"week": week} for week in weeks), "week bigint"
    )
    return (
        week_spine.join(observed, "week", "left").join(bounds, "week", "left").fillna(0)
    )


def _replicate_scores(
    store_totals: DataFrame, weeks: list[int], num_replicates: int, seed: int
) -> DataFrame:
    # Pivot weeks into columns so one draw per store covers all weeks. Integer hundredths keep the sums exact.
    pivot_exprs = {
        f"{measure}_{week}": F.sum(
            when(col("week") == week, col(measure) * 100).cast("double")
        )
        for week in weeks
        for measure in ("abs_error", "actual")
    }
    pivoted = store_totals.groupBy("store_id").agg(
        *(expr.alias(name) for name, expr in pivot_exprs.items())
    )
    resampled = (
        repartition_for_fanout(pivoted, "store_id")
        .withColumn("replicate", explode(sequence(lit(1), lit(num_replicates))))
        .withColumn("bits", random_bits(["store_id", "replicate"], seed, "bootstrap"))
        .withColumn("copies", poisson_count(col("bits")))
    )
    replicate_totals = resampled.groupBy("replicate").agg(
        *((F.sum(col("copies") * col(name)) / 100).alias(name) for name in pivot_exprs)
    )
    weekly_scores = [
        struct(
            lit(week).cast("bigint").alias("week"),
            wmape_from_totals(col(f"abs_error_{week}"), col(f"actual_{week}")).alias(
                "wmape"
            ),
        )
        for week in weeks
    ]
    return replicate_totals.select(inline(array(*weekly_scores)))
