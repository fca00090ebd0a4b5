"""Permutation importance: the increase in model error when one feature is permuted (Breiman, 2001)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, first, lead, lit, struct, when

from shelfcast.columns import MODEL_FEATURES, WEEKLY_KEY
from shelfcast.execution import split_codegen_method, repartition_for_fanout
from shelfcast.functions.amounts import wmape
from shelfcast.functions.draws import random_bits, random_bucket
from shelfcast.learning.effects import ENCODED_FEATURES
from shelfcast.learning.model import TARGET, DemandModel
from shelfcast.sources.literals import create_literal_df

_ROWS_PER_PERMUTATION_GROUP = 2_000
_NO_FEATURE = ""


def permutation_importance(
    model: DemandModel, test_df: DataFrame, seed: int
) -> DataFrame:
    """Score the materialized ``test_df`` unchanged and with each feature permuted, in one shuffle and one pass."""
    # An encoding depends only on its own feature, so permuting it is equivalent to permuting the feature.
    input_cols = {
        name: f"{name}_effect" if name in ENCODED_FEATURES else name
        for name in MODEL_FEATURES
    }
    row_count = test_df.count()
    paired_df = with_permuted_columns(
        model.encode(test_df), list(input_cols.values()), row_count, seed
    )
    variants_df = paired_df.select(
        TARGET,
        *input_cols.values(),
        "donor",
        explode(lit([_NO_FEATURE, *input_cols])).alias("feature"),
    )
    permuted_df = variants_df.withColumns(
        {
            column: when(col("feature") == name, col("donor")[column]).otherwise(
                col(column)
            )
            for name, column in input_cols.items()
        }
    ).drop("donor")

    scored_df = model.score(
        permuted_df.withColumn("feature", split_codegen_method(col("feature")))
    )
    scores = dict(
        scored_df.groupBy("feature")
        .agg(wmape(col(TARGET), col("prediction")))
        .collect()
    )
    base_wmape = scores.get(_NO_FEATURE, 0.0)
    importance = {name: scores.get(name, 0.0) - base_wmape for name in input_cols}
    records = [
        {
            "feature": name,
            "test_rows": row_count,
            "base_wmape": base_wmape,
            "shuffled_wmape": scores.get(name, 0.0),
            "importance": importance[name],
            "importance_rank": rank,
        }
        for rank, name in enumerate(
            sorted(input_cols, key=lambda name: (-importance[name], name)), start=1
        )
    ]
    schema = (
        "feature string, test_rows bigint, base_wmape double, shuffled_wmape double, importance double, "
        "importance_rank int"
    )
    return create_literal_df(test_df.sparkSession, records, schema)


def with_permuted_columns(
    df: DataFrame, columns: list[str], row_count: int, seed: int
) -> DataFrame:
    """Add a ``donor`` struct with the ``columns`` of another row, using each row as a donor exactly once.

    Rows are randomly assigned to small groups, and values are cyclically shifted by one row within each group. Every
    row is equally likely to be the donor, and no global sort is needed.
    """
    window = Window.partitionBy("ring").orderBy(
        random_bits(WEEKLY_KEY, seed, "seat"), *WEEKLY_KEY
    )
    values = struct(*columns)
    bucketed_df = df.withColumn(
        "ring",
        random_bucket(
            WEEKLY_KEY, seed, "ring", row_count // _ROWS_PER_PERMUTATION_GROUP + 1
        ),
    )
    return repartition_for_fanout(bucketed_df, "ring").withColumn(
        "donor", coalesce(lead(values).over(window), first(values).over(window))
    )
