"""Column names, types and placeholder values shared across tables."""

# Each store-product pair identifies one weekly sales time series.
SERIES_KEY = ("store_id", "product_id")
WEEKLY_KEY = (*SERIES_KEY, "week_start")
# A forecast has one row per store, product and week, where ``week`` is the position in the forecast horizon.
FORECAST_KEY = ("week", *SERIES_KEY)

MEASURES = ("quantity", "gross_value", "net_value", "discount")
WEEKLY_SUMS = ("quantity_sum", "net_value_sum", "discount_sum")

# Amounts are decimals, so that totals are exact and do not depend on how rows are partitioned.
AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

PRODUCT_ATTRIBUTES = ("status", "category", "subcategory", "brand", "manufacturer")
STORE_ATTRIBUTES = ("premise", "store_category")
ATTRIBUTES = (*PRODUCT_ATTRIBUTES, *STORE_ATTRIBUTES)

CALENDAR_FEATURES = ("quarter", "month", "week_of_year", "day_of_month", "day_of_year")

# Number of previous observations used by the lag and rolling features.
LOOKBACK_PERIODS = 4
LAGS = tuple(f"lag_{offset}" for offset in range(1, LOOKBACK_PERIODS + 1))
ROLLING_MEAN = f"rolling_mean_{LOOKBACK_PERIODS}"
ROLLING_STD = f"rolling_std_{LOOKBACK_PERIODS}"
HISTORY_FEATURES = (*LAGS, ROLLING_MEAN, ROLLING_STD)
# The latest values of a series, newest first. Unlike the lags, they are null where the series is too short.
RECENT_VALUE_COLUMNS = tuple(
    f"recent_{offset}" for offset in range(1, LOOKBACK_PERIODS + 1)
)

# Model input features, in the column order of the training matrix.
CATEGORICAL_FEATURES = (
    "store_id",
    "product_id",
    "month",
    "quarter",
    "day_of_month",
    "category",
    "status",
    "subcategory",
    "brand",
    "manufacturer",
    "premise",
    "store_category",
)
NUMERIC_FEATURES = ("week_of_year", "day_of_year", *HISTORY_FEATURES)
MODEL_FEATURES = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
# Feature table columns required for training and scoring.
MODEL_COLUMNS = (
    *WEEKLY_KEY,
    "quantity_sum",
    *CALENDAR_FEATURES,
    *HISTORY_FEATURES,
    *ATTRIBUTES,
)
# These describe the target week itself, so they are unavailable at forecast time.
SAME_WEEK_FEATURES = ("net_value_sum", "discount_sum")

# Placeholders: for a missing status in sales tables, for any other missing attribute, and for a subtotal.
UNKNOWN_STATUS = "Unknown"
UNKNOWN_ATTRIBUTE = "Desconhecido"
ALL = "ALL"
