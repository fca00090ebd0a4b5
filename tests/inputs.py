"""Builders for test input tables. All rows, including invalid ones, are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.columns import ATTRIBUTES, HISTORY_FEATURES
from shelfcast.functions.calendar import calendar_features
from shelfcast.sources.schemas import (
    FEED,
    PLANNER_FORECASTS,
    PRODUCT_UPDATES,
    PRODUCTS,
    STORES,
    TRANSACTIONS,
    Table,
)
from shelfcast.sources.scratch import materialize

Record = dict[str, Any]
NAN = math.nan


def create_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows``, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def write_table(path: Path, table: Table, records: Iterable[Record]) -> None:
    """Write records to Parquet, mapping the library's column names to the source schema."""
    rows = [
        {field.stored_name: record.get(field.name) for field in table.fields}
        for record in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(table.stored_schema)), path
    )


def write_inputs(folder: Path, **tables: Sequence[Record]) -> str:
    """Write all input tables to ``folder``; omitted tables are empty. More feed files can be appended later."""
    for table in (TRANSACTIONS, PRODUCTS, STORES, PLANNER_FORECASTS, PRODUCT_UPDATES):
        write_table(folder / f"{table.name}.parquet", table, tables.get(table.name, ()))
    append_feed_file(folder, tables.get(FEED.name, ()))
    return str(folder)


def append_feed_file(input_dir: Path | str, lines: Iterable[Record]) -> None:
    """Add a file to the feed with an atomic rename, so a running stream never reads a partial file."""
    feed_dir = Path(input_dir) / f"{FEED.name}.parquet"
    write_table(feed_dir / "_incoming", FEED, lines)
    (feed_dir / "_incoming").rename(
        feed_dir / f"delivery-{len(list(feed_dir.glob('*')))}.parquet"
    )


def make_sale(
    store_id: int | None,
    product_id: int | None,
    iso_date: str | None,
    quantity: float | None,
    **overrides: Any,
) -> Record:
    """Build a transaction record with valid defaults for any measures not in ``overrides``."""
    txn_date = iso_date and date.fromisoformat(iso_date)
    measures = {
        "quantity": quantity,
        "gross_value": 10.0,
        "net_value": 9.0,
        "discount": 1.0,
        "taxes": 0.5,
    }
    return {
        "store_id": store_id,
        "product_id": product_id,
        "txn_date": txn_date,
        **measures,
        **overrides,
    }


def series(
    store_id: int,
    product_id: int,
    quantities: Sequence[float],
    first_day: str = "2022-10-03",
) -> list[Record]:
    """Build one sale per quantity, in consecutive weeks starting on ``first_day``."""
    start = date.fromisoformat(first_day)
    return [
        make_sale(store_id, product_id, str(start + timedelta(weeks=week)), quantity)
        for week, quantity in enumerate(quantities)
    ]


def make_feed_line(
    line_id: int,
    sent_at: str,
    series_key: tuple[int | None, int],
    date_text: str | None,
    quantity: float,
) -> Record:
    """Build a feed line record."""
    feed_fields = {
        "line_id": line_id,
        "sent_at": datetime.fromisoformat(sent_at),
        "date_text": date_text,
    }
    return make_sale(*series_key, None, quantity) | feed_fields


def products(*product_ids: int, status: str | None = "Core") -> list[Record]:
    """Build product records with only an ID and a status."""
    return [{"product_id": product_id, "status": status} for product_id in product_ids]


def make_worked_example() -> dict[str, list[Record]]:
    """Build a dataset small enough to verify by hand, with one case per cleaning and calendar rule."""
    statuses = [
        "Core",
        None,
        "Discontinued",
        "Close Out",
        "Clearing",
        "Allocated",
        "Core",
        "allocated",
    ]
    valid_sales = [
        make_sale(1, 10, "2022-10-09", 1),
        make_sale(1, 10, "2022-10-04", 1, discount=0.0),
        make_sale(1, 10, "2022-10-10", 4),
        make_sale(1, 10, "2022-11-01", 6),
        make_sale(1, 10, "2022-12-05", 8),
        make_sale(1, 10, "2022-12-27", 10),
        make_sale(2, 11, "2022-01-01", 3),
        make_sale(2, 17, "2022-11-15", 0.004),
        make_sale(2, 17, "2022-11-16", 0.125),
        make_sale(9, 10, "2022-10-02", 5),
    ]
    rejected_sales = [
        *(make_sale(1, 10, "2022-06-01", quantity) for quantity in (0, -1, None, NAN)),
        make_sale(1, 10, "2022-06-01", 1, gross_value=0.0),
        make_sale(1, 10, "2022-06-01", 1, net_value=0.0),
        make_sale(1, 10, "2022-06-01", 1, discount=-1.0),
        *(
            make_sale(1, product_id, "2022-06-01", 1)
            for product_id in (12, 13, 14, 15, 99)
        ),
    ]
    return {
        "pos_transactions": valid_sales + rejected_sales,
        "products": [
            {"product_id": 10 + offset, "status": status}
            for offset, status in enumerate(statuses)
        ],
        "stores": [
            {"store_id": 1, "premise": "On", "store_category": "Bar"},
            {"store_id": 2, "premise": "Off"},
        ],
    }


def planner_entries(*entries: tuple[str, int, int | None, int, float]) -> list[Record]:
    """Build forecasts from (planner, week, store_id, product_id, quantity). Later entries supersede earlier ones."""
    column_names = ("planner", "week", "store_id", "product_id", "quantity")
    return [
        dict(zip(column_names, entry, strict=True))
        | {"entry_id": entry_id, "submitted_at": datetime(2022, 12, 28)}
        for entry_id, entry in enumerate(entries)
    ]


def make_three_series() -> dict[str, list[Record]]:
    """Build three series with subsequent actuals and planner forecasts, for verifying the reports by hand.

    Store 1 sells 2, 2, 2, 6 and 10 of a wine in the last five weeks of 2022, and its baseline is 5, 6, 7, 7 and 6.
    Store 2 sells 3 of a beer in the week of November 21, with a baseline of 3, and 4 of the wine in that of August 1.
    """
    wine = {
        "product_id": 10,
        "status": "Core",
        "category": "Wine",
        "brand": "Red",
        "manufacturer": "Maker",
    }
    beer = {
        "product_id": 11,
        "status": None,
        "category": "Beer",
        "brand": "Pale",
        "manufacturer": "Maker",
    }
    sales = [
        *series(1, 10, [2, 2, 2, 6, 10], "2022-11-28"),
        make_sale(2, 11, "2022-11-21", 3),
    ]
    edge_case_sales = [
        *[make_sale(2, 10, "2022-08-01", 2)] * 2,
        make_sale(1, 12, "2022-08-01", 11),
        make_sale(None, 10, "2022-08-01", NAN),
    ]
    return {
        "pos_transactions": sales + edge_case_sales,
        "products": [wine, beer, *products(12, status="Discontinued")],
        "stores": [
            {"store_id": 1, "premise": "On", "zipcode": 7},
            {"store_id": 2, "premise": "Off"},
        ],
        "pos_feed": [
            make_feed_line(1, "2023-01-03", (1, 10), "2023-01-02", 8),
            make_feed_line(2, "2023-01-17", (1, 10), "2023-01-16", 6),
            make_feed_line(3, "2023-01-10", (2, 10), "2023-01-09", 2),
        ],
        "planner_forecasts": planner_entries(
            ("house_baseline", 1, 1, 10, 5),
            ("house_baseline", 3, 1, 10, 3),
            ("house_baseline", 6, 1, 10, 1),
            ("supply_desk", 1, 1, 10, 99),
            ("supply_desk", 1, 1, 10, 9),
            ("supply_desk", 3, 1, 10, 9),
            ("supply_desk", 4, 2, 11, 0),
            ("supply_desk", 2, 1, 10, 0.5),
            ("supply_desk", 9, None, 10, -1),
        ),
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[Record]]:
    """Generate small tables with many nulls, NaNs, extreme values, rounding ties, duplicates and edge-case strings."""
    rng = random.Random(seed)
    texts = [
        None,
        "",
        "ALL",
        "Desconhecido",
        "Wine",
        "wine",
        "Wine ",
        "Caf\u00e9",
        "Cafe\u0301",
    ]
    texts += ["\uff5a", "\U0001f37a", 'a;"b"\nc', "10", "9"]
    statuses = [
        None,
        "Core",
        "Core",
        "Unknown",
        "allocated",
        "Discontinued ",
        "Discontinued",
        "Close Out",
    ]
    store_ids = [-(2**63), -5, 0, 9, 10, 2**53 + 1, 2**63 - 1]
    product_ids = [-(2**63), -7, *range(12), 2**63 - 1]
    invalid_amounts = [None, NAN, math.inf, -math.inf, -1.0, 0.0, -0.0, 1e16, 9.99e99]
    valid_amounts = [
        0.004,
        0.005,
        0.125,
        0.5,
        1.015,
        1.5,
        2.5,
        1.0,
        2.0,
        2.0,
        2.0,
        6.0,
        9.0,
        9.01,
        240.0,
    ]

    def random_amount() -> float | None:
        return rng.choice(invalid_amounts if rng.random() < 0.04 else valid_amounts)

    def random_product_attributes() -> Record:
        attributes = (
            "category",
            "subcategory",
            "brand",
            "manufacturer",
            "product_type",
            "description",
        )
        return {
            "status": rng.choice(statuses),
            **{name: rng.choice(texts) for name in attributes},
        }

    def random_series_key() -> Record:
        return {
            "store_id": rng.choice([*store_ids, 77, None]),
            "product_id": rng.choice([*product_ids, 88, None]),
        }

    def random_sale() -> Record:
        measures = {
            name: random_amount()
            for name in ("quantity", "gross_value", "net_value", "discount")
        }
        if rng.random() < 0.05:
            measures["net_value"] = 9_999_999_999_999_998.0
        return {
            **random_series_key(),
            **measures,
            "taxes": rng.choice([None, NAN, 0.1]),
            "reference_date": date(2022, 1, 1),
        }

    def random_date(start: date, num_days: int) -> date:
        return start + timedelta(days=rng.randrange(num_days))

    def random_timestamp(start: datetime, num_half_days: int) -> datetime:
        return start + timedelta(hours=12 * rng.randrange(num_half_days))

    edge_case_dates = [
        None,
        date(1970, 1, 1),
        date(2021, 11, 3),
        date(2022, 1, 1),
        date(2023, 1, 1),
        date(2023, 1, 2),
    ]
    edge_case_date_texts = [
        None,
        "",
        "2023-01",
        "05/01/2023",
        "2023-02-30",
        " 2023-01-05",
        "2023-1-5",
        "0000-01-03",
    ]
    edge_case_date_texts += [
        "0001-01-01",
        "1582-10-10",
        "2031-05-05",
        "2023-01-05T18:30:00",
        "2023-01-0512",
    ]
    transactions = [
        random_sale()
        | {
            "txn_date": (
                rng.choice(edge_case_dates)
                if rng.random() < 0.05
                else random_date(date(2022, 1, 1), 380)
            )
        }
        for _ in range(1500)
    ]
    feed = [
        random_sale()
        | {
            "line_id": line_id,
            "sent_at": random_timestamp(datetime(2023, 1, 1), 80),
            "date_text": (
                rng.choice(edge_case_date_texts)
                if rng.random() < 0.1
                else str(random_date(date(2022, 12, 10), 65))
            ),
        }
        for line_id in rng.sample(range(-1000, 1000), 900)
    ]
    planner_forecasts = [
        random_series_key()
        | {
            "entry_id": entry_id,
            "planner": rng.choice(["house_baseline", "supply_desk", "Supply_Desk", ""]),
            "submitted_at": random_timestamp(datetime(2022, 12, 28), 3),
            "week": rng.choice([1, 2, 3, 4, 5, 1, 2, 3, 4, 5, 0, 6, None]),
            "quantity": rng.choice(
                [
                    0.0,
                    0.0,
                    -0.0,
                    1.0,
                    2.0,
                    3.0,
                    7.0,
                    1e9,
                    1e9 + 1,
                    2.5,
                    -1.0,
                    NAN,
                    math.inf,
                    None,
                ]
            ),
        }
        for entry_id in rng.sample(range(10_000), 2500)
    ]
    updates = [
        random_product_attributes()
        | {
            "update_id": update_id,
            "changed_at": random_timestamp(datetime(2023, 1, 5), 3),
            "product_id": rng.choice([*product_ids[3:], 88, 88, None]),
        }
        for update_id in rng.sample(range(100), 25)
    ]
    return {
        "pos_transactions": transactions + rng.choices(transactions, k=100),
        "products": [
            random_product_attributes() | {"product_id": product_id}
            for product_id in [*product_ids, 55]
        ],
        "stores": [
            {
                "store_id": store_id,
                "premise": rng.choice(texts[:5]),
                "store_category": rng.choice(texts),
                "zipcode": rng.choice([None, 0, 2**31 - 1]),
            }
            for store_id in store_ids
        ],
        "pos_feed": feed + rng.choices(feed, k=100),
        "planner_forecasts": planner_forecasts,
        "product_updates": updates + updates[:3],
    }


def make_synthetic_features(spark: SparkSession, count: int = 4000) -> DataFrame:
    """Return a materialized feature DataFrame with a ``split`` column and a quantity that follows a known rule.

    The quantity increases with the product ID and doubles in the second half of a month. One row in fifty is a 100x
    outlier, which shifts the mean far more than the median. Lags and most attributes carry no signal.
    """

    def hash_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("id", lit(num_buckets)), lit(num_buckets))

    keys = {
        "store_id": col("id") % 50,
        "product_id": floor(col("id") / 50) % 10,
        "week_start": date_add(
            lit(date(2022, 1, 3)), (floor(col("id") / 500) * 7).cast("int")
        ),
    }
    base_quantity = (10 + 2 * col("product_id")) * when(
        dayofmonth("week_start") > 15, 2
    ).otherwise(1)
    columns = {
        "quantity_sum": (base_quantity + (hash_bucket(401) - 200) / 100)
        * when(hash_bucket(50) == 0, 100).otherwise(1),
        **calendar_features("week_start"),
        **dict.fromkeys(HISTORY_FEATURES, lit(0.0)),
        **dict.fromkeys(ATTRIBUTES, lit("same")),
        "category": when(col("product_id") == 0, "rare").otherwise("common"),
        "split": when(hash_bucket(5) == 0, "test").otherwise("train"),
    }
    return materialize(
        spark.range(count, numPartitions=2)
        .withColumns(keys)
        .withColumns(columns)
        .drop("id")
    )
