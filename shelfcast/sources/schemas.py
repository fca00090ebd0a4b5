"""Input table schemas and mappings from source to internal column names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

# Source types that can be cast to each declared type on read.
_CASTABLE_TYPES = {
    BIGINT: (IntegralType,),
    INT: (IntegralType,),
    DOUBLE: (NumericType,),
    DATE: (StringType, TimestampType, TimestampNTZType),
    TIMESTAMP: (TimestampType,),
}


class InputError(ValueError):
    """Raised when an input table fails validation."""


@dataclass(frozen=True)
class Field:
    """A source column's name and declared type, with an optional internal name."""

    stored_name: str
    data_type: DataType
    renamed_to: str | None = None

    @property
    def name(self) -> str:
        """The internal column name."""
        return self.renamed_to or self.stored_name

    def accepts(self, source_type: DataType, exact: bool) -> bool:
        """Return whether ``source_type`` is compatible with the declared type."""
        castable_types = () if exact else _CASTABLE_TYPES.get(self.data_type, ())
        return source_type == self.data_type or isinstance(source_type, castable_types)


@dataclass(frozen=True)
class Table:
    """An input table definition. Undeclared source columns are ignored."""

    name: str
    fields: tuple[Field, ...]

    @property
    def stored_schema(self) -> StructType:
        """The declared schema, using the source column names."""
        return StructType(
            [StructField(field.stored_name, field.data_type) for field in self.fields]
        )

    def conform(self, raw_df: DataFrame) -> DataFrame:
        """Cast source columns to their declared types and apply the internal names."""
        return raw_df.selectExpr(
            [
                f"CAST({field.stored_name} AS {field.data_type.simpleString()}) AS {field.name}"
                for field in self.fields
            ]
        )

    def check(self, source_schema: StructType, exact: bool = False) -> None:
        """Validate ``source_schema``, raising an ``InputError`` that lists every missing or incompatible column.

        If ``exact`` is set, types must match exactly and castable types are rejected too.
        """
        source_types = {column.name: column.dataType for column in source_schema}
        errors = []
        for field in self.fields:
            actual = source_types.get(field.stored_name)
            if actual is None:
                errors.append(f"column {field.stored_name} is missing")
            elif not field.accepts(actual, exact):
                expected = field.data_type.simpleString()
                errors.append(
                    f"column {field.stored_name} is {actual.simpleString()}, not {expected}"
                )
        if errors:
            raise InputError(f"{self.name}: {'; '.join(errors)}")


_SALE_KEY_FIELDS = (
    Field("internal_store_id", BIGINT, "store_id"),
    Field("internal_product_id", BIGINT, "product_id"),
)
_SALE_BOOKING_FIELDS = (
    Field("reference_date", DATE),
    Field("quantity", DOUBLE),
    Field("gross_value", DOUBLE),
    Field("net_value", DOUBLE),
    Field("discount", DOUBLE),
    Field("taxes", DOUBLE),
)

TRANSACTIONS = Table(
    "pos_transactions",
    (
        *_SALE_KEY_FIELDS,
        Field("transaction_date", DATE, "txn_date"),
        *_SALE_BOOKING_FIELDS,
    ),
)

PRODUCTS = Table(
    "products",
    (
        Field("produto", BIGINT, "product_id"),
        Field("label", STRING, "status"),
        Field("categoria", STRING, "category"),
        Field("subcategoria", STRING, "subcategory"),
        Field("marca", STRING, "brand"),
        Field("fabricante", STRING, "manufacturer"),
        Field("tipos", STRING, "product_type"),
        Field("descricao", STRING, "description"),
    ),
)

STORES = Table(
    "stores",
    (
        Field("pdv", BIGINT, "store_id"),
        Field("premise", STRING),
        Field("categoria_pdv", STRING, "store_category"),
        Field("zipcode", INT),
    ),
)

FEED = Table(
    "pos_feed",
    (
        Field("line_id", BIGINT),
        Field("sent_at", TIMESTAMP),
        *_SALE_KEY_FIELDS,
        Field("transaction_date", STRING, "date_text"),
        *_SALE_BOOKING_FIELDS,
    ),
)

PLANNER_FORECASTS = Table(
    "planner_forecasts",
    (
        Field("entry_id", BIGINT),
        Field("planner", STRING),
        Field("submitted_at", TIMESTAMP),
        Field("semana", BIGINT, "week"),
        Field("pdv", BIGINT, "store_id"),
        Field("produto", BIGINT, "product_id"),
        Field("quantidade", DOUBLE, "quantity"),
    ),
)

PRODUCT_UPDATES = Table(
    "product_updates",
    (Field("update_id", BIGINT), Field("changed_at", TIMESTAMP), *PRODUCTS.fields),
)
