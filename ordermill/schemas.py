"""Schemas and constraints for the shop tables.

These definitions are shared by readers, audits and bulk loads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(10, 2)
QUANTITY = IntegerType()

ORDER_STATUSES = ("completed", "shipped", "processing", "cancelled")


@dataclass(frozen=True)
class Field:
    """A column and its constraints. A source column named ``alias`` takes precedence on read."""

    name: str
    type: DataType
    required: bool = True
    unique: bool = False
    max_length: int | None = None
    positive: bool = False
    allowed: tuple[str, ...] = ()
    parent: Table | None = None
    alias: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``raw_name`` is the table's name in an unvalidated file drop. ``alias`` is the fallback name
    used when a store has no table called ``name``.
    """

    name: str
    fields: tuple[Field, ...]
    raw_name: str | None = None
    alias: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def parents(self) -> list[Table]:
        return [field.parent for field in self.fields if field.parent]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def raw(self) -> Table:
        """The raw file drop definition: no constraints, and all non-ID columns as strings."""
        fields = tuple(
            Field(field.name, ID if field.type == ID else TEXT, required=False)
            for field in self.fields
        )
        return Table(self.raw_name, fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns present in ``df``, renamed and cast to match the schema.

        Missing columns are skipped, so only jobs that use them fail.
        """
        source_columns = {column.lower() for column in df.columns}
        exprs = []
        for field in self.fields:
            source = field.alias if field.alias in source_columns else field.name
            if source in source_columns:
                exprs.append(
                    f"CAST({source} AS {field.type.simpleString()}) AS {field.name}"
                )
        return df.selectExpr(*exprs)


CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", ID, unique=True),
        Field("customer_name", TEXT, max_length=100, alias="name"),
        Field("email", TEXT, max_length=150, unique=True),
        Field("city", TEXT, max_length=50, required=False),
        Field("registration_date", DATE),
    ),
    raw_name="raw_customers",
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id", ID, unique=True),
        Field("product_name", TEXT, max_length=150),
        Field("category", TEXT, max_length=50),
        Field("unit_price", PRICE, positive=True),
    ),
    raw_name="raw_products",
)

ORDERS = Table(
    "shop_orders",
    (
        Field("order_id", ID, unique=True),
        Field("customer_id", ID, parent=CUSTOMERS),
        Field("order_date", DATE),
        Field("status", TEXT, max_length=20, allowed=ORDER_STATUSES),
    ),
    raw_name="raw_orders",
    alias="orders",
)

ORDER_ITEMS = Table(
    "order_items",
    (
        Field("item_id", ID, unique=True),
        Field("order_id", ID, parent=ORDERS),
        Field("product_id", ID, parent=PRODUCTS),
        Field("quantity", QUANTITY, positive=True),
    ),
    raw_name="raw_order_items",
)

# In dependency order: parent tables precede the tables that reference them.
SHOP_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

ORDER_CHANGES = Table(
    "order_changes",
    (
        Field("change_id", ID),
        Field("changed_at", TIMESTAMP),
        Field("change_type", TEXT),
        Field("order_id", ID),
        Field("customer_id", ID, required=False),
        Field("order_date", DATE, required=False),
        Field("status", TEXT, required=False),
    ),
)

RUN_LEDGER = Table(
    "etl_metadata",
    (
        Field("start_time", TIMESTAMP),
        Field("end_time", TIMESTAMP),
        Field("rows_processed", COUNT),
        Field("status", TEXT),
    ),
)

SIGNUP_LINES = Table(
    "signup_lines",
    (Field("line_id", ID, unique=True), Field("file_name", TEXT), Field("line", TEXT)),
)
