"""Schemas, column names and grouping keys for the standard sales table."""

from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
COUNT = LongType()
DATE = DateType()
FLAG = BooleanType()


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Concatenate schemas and append `columns` as nullable fields."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


STANDARD_SCHEMA = build_schema(
    store_name=TEXT,
    item_code=TEXT,
    item_barcode=TEXT,
    description=TEXT,
    category=TEXT,
    department=TEXT,
    sub_department=TEXT,
    section=TEXT,
    quantity=NUMBER,
    total_sales=NUMBER,
    rrp=NUMBER,
    supplier=TEXT,
    date_of_sale=DATE,
)
SALES_SCHEMA = build_schema(STANDARD_SCHEMA, realised_unit_price=NUMBER)

STANDARD_COLUMNS = tuple(STANDARD_SCHEMA.names)
SALES_COLUMNS = tuple(SALES_SCHEMA.names)
TEXT_COLUMNS = tuple(field.name for field in STANDARD_SCHEMA if field.dataType == TEXT)
NUMBER_COLUMNS = tuple(
    field.name for field in STANDARD_SCHEMA if field.dataType == NUMBER
)

PRICE = "realised_unit_price"

# The grain at which promotions are detected.
STORE_ITEM_KEY = ("store_name", "item_code")
# The grain at which supplier prices are compared.
STORE_SECTION_KEY = ("store_name", "sub_department", "section")
# The grain at which a delivery overwrites existing data.
STORE_DAY_KEY = ("store_name", "date_of_sale")
# Item attributes reported by the POS; one item can appear with several combinations of values.
ITEM_ATTRIBUTES = ("description", "supplier", "sub_department", "section")


def delivery_schema(columns: Sequence[str] = STANDARD_COLUMNS) -> StructType:
    """Return a schema of `columns` plus delivery metadata. A delivery holds all lines for one store and day."""
    line_schema = StructType([STANDARD_SCHEMA[name] for name in columns])
    return build_schema(
        line_schema, delivery_id=COUNT, line_no=COUNT, sent_at=TimestampType()
    )


DELIVERY_SCHEMA = delivery_schema()
