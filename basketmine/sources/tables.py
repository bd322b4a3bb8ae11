"""Fixed schemas of the input tables and a reader for a folder of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw text lines of basket or user files, one row per line.
LINES_SCHEMA = "line_id bigint, src_file string, line_no bigint, line string"

# Checkout line events from store tills.
PURCHASE_LINES_SCHEMA = (
    "line_key bigint, basket_id bigint, user_id bigint, store_id int, item string, "
    "qty int, unit_price double, event_ts timestamp, ingest_ts timestamp"
)

# Item master data.
ITEM_CATALOG_SCHEMA = (
    "item string, item_name string, category string, department string, "
    "list_price double, active boolean"
)

# Held-out next purchase of a user line.
NEXT_PURCHASES_SCHEMA = "user_line_id bigint, next_item string, observed_ts timestamp"

SCHEMAS = {
    "basket_lines": LINES_SCHEMA,
    "user_lines": LINES_SCHEMA,
    "purchase_lines": PURCHASE_LINES_SCHEMA,
    "item_catalog": ITEM_CATALOG_SCHEMA,
    "next_purchases": NEXT_PURCHASES_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its fixed schema.

    ``columns`` selects the columns a job needs; without it, all are there.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    table = reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return table.select(*columns) if columns else table
