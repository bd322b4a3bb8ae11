"""The order in which equally confident consequents are tried."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def item_order_key(item: Column) -> Column:
    """A sortable struct giving the item order used to break ties.

    Items made only of ASCII digits come first, by numeric value (compared by
    length and digits once leading zeros are gone, so no integer overflow is
    possible), equal values by code point; all other items follow by code
    point.  Spark compares strings by UTF-8 bytes, which is code point order.
    """
    digits = item.rlike("^[0-9]+\\z")
    value = F.regexp_replace(item, "^0+", "")
    return F.struct(
        F.when(digits, F.lit(0)).otherwise(F.lit(1)).alias("not_numeric"),
        F.when(digits, F.length(value)).otherwise(F.lit(0)).alias("digits"),
        F.when(digits, value).otherwise(F.lit("")).alias("value"),
        item.alias("item"),
    )


def item_order_columns(item: Column) -> list[Column]:
    """The fields of :func:`item_order_key` as separate ascending sort columns."""
    digits = item.rlike("^[0-9]+\\z")
    value = F.regexp_replace(item, "^0+", "")
    return [
        F.when(digits, F.lit(0)).otherwise(F.lit(1)),
        F.when(digits, F.length(value)).otherwise(F.lit(0)),
        F.when(digits, value).otherwise(F.lit("")),
        item,
    ]
