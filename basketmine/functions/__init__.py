"""Column expressions used across the operators; all are Spark built-ins."""

from basketmine.functions.tokens import clean_item, split_tokens
from basketmine.functions.ordering import item_order_key
from basketmine.functions.time import utc_day, utc_month

__all__ = ["clean_item", "split_tokens", "item_order_key", "utc_day", "utc_month"]
