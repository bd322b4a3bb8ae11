"""basketmine: market-basket analytics on Spark DataFrames.

Mines frequent itemsets from baskets, derives single-consequent association
rules, prunes rules whose confidence does not rise with a longer antecedent,
and recommends one next item per user basket.  Every step is a function from
DataFrames to DataFrames; nothing data-sized is collected to the driver.
"""

from basketmine.config import DEFAULT_SUPPORT

__all__ = ["DEFAULT_SUPPORT"]
