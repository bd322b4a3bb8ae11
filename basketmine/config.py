"""Defaults and size limits shared by the operators."""

# Relative minimum support used by the batch job when none is given.
DEFAULT_SUPPORT = 0.092

# A table may be broadcast to every task only when a count has shown it holds
# at most this many rows; larger tables take a shuffled join instead.
BROADCAST_MAX_ROWS = 200_000

# An item dictionary at most this large is turned into a literal map, so
# baskets are encoded row by row without a shuffle.  Larger dictionaries are
# joined against exploded baskets instead.
LITERAL_DICTIONARY_MAX_ITEMS = 20_000


def check_support(support: float) -> float:
    """Return ``support`` as a float after checking it lies in [0, 1]."""
    value = float(support)
    if not 0.0 <= value <= 1.0:
        raise ValueError(f"support must lie in [0, 1], got {support!r}")
    return value
