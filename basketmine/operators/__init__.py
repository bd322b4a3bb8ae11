"""DataFrame operators of market-basket mining."""
