"""Customer, product and time-series reports, all built from the same valid order lines."""
