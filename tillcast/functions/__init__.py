"""Column-level helpers: exact rounding, calendar fields, labels and bands."""
