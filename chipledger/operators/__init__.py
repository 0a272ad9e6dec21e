"""Domain-agnostic DataFrame transformations.

All operators are designed for skewed data, where one key may hold a large share of the rows.
"""
