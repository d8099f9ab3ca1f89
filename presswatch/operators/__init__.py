"""Reusable `DataFrame -> DataFrame` transformations.

Every operator takes its grouping columns as `keys` and expects data skew: one group may hold a large share of all rows.
"""
