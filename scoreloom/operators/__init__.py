"""Reusable DataFrame transformations.

All of them assume skewed data, where a single profile, key or file may hold a large share of the
rows. They reduce such groups with partial aggregation or split them into blocks of bounded size.
"""
