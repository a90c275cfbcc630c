"""Operators over DataFrames: lookups, dedup, joins, unions, checks, table writes."""
