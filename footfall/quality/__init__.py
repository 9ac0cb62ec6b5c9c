"""Data quality checks. Each returns the failing rows, values or groups; an empty result is a pass.

A rule that evaluates to null because of a null operand does not fail; check for nulls separately.
To check only part of a table, filter it first.
"""
