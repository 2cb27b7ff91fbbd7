"""Transformations, implemented as functions that take DataFrames and return a DataFrame.

Operators are storage-agnostic, and those on ride requests support both streaming and batch input.
Lookups have no broadcast hints: Spark broadcasts a table when its file size is below the session
threshold, and otherwise uses a shuffle join with adaptive skew handling.
"""
