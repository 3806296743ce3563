"""Exact analyses of the typed tables. Each takes DataFrames and returns a DataFrame."""
