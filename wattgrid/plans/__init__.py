"""Derived tables as functions of input DataFrames."""
