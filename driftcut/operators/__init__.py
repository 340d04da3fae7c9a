"""Batch operators that transform DataFrames."""
