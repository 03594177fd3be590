"""Transformations from DataFrames to DataFrames or to fitted models."""
