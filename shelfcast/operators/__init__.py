"""Transformations used to build jobs. They take DataFrames, never paths."""
