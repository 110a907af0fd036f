"""Operators on DataFrames and training sets, independent of the jobs' input tables."""
