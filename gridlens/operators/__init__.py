"""Table operators: plain functions from DataFrames to a DataFrame over the whole portfolio."""
