"""The marts, feed loads and jobs, each a function from DataFrames to a DataFrame."""
