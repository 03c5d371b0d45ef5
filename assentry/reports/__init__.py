"""Reports on raw events. Each is a function that takes DataFrames and returns a DataFrame."""
