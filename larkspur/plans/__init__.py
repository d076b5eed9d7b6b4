"""The catalogue, text and sensor jobs, written over DataFrames."""
