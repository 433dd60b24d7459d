"""Batch sources: objects under a key prefix, dated folders and DataFrames."""
