"""Clickstream, order and text analytics for a web shop, on Spark DataFrames and Structured Streaming."""
