"""Searches and reports. Every job takes DataFrames and returns a DataFrame."""
