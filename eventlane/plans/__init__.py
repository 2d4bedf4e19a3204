"""Whole jobs: each reads the project tables from a folder and returns a DataFrame."""
