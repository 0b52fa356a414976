"""Whole jobs: read the raw tables of a data folder, write stage outputs to
the workspace and return a DataFrame."""
