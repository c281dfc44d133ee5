"""Whole jobs: each reads the registry tables from a folder and returns its result DataFrame."""
