"""Relational steps over event DataFrames."""
