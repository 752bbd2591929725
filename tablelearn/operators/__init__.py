"""Reusable distributed operators over DataFrames."""
