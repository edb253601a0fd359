"""Inputs: stored tables, logged uploads and raw delimited files."""
