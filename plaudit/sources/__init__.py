"""Readers for the Parquet tables, JSON Lines dumps and the document store."""
