"""Readers for external sources: Parquet inputs, config files and the data provider."""
