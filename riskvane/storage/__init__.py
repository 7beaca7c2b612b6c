"""Result storage: layered Parquet tables, catalog views and shared scratch space."""
