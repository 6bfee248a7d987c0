"""Storage layer: shared folders, intermediate results and Parquet tables with atomic commits."""
