"""Load targets, as Parquet tables or in a relational database, and the constraints they enforce."""
