"""Input sources: directories of delivered text files, rule sheets, and directories of Parquet tables."""
