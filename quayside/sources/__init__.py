"""Input sources: a landing folder of extracts, or Parquet tables."""
