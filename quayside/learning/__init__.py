"""Models trained on manually verified labels or on an extract's own valid rows."""
