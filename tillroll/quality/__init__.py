"""Data quality checks for input that would fail a report, double-count or split an item's sales."""
