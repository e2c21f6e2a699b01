"""Readers for receipt files and the tables in a data directory."""
