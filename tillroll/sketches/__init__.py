"""Approximate aggregations that use mergeable sketches and samples to avoid a full shuffle."""
