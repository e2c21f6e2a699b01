"""Writers for partitioned reports, cleaned text and incrementally updated tables."""
