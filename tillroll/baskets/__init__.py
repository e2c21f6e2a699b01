"""Market basket analysis.

A basket is the set of distinct items on one receipt. Quantities are ignored, and baskets of
every size are included.
"""
