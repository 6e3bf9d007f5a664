"""Operators for preparing text corpora: counting, cleaning, matching, mixing and packing."""
