"""Operators that prepare language-model training data: filtering, deduplication, scoring, mixing and packing."""
