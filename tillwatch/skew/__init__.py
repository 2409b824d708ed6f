"""Joins and window functions that remain exact and parallel on skewed keys.

These utilities are domain-agnostic. Operators use them wherever group size is unbounded.
"""
