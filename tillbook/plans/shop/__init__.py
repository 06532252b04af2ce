"""Constraints, loading, order placement and reports for an online shop's four tables."""
