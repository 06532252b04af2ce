"""Normalization and customer analytics for a denormalized sales export."""
