"""Profiling and cleaning of product listings exported by sellers."""
