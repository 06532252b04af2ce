"""Retail data jobs for Apache Spark: clean listings, manage shop tables, analyse sales."""
