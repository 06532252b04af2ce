"""Data profiles comparing the listing and sales exports."""
