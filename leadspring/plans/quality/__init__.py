"""Data quality checks on the source tables, and the impact of bad data on leads."""
