"""Data quality checks that run on files before they are loaded."""
