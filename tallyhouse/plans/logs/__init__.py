"""Service log analysis."""
