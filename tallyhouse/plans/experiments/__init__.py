"""Cohort assignment and analysis for in-app proposal experiments."""
