"""Evaluate and tune the classifiers and the fit rule against human labels."""
