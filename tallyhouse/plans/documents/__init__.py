"""Typed source tables built from document-store exports."""
