"""Readers for raw tables and files, and storage for job results."""
