"""Masking personal data in free text before it leaves the warehouse."""
