"""Mirrors, feeds and reports built on the live store's invoice versions."""
