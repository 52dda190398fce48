"""Product event ingestion and app usage reports."""
