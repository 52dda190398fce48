"""The daily pipeline, which orchestrates jobs from the other domains."""
