"""Field jobs and their recurring service agreements."""
