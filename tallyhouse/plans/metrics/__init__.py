"""Per-account features: daily rebuild, hourly refresh and parity check."""
