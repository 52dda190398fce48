"""Per-account signals for sales, retention and onboarding."""
