"""Products, subscriptions and plans, derived from the billing feeds."""
