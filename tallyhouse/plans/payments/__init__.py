"""Card payments collected by accounts, web subscription charges and payout onboarding."""
