"""Identity resolution across accounts, platform users and master users."""
