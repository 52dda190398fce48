"""Ad spend, landing pages and acquisition cost."""
