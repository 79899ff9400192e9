"""End-to-end jobs: ad-hoc analysis and the bronze, silver and gold layers."""
