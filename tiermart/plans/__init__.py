"""Warehouse plans: silver and gold models, reports, quality checks and load jobs."""
