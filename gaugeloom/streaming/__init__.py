"""Streaming jobs: each ``start_*`` function starts a query that can be stopped and resumed."""
