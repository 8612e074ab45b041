"""Queries that flatten, compact and audit the statistics and score topics."""
