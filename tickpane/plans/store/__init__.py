"""Load and reporting queries for the score store."""
