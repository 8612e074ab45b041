"""Tick ingestion and publishing: raw responses, the price topic and the archive."""
