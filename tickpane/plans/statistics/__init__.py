"""Streaming and batch queries for moving statistics."""
