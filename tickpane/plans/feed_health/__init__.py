"""Feed health: data quality, outages and latency."""
