"""Market analytics: price bars, returns, volatility and co-movement."""
