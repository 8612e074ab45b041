"""Column expressions for timestamps, JSON message bodies, moments and z-scores."""
