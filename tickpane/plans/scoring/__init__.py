"""Z-scores and alerts, computed in streaming mode and in batch over the archive."""
