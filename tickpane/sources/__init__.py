"""Sources and sinks: feed tables, topics, result tables and score stores."""
