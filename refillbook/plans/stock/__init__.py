"""Jobs that process the stock system's outbound files."""
