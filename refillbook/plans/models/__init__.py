"""Models trained on claims data."""
