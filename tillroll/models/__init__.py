"""Models trained on the feeds. Each supports evaluation on held-out data."""
