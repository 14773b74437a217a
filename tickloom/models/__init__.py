"""Models trained on tick data. Training is deterministic for a given input."""
