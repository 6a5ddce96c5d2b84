"""Models trained on statement lines."""
