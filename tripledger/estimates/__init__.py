"""Approximate analytics using probabilistic data structures, and audit sampling."""
