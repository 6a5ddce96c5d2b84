"""Readers for line tables, statement files and inbox folders."""
