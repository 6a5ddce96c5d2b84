"""Publish, export and update the stored ledger."""
