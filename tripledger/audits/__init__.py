"""Audit checks that flag lines, invoices and uploads for review."""
