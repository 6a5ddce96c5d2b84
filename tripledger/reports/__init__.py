"""Accounting and travel spend reports."""
