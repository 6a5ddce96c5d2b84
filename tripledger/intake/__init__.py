"""Processing of uploaded files: validation, repair, ingestion and batch runs."""
