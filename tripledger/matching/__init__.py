"""Record matching and entity resolution for lines, invoices, people and hotels."""
