"""Column expressions for parsing cells, assigning posting codes and formatting descriptions."""
