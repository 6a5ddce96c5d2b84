"""Writers for tables, CSV files and workbooks."""
