"""Writers: day partitions, catalog tables, JSON files and JSON messages."""
