"""Sources and sinks: landed files, catalog tables, the colour dimension."""
