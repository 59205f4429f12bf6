"""Sources and sinks: landed tables, CSV extracts and the stored warehouse."""
