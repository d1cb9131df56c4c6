"""Sources and sinks: landed tables, CSV exports, layer databases and published tables."""
