"""Sources and sinks: raw trace tables, delivered archives, feature files."""
