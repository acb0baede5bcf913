"""Sources and sinks: stored tables, delivered files, listing pages, JDBC."""
