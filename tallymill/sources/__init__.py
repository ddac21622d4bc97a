"""Sources and sinks: files, catalog tables, databases, web services and search indexes."""
