"""Output sinks: catalog tables, database tables, archives and delimited files."""
