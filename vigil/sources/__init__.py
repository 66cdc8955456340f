"""Sources and sinks: stored tables, CSV files, in-memory records and model bundles."""
