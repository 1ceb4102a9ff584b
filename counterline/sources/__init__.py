"""Table schemas, typed readers and writers for the store's tables."""
