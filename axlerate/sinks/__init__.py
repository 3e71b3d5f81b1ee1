"""Writers: Parquet folders, versioned keyed tables, CSV exports and JDBC."""
