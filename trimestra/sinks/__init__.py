"""Writers for CSV, JSON Lines, deliveries and Parquet tables."""
