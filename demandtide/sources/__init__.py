"""Input tables, output tables, CSV files and saved models, on any Hadoop-compatible storage."""
