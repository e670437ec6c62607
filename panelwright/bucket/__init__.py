"""Process a bucket of CSV files with heterogeneous schemas."""
