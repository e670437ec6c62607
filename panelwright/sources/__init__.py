"""Readers and writers for input tables, CSV, object storage and versioned outputs."""
