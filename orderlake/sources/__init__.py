"""Readers and writers for CSV exports, versioned layers of Parquet tables and scratch space."""
