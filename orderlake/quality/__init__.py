"""Data quality for exports: constraint checks, profiling, load audits and duplicate detection."""
