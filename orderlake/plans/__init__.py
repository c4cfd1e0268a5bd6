"""Write jobs: staging, core loads, incremental merges and storage layout optimization."""
