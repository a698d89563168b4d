"""Multi-step jobs that write tables: ingestion, staging, merges, refresh and exports."""
