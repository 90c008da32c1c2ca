"""Trip ingestion: land monthly files, clean them, apply quality gates and persist each run."""
