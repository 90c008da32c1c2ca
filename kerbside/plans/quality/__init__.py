"""Non-blocking data quality checks and audits that report issues without failing the pipeline."""
