"""Jobs over the work log: ingestion, reports, productivity, audits, quality, statistics."""
