"""Jobs as DataFrame-to-DataFrame functions: ingest, staging, reports, diagnostics."""
