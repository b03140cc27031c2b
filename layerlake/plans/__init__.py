"""Multi-step jobs that read and write the lake: ingest, publish, merge and maintenance."""
