"""Record-level steps of the report, each usable as a standalone job."""
