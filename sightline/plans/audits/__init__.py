"""Data quality checks on the log, lookup and user agent rules that the reports depend on."""
