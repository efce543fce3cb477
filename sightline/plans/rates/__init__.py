"""View rate breakdowns, trends and root-cause analyses from raw view and impression counts."""
