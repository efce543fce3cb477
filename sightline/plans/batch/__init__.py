"""Scheduled batch jobs that write reports and update persisted tables."""
