"""Viewability metrics that match each view to its impression."""
