"""Audience jobs: reach, overlap and cookie identity resolution."""
