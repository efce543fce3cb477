"""Jobs that fit models to the event log.

Aggregation and scoring are distributed with Spark. Only coefficients and summaries of bounded
size are collected.
"""
