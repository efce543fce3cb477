"""Batch jobs.

Each job is a function of ``(spark, data_dir)`` that reads the input tables and returns a
DataFrame. Jobs that write output also accept ``output_dir``. If it is omitted, files are written
to the shared workspace and retained until the application exits.
"""
