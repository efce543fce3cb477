"""Structured Streaming jobs that process log files as they arrive in an input folder.

Each job is a ``StreamJob`` that can run continuously or process the available data and stop. A
companion function taking ``(spark, data_dir)`` replays a stored log through the job and returns
the result.
"""
