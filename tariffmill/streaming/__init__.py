"""Streaming jobs that compute charges as records arrive.

Each job starts and returns a Structured Streaming query. Without an ``interval``, the query processes the
available data and stops, which suits scheduled runs; with one, it keeps polling. Checkpoints are stored next to
the job's output, so restarting with the same output resumes where it left off. No job uses a watermark,
because deliveries can arrive years late and must still be processed.
"""
