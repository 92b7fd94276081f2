"""Structured Streaming jobs that keep warehouse tables up to date.

Each job returns its running query. Without an ``interval`` it processes the available data and
stops, which suits scheduled runs; with one, such as "1 minute", it keeps running. Checkpoints
are stored in the warehouse, so a restarted job resumes where it left off.
"""
