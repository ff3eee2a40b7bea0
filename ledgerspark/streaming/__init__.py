"""Structured Streaming jobs that update tables as files and postings arrive.

Each job starts a query and returns it. By default the query processes the available data and stops; restarting
it with the same checkpoint directory resumes where it left off. Pass ``every="1 minute"`` to keep it running.
"""
