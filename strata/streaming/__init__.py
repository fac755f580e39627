"""Structured Streaming versions of the warehouse jobs.

Sources are folders that receive raw trip files; the input schema is declared,
never inferred per file. Every query keeps its progress (and state) in a
checkpoint folder, so a restart neither loses nor repeats a file. Jobs can run
continuously or, with ``available_now=True``, process what has arrived and stop.
"""
