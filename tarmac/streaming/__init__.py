"""Incremental loads driven by Structured Streaming over the landing listing.

Each stream reads the landing listing as a file stream (``readStream`` over
the listing folder), and a ``foreachBatch`` step turns the objects that
arrived into loads. Every stream keeps, next to its checkpoint, the objects it
has seen and a ledger of what it has processed, so a restart resumes without
skipping or reapplying work. There are no watermarks: a late delivery never
gets dropped; it reloads its whole day.
"""
