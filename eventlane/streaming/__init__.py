"""Structured Streaming jobs over delivered files.

Deliveries arrive as files in an inbox folder, one file per delivery, holding
the delivery's raw lines (``file_id``, ``line_no`` and the seven text
columns).  The file source's checkpoint records which files were processed,
so a stopped or repeated run neither misses nor double-counts a file.
"""
