"""Structured Streaming jobs that incrementally update stored tables as staged rows arrive.

Each job has a ``start_*`` function, which takes any streaming DataFrame, and a ``stream_*``
function, which backfills from the landing zone and returns the stored result.
Records can arrive months late and must still be processed, so no job uses a watermark. Results
are independent of batch boundaries, arrival order and restarts.
"""
