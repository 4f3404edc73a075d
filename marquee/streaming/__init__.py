"""Structured Streaming jobs over the vote feed.

feed     the vote feed as a stream
sinks    replay-safe batches that count every line once
panes    per-minute, per-title sums of each batch
views    windowed results (sliding means, rankings, period counts, trending)
         computed from the panes
jobs     the archive, the period log, the ingest job and the application
"""
