"""Structured Streaming versions of the loads and summaries, for continuously arriving pages.

No stream uses a watermark: late rows are never dropped, and results do not depend on arrival order or
micro-batch boundaries. Each function starts a query that checkpoints under its `output_dir`, so restarting
with the same directory resumes it. Unless `interval` sets a processing-time trigger, such as "5 minutes",
the query stops once it has processed all available data.

Each batch is first reduced to its distinct keys and reads only the matching buckets of a static table. As long as
the keys fit in a broadcast, those rows and earlier output are filtered at the scan, so only affected rows are shuffled.
"""
