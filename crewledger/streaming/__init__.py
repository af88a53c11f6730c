"""Tables updated incrementally from incoming files with Structured Streaming.

Each refresh processes any new files and then returns, so it can run on any schedule and be safely
interrupted. No watermarks are used: corrections can arrive months late, and late data must never
be dropped.
"""
