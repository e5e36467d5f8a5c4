"""Streaming reports and repairs, updated incrementally as points, occupations and edits arrive.

Each ``track_*`` function takes streams and an output directory and returns a writer; set a trigger
and start it. A matching reader function loads the result from a snapshot of that directory.

Field crews work offline for weeks, so no job uses a watermark and late data is never dropped.
Results do not depend on arrival order or micro-batch boundaries.
"""
