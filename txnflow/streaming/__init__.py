"""Streaming jobs. Each reads streams from a ``source`` store and maintains tables in an ``output`` store.

With ``every=None`` a job processes all available data and returns. With a trigger interval it keeps running, and the
caller gets its query. In both modes the next run resumes from the job's checkpoint in the output store.

No job drops late data. Results that a late row can change are recomputed from a date-partitioned history
table, reading only the affected keys and time ranges.
"""
