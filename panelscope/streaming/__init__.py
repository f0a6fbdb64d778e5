"""Structured Streaming jobs that keep the panel tables current.

All jobs share one pattern (``changelog``): a file stream is read with its
declared schema; each micro-batch appends its validated rows to a
date-partitioned change log under a batch-numbered folder (overwritten if the
batch is replayed, so a replay never doubles rows), then recomputes the
output table only for the report dates the batch touched, from the immutable
inputs plus the log of those dates, and overwrites just those date
partitions.  Progress lives in the stream checkpoint; a restart resumes at
the first uncommitted batch and rebuilds its dates from scratch, so stopping
at any point loses nothing and applies nothing twice.
"""
