"""Structured Streaming jobs over published candidate records.

Both jobs use the same exactly-once pattern: ``foreachBatch`` writes each
micro-batch's partial aggregate to its own folder named by batch id
(overwritten if the batch is replayed after a restart), full folders are merged,
and results are folded from the partials with associative aggregates.  Progress lives in the
stream's checkpoint folder, so a restarted query resumes after the last
committed batch and never counts a record twice.
"""
