"""Structured Streaming jobs.

Every job reads its source as a file stream, keeps its state and progress in a checkpoint below
its output folder, and appends its output with Spark's file sink, whose commit log makes each
micro-batch's files visible exactly once even when a batch is retried. A stopped job restarted
with the same output folder resumes from its checkpoint. The stateful work (deduplication,
joins against everything seen so far) happens in the stream; the result tables are aggregates
read over the committed output.
"""
