"""Structured Streaming jobs over landed line files.

Sources are file streams over a landing folder (each new file is new input,
tracked in the query's checkpoint).  Sinks are exactly-once: appends go to a
Parquet file sink, whose commit log ignores files of failed batches; keyed
results come from update-mode aggregations whose changed rows are written as
one delta per micro-batch (a replayed batch overwrites its own delta), read
back as the latest row per key.  Progress lives in the checkpoint folder, so
a stopped or failed query resumes where it left off without losing or
repeating a line.
"""
