"""Structured Streaming jobs over arriving ERP rows.

Every job reads one table as a stream, keeps its progress in a checkpoint
folder, and writes to a sink that makes replays harmless: the file sink's
commit log for appends, or a per-batch overwrite of a complete aggregate.
Runs use ``availableNow`` triggers, so a job processes what has arrived and
stops; running it again resumes from the checkpoint.
"""
