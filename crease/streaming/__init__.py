"""Structured Streaming jobs: feed ingestion, live scores and points, commentary.

Every job checkpoints how far it has read, writes each micro-batch's changes once to an
epoch-numbered folder with ``foreachBatch`` (a batch replayed after a restart finds its
epoch complete and writes nothing, so output is exactly once), and exposes the current
table as the newest version per key of all changes. No row is dropped for lateness: late
corrections count whenever they arrive.
"""
