"""Structured Streaming jobs that incrementally update tables as files and edits arrive.

Every job checkpoints under its output folder, and reprocessing a batch after a restart is idempotent. No job sets
a watermark: late edits are never dropped, so state is kept on disk, in RocksDB or in persisted tables.
"""
