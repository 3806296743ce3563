"""Structured Streaming jobs that incrementally update a table as files arrive.

No job uses a watermark, because late data must still correct the result. Each micro-batch is committed
under its batch ID, so a batch that is replayed after a restart is applied exactly once.
A table records its build parameters and rejects a stream that uses different ones.
"""
