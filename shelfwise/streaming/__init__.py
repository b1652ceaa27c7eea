"""Structured Streaming jobs: feed files arrive as a stream and bronze,
units sold, campaign sales and customer history are kept current.

Every job is a ``readStream`` over the feed listing files with a checkpoint,
and a ``foreachBatch`` merge whose state lives in versioned tables keyed by
micro-batch id, so a replayed micro-batch recomputes the same version and a
restart resumes from the checkpoint without losing or duplicating a line.
"""
