"""Structured Streaming jobs over message topics.

Each job reads a topic folder as a stream and handles every micro-batch with ``foreachBatch``.
A batch writes its rows to its own ``batch_id=N`` folder with overwrite, so a batch replayed
after a failure replaces its earlier attempt, and the checkpoint makes a restart resume after
the last committed batch: no loss and no duplicates. Redelivered messages are dropped by
checking each batch's ids against the ids that earlier batches already wrote.
"""
