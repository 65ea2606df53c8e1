"""Tables maintained incrementally from a stream.

Each class manages a directory of tables and provides an `update(batch, batch_id)` method for `start_stream`. Events
can arrive weeks late and must still be included, so none are dropped by a watermark. Events are deduplicated using
Spark's state store; results are stored in tables partitioned by key, and each batch appends only its own changes.
Results are independent of arrival order, batch size and restarts.
"""
