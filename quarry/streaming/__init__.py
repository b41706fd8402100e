"""Structured Streaming jobs over arriving Parquet files.

Every job keeps its progress and state in a checkpoint folder, so stopping and
restarting it, any number of times, neither loses nor doubles rows. Repeated
copies of a key are dropped by streaming de-duplication (state kept per key,
across all batches). Outputs are written by ``foreachBatch`` to one
``batch_id=<n>`` folder per batch, which a replayed batch reproduces exactly.
Running totals write only the rows that changed; ``common.current_rows`` reads
them as one table, whose older batches are united as it grows. State is kept in RocksDB, off the executors' heap.
"""
