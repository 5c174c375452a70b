"""Structured Streaming jobs over landing folders of Parquet files.

Each job reads new files of a landing folder as a stream and processes a
micro-batch with the same DataFrame operators as the batch jobs
(``foreachBatch``), or keeps bounded per-key state
(``applyInPandasWithState``). Progress lives in the query's checkpoint;
every write of a micro-batch is an append keyed by the batch's epoch id and
every read of the store skips rows of the current epoch, so a micro-batch
replayed after a failure writes exactly what it wrote the first time.
"""
