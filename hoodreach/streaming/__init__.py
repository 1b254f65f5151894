"""Streaming jobs that process a table incrementally as its files arrive.

Each call processes the files added since the last call with the same ``out_dir``, and returns the
stored result. Router results may arrive days late and must still be counted, so state cannot be
evicted with a watermark. State is therefore kept in Parquet tables, and each micro-batch is a regular
Spark job that merges into them. Static (non-streamed) tables must not change for the lifetime of an
``out_dir``.
"""
