"""Structured Streaming jobs that incrementally update stored results.

Rows may be redelivered or arrive arbitrarily late, and late rows must still be counted, so these
jobs set no watermark. State is stored in RocksDB and kept small by filtering and aggregating first.

Each job stores its checkpoint and tables under one ``output`` folder. Without an ``interval``, it
processes all available data and returns; the next call resumes from the checkpoint. With an
interval, such as ``"5 minutes"``, it keeps running.
"""
