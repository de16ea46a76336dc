"""Structured Streaming jobs that keep result tables current as input arrives.

Each micro-batch stages its rows by bucket and replaces the results of the
buckets it touched (see :mod:`loamspark.streaming.buckets`).  Together with the
stream checkpoint this makes a restart neither lose nor repeat rows.
"""
