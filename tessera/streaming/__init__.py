"""Structured Streaming versions of the bar and bank jobs.

Each job reads new files from a folder with a declared schema, keeps its progress in a
checkpoint folder (so a restart after a stop neither loses nor repeats input), and merges each
micro-batch into a partitioned parquet table with an idempotent rule, so a batch replayed after
a failure changes nothing.
"""
