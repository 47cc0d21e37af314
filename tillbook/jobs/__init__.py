"""Batch jobs that write tables. Each takes a session, an input directory and an ``output_dir``, and returns its result.

Feeds are read from the input directory. Stored tables are read from the output directory, which is initialized from
the input, so jobs that share an output see each other's changes. Each job publishes all its tables in one atomic
commit and is idempotent: a rerun starts over after a failure and changes nothing after a success.
"""
