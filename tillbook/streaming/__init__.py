"""Structured Streaming jobs that update tables incrementally as files arrive.

By default a job processes all available data, stops, and returns its result; with ``every`` it keeps running.
Rerunning with the same ``output_dir`` resumes where it stopped. Messages that arrive months late must still be
processed, so no watermarks are used.
"""
