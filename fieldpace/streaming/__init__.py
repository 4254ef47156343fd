"""Structured Streaming jobs.

Each call processes the data that arrived since the previous run and then stops. The checkpoint and results are
stored in the job's output directory, so rerunning with the same directory resumes the job. Backfills can arrive
years late and still be valid, so no watermarks are used and late data is never dropped.
"""
