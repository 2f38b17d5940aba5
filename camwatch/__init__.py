"""camwatch: camera-alarm analytics on Spark.

Batch jobs and reports over camera alarms, alarm ingestion with versioned
upserts, and Structured Streaming jobs that keep derived tables current.
Every public function takes and returns Spark DataFrames (or paths), so that
Catalyst plans the work and executors run it.
"""

from camwatch.session import configure_session, scratch_dir

__all__ = ["configure_session", "scratch_dir"]
