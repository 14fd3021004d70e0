"""Running a stream until it has read everything available."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def run_until_caught_up(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, without limit unless one is given.

    The query's checkpoint records every finished micro-batch, so a query
    stopped here (or lost with its driver) resumes from the last one.
    """
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")
