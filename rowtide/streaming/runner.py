"""Running streaming queries to completion, with an optional stop and restart."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

# The trigger interval of the capture jobs: one micro-batch, and
# one checkpoint, every 3 seconds.
CHECKPOINT_INTERVAL = "3 seconds"


def trigger_options(available_now: bool = False) -> dict:
    """Trigger settings: every 3 seconds, or all available input then stop."""
    return {"availableNow": True} if available_now else {"processingTime": CHECKPOINT_INTERVAL}


def run_to_completion(start: Callable[[], StreamingQuery], stop_after_batches: int | None = None,
                      timeout_s: float = 900.0) -> None:
    """Run the query started by ``start`` until all available input is processed.

    With ``stop_after_batches`` the query is stopped once that many
    micro-batches have completed and started again on the same checkpoint,
    which must then resume where it stopped. A query with an
    ``availableNow`` trigger ends by itself once its input is done.
    """
    q = start()
    if stop_after_batches:
        deadline = time.time() + timeout_s
        while q.isActive and time.time() < deadline:
            progress = q.lastProgress
            if progress is not None and progress["batchId"] + 1 >= stop_after_batches:
                break
            time.sleep(0.2)
        q.stop()
        if q.exception() is not None:
            raise q.exception()
        q = start()
    _finish(q)


def _finish(q: StreamingQuery) -> None:
    try:
        if q.isActive:
            q.processAllAvailable()
    finally:
        if q.isActive:
            q.stop()
        else:
            q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_with_failure(start: Callable[[bool], StreamingQuery], planned: str) -> None:
    """Start with a failure armed, let it fail, then restart without it.

    ``start(armed)`` builds the query; when ``armed`` the query fails on
    purpose at a chosen point (after a sink write, before the batch
    commits). The restart on the same checkpoint must replay that batch. An
    error whose message lacks the text ``planned`` is raised.
    """
    q = start(True)
    try:
        q.awaitTermination()
    except StreamingQueryException as error:
        if planned not in str(error):
            raise
    _finish(start(False))


def run_until_rows(start: Callable[[], StreamingQuery], rows: int, timeout_s: float = 300.0) -> None:
    """Run a query over an endless source until it has read ``rows`` input rows, then stop it.

    Raises ``TimeoutError`` if that takes longer than ``timeout_s``.
    """
    q = start()
    deadline = time.time() + timeout_s
    # Spark keeps only the latest reports, so those seen are counted here.
    seen, last = 0, -1
    try:
        while q.isActive and seen < rows:
            if time.time() > deadline:
                raise TimeoutError(f"{seen} of {rows} rows read in {timeout_s} s")
            for report in q.recentProgress:
                if report["batchId"] > last and report["numInputRows"]:
                    seen, last = seen + report["numInputRows"], report["batchId"]
            time.sleep(0.2)
        if q.isActive:
            q.processAllAvailable()
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise q.exception()
