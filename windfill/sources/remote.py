"""The remote fetch stage: a table of API requests in, response rows and one status row per
request out, with paced calls and capped exponential retry.

Requests are spread over ``partitions`` tasks; each task gets an equal share of the rate
limit and staggers its first call, so the whole stage stays within ``rpm``. A failed call is
retried after ``min(base * 2 ** (attempt - 1), cap)`` seconds, up to ``attempts`` calls in
all; a request that still fails yields a status row with the error instead of aborting the
stage, so the successes land and the failures are recorded. Calls are at-least-once: a task
that Spark retries repeats its calls, so write the result once and read it back.

A client may return its answer as an iterator of frames. Then no answer has to fit into memory.
"""

from __future__ import annotations

import pickle
import sys
import tempfile
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Ship this module's helpers with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Answer = pd.DataFrame | Iterable[pd.DataFrame] | None

# Rows that are converted at once, and bytes of a streamed answer that stay in memory.
PIECE_ROWS = 10_000
SPOOL_BYTES = 16 << 20

STATUS_FIELDS = [
    T.StructField("kind", T.StringType(), False),
    T.StructField("resp_row", T.LongType(), True),
]
TAIL_FIELDS = [
    T.StructField("attempts", T.IntegerType(), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("raw_rows", T.LongType(), True),
]


@dataclass(frozen=True)
class RetryPolicy:
    attempts: int = 6
    base: float = 2.0
    cap: float = 60.0

    def delay(self, attempt: int) -> float:
        """Seconds to wait after failed call number ``attempt`` (1-based)."""
        return min(self.base * 2 ** (attempt - 1), self.cap)

    def waited(self, calls: int) -> float:
        """Seconds waited between ``calls`` calls of one request."""
        return float(sum(self.delay(k) for k in range(1, calls)))


class RequestsFailed(RuntimeError):
    """Some requests failed for good. Everything else was stored before; ``result`` is what the job would
    have returned."""

    def __init__(self, failed: int, result):
        super().__init__(f"{failed} requests failed after all retries; the others are stored")
        self.result = result


class Pacer:
    """Spaces calls at least ``interval`` seconds apart; an interval of 0 turns pacing off."""

    def __init__(self, interval: float, clock: Callable[[], float], sleep: Callable[[float], None], first_delay: float = 0.0):
        self.interval, self.clock, self.sleep = interval, clock, sleep
        self.next_at = None if interval <= 0 else clock() + first_delay

    def wait(self) -> None:
        if self.next_at is None:
            return
        now = self.clock()
        if now < self.next_at:
            self.sleep(self.next_at - now)
            now = self.next_at
        self.next_at = now + self.interval


def call_with_retry(fn: Callable[[], object], pacer: Pacer, policy: RetryPolicy, sleep: Callable[[float], None]):
    """(result, attempts, error): every attempt is paced; the last error is returned, not raised."""
    error = None
    for attempt in range(1, policy.attempts + 1):
        pacer.wait()
        try:
            return fn(), attempt, None
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            if attempt < policy.attempts:
                sleep(policy.delay(attempt))
    return None, policy.attempts, error


def received(answer: Answer) -> tuple[int, Iterator[pd.DataFrame]]:
    """The number of rows of a whole answer, and its rows in pieces. The frames of a streamed answer are
    kept in a temporary file until its end, so a call that breaks off half way leaves no rows."""
    if answer is None:
        return 0, iter(())
    if isinstance(answer, pd.DataFrame):
        return len(answer), (answer.iloc[k:k + PIECE_ROWS] for k in range(0, len(answer), PIECE_ROWS))
    spool, rows, pieces = tempfile.SpooledTemporaryFile(SPOOL_BYTES), 0, 0
    for frame in answer:
        for piece in received(frame)[1]:
            pickle.dump(piece, spool, pickle.HIGHEST_PROTOCOL)
            rows, pieces = rows + len(piece), pieces + 1
    spool.seek(0)
    return rows, (pickle.load(spool) for _ in range(pieces))


def fetch_requests(
    requests: DataFrame,
    client_factory: Callable[[], Callable[[dict], Answer]],
    response_schema: T.StructType,
    *,
    rpm: float = 200,
    partitions: int = 1,
    policy: RetryPolicy = RetryPolicy(),
    clock: Callable[[], float] = time.monotonic,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Call the API once per request row and return its response rows (``kind = 'row'``,
    with ``resp_row``, their position in the response) and a status row per request
    (``kind = 'status'``, with attempts, error and the response's row count).

    ``client_factory`` runs on the executor and returns a callable taking the request as a
    dict; it should read its credentials there, so they never enter the plan.
    """
    req_fields = list(requests.schema.fields)
    out = T.StructType(req_fields + STATUS_FIELDS + list(response_schema.fields) + TAIL_FIELDS)
    req_cols = [f.name for f in req_fields]
    resp_cols = [f.name for f in response_schema.fields]
    share = rpm / partitions if rpm and rpm > 0 else 0
    interval = 60.0 / share if share else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx is not None else 0
        stagger = (60.0 / rpm) * pid if rpm and rpm > 0 else 0.0
        client = client_factory()
        pacer = Pacer(interval, clock, sleep, first_delay=stagger)
        for pdf in batches:
            for req in pdf.to_dict("records"):
                answer, attempts, error = call_with_retry(lambda: received(client(req)), pacer, policy, sleep)
                n, frames = answer or (0, ())
                done = 0
                for frame in frames:
                    size = len(frame)
                    body = pd.DataFrame({c: (frame[c] if c in frame.columns else None) for c in resp_cols}, index=frame.index)
                    body = body.astype(object).where(pd.notna(body), None)
                    head = pd.DataFrame({c: [req[c]] * size for c in req_cols})
                    head["kind"] = "row"
                    head["resp_row"] = range(done, done + size)
                    rows = pd.concat([head.reset_index(drop=True), body.reset_index(drop=True)], axis=1)
                    rows["attempts"], rows["error"], rows["raw_rows"] = None, None, None
                    done += size
                    yield rows[[f.name for f in out.fields]]
                status = {c: [req[c]] for c in req_cols}
                status.update({"kind": ["status"], "resp_row": [None]})
                status.update({c: [None] for c in resp_cols})
                status.update({"attempts": [attempts], "error": [error], "raw_rows": [None if error else n]})
                yield pd.DataFrame(status)[[f.name for f in out.fields]]

    return requests.repartition(partitions).mapInPandas(run, out)
