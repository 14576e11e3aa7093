"""Follow a vendor's API as a stream that asks once for each finished day. The stream's offset is the last
day asked for, so a restart goes on after the last committed day."""

from __future__ import annotations

import datetime as dt
import itertools
import sys
import time
import zlib
from collections.abc import Callable, Iterator
from zoneinfo import ZoneInfo

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from windfill.datasets import FEED_LINEAGE, DatasetSpec
from windfill.operators.dedup import keep_last
from windfill.sources import remote
from windfill.sources.store import Store
from windfill.sources.tables import stage

# Ship this module with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MARKET = "Asia/Shanghai"
FEED_ORDER = ("published_at", "pub_seq")


def _days_after(offset: dict, end: dict) -> list[dt.date]:
    first, last = (dt.date.fromisoformat(o["day"]) for o in (offset, end))
    return [first + dt.timedelta(days=k) for k in range(1, (last - first).days + 1)]


def finished_days(
    client_factory: Callable[[], Callable[[dict], remote.Answer]],
    response: T.StructType,
    start: dt.date,
    end: dt.date,
    now: Callable[[], dt.datetime],
    *,
    rpm: float = 200,
    callers: int = 4,
    policy: remote.RetryPolicy = remote.RetryPolicy(),
    clock: Callable[[], float] = time.monotonic,
    sleep: Callable[[float], None] = time.sleep,
) -> type[DataSource]:
    """A streaming source of the days from ``start`` to ``end`` that are over in the market's time zone. A
    day gives its response rows and one row without ``resp_row``, so that empty days count too. Times
    without a zone are UTC. A call that fails after all retries stops the stream before its batch is committed."""
    out = T.StructType([T.StructField("day", T.DateType()), T.StructField("resp_row", T.LongType()), *response.fields])

    times = [f.name for f in response.fields if isinstance(f.dataType, T.TimestampType)]

    class Reader(DataSourceStreamReader):
        def initialOffset(self) -> dict:
            return {"day": (start - dt.timedelta(days=1)).isoformat()}

        def latestOffset(self) -> dict:
            over = now().astimezone(ZoneInfo(MARKET)).date() - dt.timedelta(days=1)
            return {"day": max(start - dt.timedelta(days=1), min(over, end)).isoformat()}

        def partitions(self, start: dict, end: dict) -> list[InputPartition]:
            days = _days_after(start, end)
            return [InputPartition((k, days[k::callers])) for k in range(min(callers, len(days)))]

        def read(self, partition: InputPartition) -> Iterator[tuple]:
            number, days = partition.value
            client, share = client_factory(), 60.0 / rpm if rpm else 0.0
            pacer = remote.Pacer(share * callers, clock, sleep, first_delay=share * number)
            for day in days:
                answer, _, error = remote.call_with_retry(
                    lambda: remote.received(client({"window_start": day, "window_end": day})), pacer, policy, sleep
                )
                if error:
                    raise RuntimeError(f"no answer for {day}: {error}")
                position = itertools.count()
                for rows in answer[1]:
                    rows = rows.reindex(columns=response.fieldNames())
                    rows = rows.assign(**{c: pd.to_datetime(rows[c], utc=True) for c in times}).astype(object)
                    for row in rows.where(rows.notna(), None).itertuples(index=False, name=None):
                        yield (day, next(position), *row)
                yield (day, *[None] * (len(out) - 1))

    class FinishedDays(DataSource):
        @classmethod
        def name(cls) -> str:
            return "finished_days"

        def schema(self) -> T.StructType:
            return out

        def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
            return Reader()

    return FinishedDays


def follow_days(
    spark: SparkSession, store: Store, spec: DatasetSpec, client_factory, start: dt.date, end: dt.date, checkpoint: str, *, now=None, **options
) -> None:
    """Land every day that is over and not committed yet as a window of its own, the last row per key by
    the feed's order; returns when no finished day is left. ``options`` are those of ``finished_days``."""
    response = T.StructType([*spec.columns.fields, *[T.StructField(n, t) for n, t in FEED_LINEAGE]])
    now = now or (lambda: dt.datetime.now(dt.timezone.utc))
    spark.dataSource.register(finished_days(client_factory, response, start, end, now, **options))
    first_run = zlib.crc32(checkpoint.encode()) << 24

    def land(batch: DataFrame, batch_id: int) -> None:
        # Written once and read back, so that no call is made twice.
        answers = stage(batch, f"{store.root}/stream_work/days/batch={first_run + batch_id}")
        windows = [F.col("day").alias("window_start"), F.col("day").alias("window_end")]
        kept = keep_last(answers.where("resp_row IS NOT NULL"), ["day", *spec.keys], FEED_ORDER)
        counts = answers.groupBy(*windows).agg(F.count("resp_row").alias("raw_rows"))
        store.put_batch(spec.name, kept.select(*windows, "*"), counts, first_run + batch_id)

    query = spark.readStream.format("finished_days").load().writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
