"""Versioned tables stored in parts, such as one part per month.

A publication writes only the parts that it changes, each to a folder of its own, and then a commit file
that lists the folder of every part. Versions share the folders of unchanged parts, so every version
stays readable and no file is ever changed. The commit file of a version can be created only once: of two
writers that publish at the same time, one goes first and the other builds on its version.

A whole history of versions can be published at once. Its versions share one folder per part, in which every
row is stored once with the steps of the history that have it; a version's place there is ``<folder>@<step>``.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from bisect import bisect_right
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windfill import session

WHOLE = "all"
PART = "part"
# The first step of a history that has a row, and the first later one without it.
FROM, UNTIL = "from_step", "until_step"
STILL_HELD = 2**31 - 1


@dataclass(frozen=True)
class Version:
    """``parts`` maps each part to its folder under ``data`` and its rows; ``batches`` each stream that
    feeds the table to its last batch; ``about`` is the publisher's own note."""

    number: int
    published_at: float
    schema: dict
    parts: dict[str, tuple[str, int]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    about: dict = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return sum(rows for _, rows in self.parts.values())


# A change: the new rows and the parts that they replace (None: all of them).
Change = tuple[DataFrame, Collection[str] | None]


def _place(place: str) -> tuple[str, int | None]:
    """A part's folder under ``data`` and, in a history, the step at which it is read."""
    folder, _, step = place.partition("@")
    return folder, int(step) if step else None


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self._own: set[str] = set()  # data folders written through this object

    def numbers(self) -> list[int]:
        """The versions that can be read, oldest first."""
        names = session.names_in(self.spark, f"{self.root}/commits")
        expired = {n.removesuffix(".expired") for n in names if n.endswith(".expired")}
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n.removesuffix(".json") not in expired)

    def version(self, number: int | None = None) -> Version | None:
        """One version, by default the current one; None if nothing was published."""
        if number is None:
            numbers = self.numbers()
            if not numbers:
                return None
            number = numbers[-1]
        known = json.loads(session.read_text(self.spark, self._commit(number)))
        return Version(**known | {"parts": {part: tuple(place) for part, place in known["parts"].items()}})

    def _commit(self, number: int, kind: str = "json") -> str:
        return f"{self.root}/commits/{number:010d}.{kind}"

    def read(self, version: Version, schema: T.StructType | None = None, parts: Collection[str] | None = None) -> DataFrame:
        """The rows of ``version``, or of some ``parts`` of it; other parts aren't listed or opened."""
        schema = schema or T.StructType.fromJson(version.schema)
        places = [_place(place) for part, (place, _) in version.parts.items() if parts is None or part in parts]
        plain = [f"{self.root}/data/{folder}" for folder, step in places if step is None]
        rows = self.spark.read.schema(schema).parquet(*plain) if plain else None
        for name in sorted({folder.split("/")[0] for folder, step in places if step is not None}):
            shared = [(folder, step) for folder, step in places if folder.startswith(f"{name}/")]
            # Each part is as it was at its own last change, so also at the latest of these steps.
            latest = max(step for _, step in shared)
            held = self._history(name, [folder for folder, _ in shared], schema).where((F.col(FROM) <= latest) & (F.col(UNTIL) > latest))
            held = held.select(*schema.fieldNames())
            rows = held if rows is None else rows.unionByName(held)
        return self.spark.createDataFrame([], schema) if rows is None else rows

    def _history(self, name: str, folders: Collection[str], schema: T.StructType) -> DataFrame:
        steps = [T.StructField(FROM, T.IntegerType()), T.StructField(PART, T.StringType()), T.StructField(UNTIL, T.IntegerType())]
        reader = self.spark.read.schema(T.StructType([*schema.fields, *steps])).option("basePath", f"{self.root}/data/{name}")
        return reader.parquet(*[f"{self.root}/data/{folder}" for folder in folders])

    def history(self, schema: T.StructType) -> DataFrame:
        """Every row of the versions that ``publish_history`` wrote, once, with its steps; expired rows are gone."""
        folders = {_place(place)[0] for n in self.numbers() for place, _ in self.version(n).parts.values() if _place(place)[1] is not None}
        if not folders:
            return self.spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(FROM, T.IntegerType()), T.StructField(UNTIL, T.IntegerType())]))
        return self._history(next(iter(folders)).split("/")[0], sorted(folders), schema).drop(PART)

    def publish_history(self, rows: DataFrame, part_of: Column, steps: Sequence[tuple[dt.datetime, Mapping]]) -> int:
        """Publish the first versions of a table all at once, one for each of ``steps`` (its publication time
        and note) that leaves rows. ``rows`` has every row once for each stretch of steps that has it, from
        ``FROM`` to before ``UNTIL``. Returns the number of steps that are done: fewer than all if another
        writer published meanwhile."""
        folder = uuid.uuid4().hex
        path = f"{self.root}/data/{folder}"
        self._own.add(folder)
        rows.withColumn(PART, part_of).hint("rebalance", PART, UNTIL).write.partitionBy(PART, UNTIL).parquet(path)
        names = [f"{folder}/{name}" for name in session.names_in(self.spark, path) if name.startswith(f"{PART}=")]
        changes: dict[int, list[tuple[str, int]]] = {}
        for name, totals in self._totals(names).items():
            for step, total in totals:
                changes.setdefault(step, []).append((name, total))
        schema = rows.drop(FROM, UNTIL).schema.jsonValue()
        parts, number = {}, 0
        for step, (published_at, about) in enumerate(steps):
            for name, total in changes.get(step, []):
                parts[name.split(f"/{PART}=")[1]] = (f"{name}@{step}", total)
            parts = {part: place for part, place in parts.items() if place[1]}
            if not parts:
                continue
            version = Version(number, published_at.timestamp(), schema, parts, about=dict(about))
            if not session.create_once(self.spark, self._commit(number), json.dumps(asdict(version))):
                return step
            number += 1
        return len(steps)

    def _totals(self, folders: Collection[str]) -> dict[str, list[tuple[int, int]]]:
        """Per part folder, its rows after each step that changes it (step 0 without a history), as stored."""
        if not folders:
            return {}
        reader = self.spark.read.schema(f"{FROM} int").option("recursiveFileLookup", True)
        path = F.col("_metadata.file_path")
        stored = reader.parquet(*[f"{self.root}/data/{folder}" for folder in folders]).select(
            F.regexp_extract(path, f"([^/]+/{PART}=[^/]+)/", 1).alias("folder"), F.coalesce(FROM, F.lit(0)).alias("first"),
            F.regexp_extract(path, f"/{UNTIL}=([0-9]+)/", 1).try_cast("int").alias("after"),
        ).groupBy("folder", "first", "after").count()
        added, ended = (F.struct(F.col(edge).alias("step"), rows.alias("n")) for edge, rows in (("first", F.col("count")), ("after", -F.col("count"))))
        turns = stored.select("folder", F.explode(F.array(added, ended)).alias("turn")).where(F.col("turn.step") < STILL_HELD)
        out: dict[str, list[tuple[int, int]]] = {}
        for folder, step, more in sorted(turns.groupBy("folder", "turn.step").agg(F.sum("turn.n")).collect()):
            before = out.setdefault(folder, [])
            before.append((step, (before[-1][1] if before else 0) + more))
        return out

    def count_rows(self, versions: Collection[Version]) -> dict[int, int]:
        """The stored rows of each of ``versions``. Files that they share are read once."""
        totals = self._totals(sorted({_place(place)[0] for version in versions for place, _ in version.parts.values()}))

        def rows(place: str) -> int:
            folder, step = _place(place)
            reached = bisect_right(totals.get(folder, []), (step or 0, float("inf")))
            return totals[folder][reached - 1][1] if reached else 0

        return {version.number: sum(rows(place) for place, _ in version.parts.values()) for version in versions}

    def update(
        self,
        change: Callable[[Version | None], Change],
        part_of: Column | None = None,
        *,
        skip_empty: bool = False,
        batch: tuple[str, int] | None = None,
        published_at: dt.datetime | None = None,
        about: Mapping | None = None,
    ) -> Version | None:
        """Publish what ``change`` makes of the current version; ``part_of`` tells each row's part.

        If another writer published one of the replaced parts meanwhile, ``change`` is asked again with
        the newer version. With ``skip_empty`` a table without rows isn't published; None is returned.
        """
        while True:
            base = self.version()
            rows, replaced = change(base)
            folder = uuid.uuid4().hex
            written = self._write(rows, part_of, folder)
            while True:
                latest = self.version()
                kept = {} if latest is None or replaced is None else latest.parts
                if replaced is not None and latest != base and any(
                    kept.get(part) != (base.parts.get(part) if base else None) for part in replaced
                ):
                    break
                parts = {part: place for part, place in kept.items() if part not in replaced} | written
                if skip_empty and not parts:
                    self._drop(folder)
                    return None
                version = Version(
                    number=latest.number + 1 if latest else 0,
                    published_at=(published_at or dt.datetime.now(dt.timezone.utc)).timestamp(),
                    schema=rows.schema.jsonValue(),
                    parts=parts,
                    batches=(latest.batches if latest else {}) | (dict([batch]) if batch else {}),
                    about=dict(about or {}),
                )
                if session.create_once(self.spark, self._commit(version.number), json.dumps(asdict(version))):
                    return version
            self._drop(folder)

    def _write(self, rows: DataFrame, part_of: Column | None, folder: str) -> dict[str, tuple[str, int]]:
        """Write ``rows`` by part and count them. Large parts are spread over several tasks."""
        path = f"{self.root}/data/{folder}"
        self._own.add(folder)
        if part_of is None:
            tagged = rows.withColumn(PART, F.lit(WHOLE))
        else:
            tagged = rows.withColumn(PART, part_of).hint("rebalance", PART)
        tagged.write.partitionBy(PART).parquet(path)
        if not any(name.startswith(f"{PART}=") for name in session.names_in(self.spark, path)):
            return {}
        counts = self.spark.read.schema(f"{PART} string").parquet(path).groupBy(PART).count().collect()
        return {part: (f"{folder}/{PART}={part}", rows) for part, rows in counts}

    def _drop(self, folder: str) -> None:
        if folder in self._own:
            session.remove_own(self.spark, f"{self.root}/data/{folder}")

    def expire(self, now: dt.datetime, retention: dt.timedelta) -> tuple[list[int], list[str]]:
        """Retire the versions that no reader can still need: those whose successor was published at
        or before ``now - retention``. The newest version always stays.

        Returns the retired versions and the data folders that no other version uses and that are still
        there. Those written through this object are removed; folders of other runs, leftovers of
        unfinished publications among them, are for the owner of the storage to remove.
        """
        versions = sorted((self.version(n) for n in self.numbers()), key=lambda v: (v.published_at, v.number))
        limit = (now - retention).timestamp()
        retired = [one.number for one, after in zip(versions, versions[1:]) if after.published_at <= limit]
        for number in retired:
            session.create_once(self.spark, self._commit(number, "expired"), "")
        gone, kept = set(retired), {}
        for version in versions:
            if version.number not in gone:
                steps = [step for place, _ in version.parts.values() if (step := _place(place)[1]) is not None]
                for place, _ in version.parts.values():
                    folder, step = _place(place)
                    kept[folder] = None if step is None else min(kept.get(folder, STILL_HELD), max(steps))
        for folder in sorted({_place(place)[0] for version in versions if version.number in gone for place, _ in version.parts.values()}):
            if folder.split("/")[0] in self._own:
                for part in self._free(folder, kept):
                    session.remove_own(self.spark, f"{self.root}/data/{part}")
        return retired, [f"{self.root}/data/{place}" for place in self._unused(kept, limit)]

    def _free(self, folder: str, kept: Mapping[str, int | None]) -> list[str]:
        """What no version needs of a part's folder, if ``kept`` names the folders in use and, for those of a
        history, the first step that is still read."""
        if folder not in kept:
            return [folder]
        if kept[folder] is None:
            return []
        ends = [n for n in session.names_in(self.spark, f"{self.root}/data/{folder}") if n.startswith(f"{UNTIL}=")]
        return [f"{folder}/{n}" for n in ends if int(n.split("=")[1]) <= kept[folder]]

    def _unused(self, kept: Mapping[str, int | None], limit: float) -> list[str]:
        """Data folders last written before ``limit`` that no readable version refers to."""
        left = []
        for folder in session.names_in(self.spark, f"{self.root}/data"):
            if session.modified_at(self.spark, f"{self.root}/data/{folder}") > limit:
                continue
            parts = [f"{folder}/{n}" for n in session.names_in(self.spark, f"{self.root}/data/{folder}") if n.startswith(f"{PART}=")]
            left += [free for part in parts for free in self._free(part, kept)]
        return left
