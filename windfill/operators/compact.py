"""Compaction of the raw zone: only the rows that consolidation can still use are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windfill.operators.joins import broadcast_if_small
from windfill.operators.manifest import live_landed
from windfill.sources.store import Store
from windfill.sources.tables import stage

COPY = ["run_id", "window_start", "window_end"]


def stored_copies(raw: DataFrame, manifest: DataFrame, dataset: str) -> DataFrame:
    """Each stored copy of a window with its row count and ``state``: ``live``, ``superseded`` by a
    later entry, or ``orphan`` when no landed entry tells of it (its run crashed)."""
    copies = raw.groupBy(*COPY).agg(F.count("*").alias("stored_rows"))
    live = live_landed(manifest, dataset).select(*COPY, F.lit(True).alias("_live"))
    told = manifest.where((F.col("dataset") == dataset) & (F.col("status") == "landed")).select(*COPY).distinct()
    known = copies.join(live, COPY, "left").join(told.withColumn("_told", F.lit(True)), COPY, "left")
    state = F.when(F.col("_live"), "live").when(F.col("_told"), "superseded").otherwise("orphan")
    return known.select(*COPY, state.alias("state"), "stored_rows")


def compact(old: Store, new: Store, dataset: str, run_id: int, work: str) -> DataFrame:
    """Write ``dataset``'s live copies from ``old`` to the raw zone of ``new``, repeated rows once, and
    orphan rows to its quarantine table ``orphans_<dataset>``. Superseded copies stay behind.

    ``old`` isn't touched, so readers keep it until they switch to ``new``; the caller appends the
    manifest to ``new`` once all datasets are written. Returns one row per stored copy.
    """
    raw = old.raw(dataset)
    copies = stage(stored_copies(raw, old.manifest(), dataset), work)
    tagged = raw.join(broadcast_if_small(copies.where("state <> 'superseded'").select(*COPY, "state")), COPY)
    new.write_raw(dataset, tagged.where("state = 'live'").drop("state").dropDuplicates())
    new.quarantine(f"orphans_{dataset}", tagged.where("state = 'orphan'").drop("state").withColumnRenamed("run_id", "stored_by"), run_id)
    kept = new.raw(dataset).groupBy(*COPY).agg(F.count("*").alias("kept_rows"))
    return copies.join(kept, COPY, "left").select(
        F.lit(dataset).alias("dataset"), *COPY, "state", "stored_rows", F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows")
    )
