"""Passages that several documents share. Texts are cut where a rolling hash of the last bytes says
so, so an insertion moves the cuts near it and no others; chunks with equal digests are repeats."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windfill.llm import text
from windfill.llm.spans import replace
from windfill.session import new_dir
from windfill.sources.tables import stage, table_path

#: Words of a chunk at least. A passage is found for certain when it holds a cut, then this many
#: words and another cut; one word in four ends at a cut, so 50 shared words all but always do.
LEAST_WORDS = 20
_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rolling hash of the 16 bytes up to each position: shifted sums of a random number per byte. It
    starts anew with each text."""
    out = _GEAR[data]
    into = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for width in (1, 2, 4, 8):
        more = out.copy()
        more[width:] += np.where(into[width:] >= width, out[:-width] << np.uint32(width), np.uint32(0))
        out = more
    return out


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, digest, first word and end word of every chunk. One starts at each cut and runs
    to the first cut at least ``LEAST_WORDS`` on. A text's ends are cuts too."""
    starts, ends, doc = text.words(data, offsets)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none, none
    new = np.concatenate([[True], doc[1:] != doc[:-1]])
    hashes = text.hash_ranges(data, starts, ends)
    cut = ((gear(data, offsets)[ends - 1] >> np.uint32(13)) & np.uint32(3)) == 0
    cut[1:] |= hashes[1:] == hashes[:-1]  # a repeated word looks the same everywhere: cut at all or none
    at = np.flatnonzero(new | np.concatenate([[True], cut[:-1]]))
    stops = np.append(at, len(starts))
    place = np.searchsorted(stops, at + LEAST_WORDS)
    whole = place < len(stops)
    first, end = at[whole], stops[place[whole]]
    same = doc[first] == doc[end - 1]
    first, end = first[same], end[same]
    return doc[first], text.hash_ranges(hashes, first, end), first, end


def _chunk_rows(places: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text.slices(batches):
            doc, digest, first, end = chunks(data, offsets)
            columns = [rows.column("doc_id").take(pa.array(doc)), pa.array(digest.view(np.int64))]
            names = ["doc_id", "digest"]
            if places:
                starts, ends, _ = text.words(data, offsets)
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                base = chars[offsets[doc]]
                around = np.append(0, ends)[first], np.append(starts, len(data))[end]
                columns += [pa.array((chars[p] - base).astype(np.int32)) for p in (starts[first], ends[end - 1], *around)]
                names += ["start", "stop", "before", "after"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def find_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``stop`` (code points) and ``first_doc_id`` of every passage of
    ``LEAST_WORDS`` words or more that also stands in another document. Overlapping finds are merged
    where they have the same first document.

    ``first_doc_id`` is the least id that has the passage; where it is the row's own, this is the copy
    to keep, and the document's other passages end before it or start after it. White space between words doesn't matter. Null and short texts have no
    passages; an empty table gives an empty result; a repeated ``doc_id`` counts as one document.
    """
    kind = dict(docs.dtypes)["doc_id"]
    source = text.text_of(docs)
    repeated = (
        source.mapInArrow(_chunk_rows(False), f"doc_id {kind}, digest long")
        .groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
        .where("first_doc_id <> last").drop("last")
    )
    repeated = stage(repeated, new_dir(docs.sparkSession, "repeated-chunks"))
    places = source.mapInArrow(_chunk_rows(True), f"doc_id {kind}, digest long, start int, stop int, before int, after int")
    found = places.join(repeated, "digest").drop("digest")
    # Chunks that start later also stop later, so the nearest own ones bound what is left of a chunk.
    own = F.col("doc_id") == F.col("first_doc_id")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    onward = Window.partitionBy("doc_id").orderBy("start", "stop").rowsBetween(*so_far)
    back = Window.partitionBy("doc_id").orderBy(F.desc("start"), F.desc("stop")).rowsBetween(*so_far)
    found = found.withColumns({"low": F.max(F.when(own, F.col("after"))).over(onward), "high": F.min(F.when(own, F.col("before"))).over(back)})
    found = found.select(
        "doc_id", "first_doc_id",
        F.when(own, F.col("start")).otherwise(F.greatest("start", "low")).alias("start"),
        F.when(own, F.col("stop")).otherwise(F.least("stop", "high")).alias("stop"),
    ).where("start < stop")
    in_order = Window.partitionBy("doc_id", "first_doc_id").orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("opens", F.coalesce((F.col("start") > reached + 1).cast("int"), F.lit(1)))
    found = found.withColumn("passage", F.sum("opens").over(in_order))
    merged = found.groupBy("doc_id", "first_doc_id", "passage").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return merged.select("doc_id", "start", "stop", "first_doc_id")


def remove_repeats(docs: DataFrame, mark: str = "") -> DataFrame:
    """The same documents, with each shared passage left only in the first document that has it."""
    later = find_repeats(docs).where("first_doc_id <> doc_id")
    found_id, found = text.free_names(docs, "found_id", "found_spans")
    spans = later.groupBy(F.col("doc_id").alias(found_id)).agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias(found))
    joined = docs.join(spans, F.col("doc_id") == F.col(found_id), "left")
    cut = F.coalesce(replace(F.col("text"), F.col(found), mark), F.col("text"))
    return joined.withColumn("text", F.when(F.col(found).isNotNull(), cut).otherwise(F.col("text"))).select(*[f"`{c}`" for c in docs.columns])


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that rows of ``documents`` share."""
    return find_repeats(spark.read.parquet(table_path(folder, "documents")))
