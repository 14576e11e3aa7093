"""Near copies of texts by weighted minimum hashing: documents are multisets of five-word runs, and
those whose multisets overlap by 0.8 or more (sum of smaller counts over sum of larger) are linked.

Signatures follow BagMinHash: each run starts Poisson processes over its weight, level by level, whose
points fall on random places of the signature; a place keeps its earliest point. Two documents agree
in a place as often as their multisets overlap. Documents that agree in a whole band share a bucket."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windfill.llm import text
from windfill.operators.joins import broadcast_if_small
from windfill.session import new_dir
from windfill.sources.tables import stage, table_path

RUN_WORDS = 5
#: At an overlap of 0.8 two documents share none of 30 bands of 5 once in 150,000 pairs.
BANDS, BAND_ROWS = 30, 5
PLACES = BANDS * BAND_ROWS
#: Members of each bucket that the others meet, one after another. The first are picked alike in all buckets
#: of a group, which gives few pairs; the later ones differ, so texts that the first don't reach meet many others.
SHARED_LEADS, LEADS = 2, 5


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct word runs of each text: text number, hash, count; then for each text its number
    of words and a fingerprint of them all."""
    starts, ends, doc = text.words(data, offsets)
    hashes = text.hash_ranges(data, starts, ends)
    n_words = np.bincount(doc, minlength=len(offsets) - 1)
    last = np.cumsum(n_words)
    prints = text.hash_ranges(hashes, last - n_words, last)
    found, at = text.shingles(hashes, doc, RUN_WORDS)
    of = doc[at]
    _, firsts, counts = np.unique(found ^ text.mix(of.astype(np.uint64)), return_index=True, return_counts=True)
    order = np.argsort(firsts)
    firsts, counts = firsts[order], counts[order]
    return of[firsts], found[firsts], counts, n_words, prints


def signatures(doc: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """Earliest point in every place, one row per text (infinite where a text has no runs).

    Level 0 covers the weights below 1 and level k those from 2^(k-1) to 2^k, each at a rate equal to
    its width. A level that reaches beyond a run's count gives points there too, which don't count;
    so a run has the same points in every text, and more of them count where it is more frequent.
    """
    ids, owners, low, width, weight = [hashes], [doc], [np.zeros(len(doc))], [np.ones(len(doc))], [counts]
    level = 1
    while (more := counts > 2 ** (level - 1)).any():
        ids.append(text.mix(hashes[more] + np.uint64(level)))
        owners.append(doc[more])
        low.append(np.full(more.sum(), 2.0 ** (level - 1)))
        width.append(low[-1])
        weight.append(counts[more])
        level += 1
    state, doc, low, width, weight = map(np.concatenate, (ids, owners, low, width, weight))
    earliest = np.full(n * PLACES, np.inf)
    time = np.zeros(len(doc))
    unit = 2.0**-53
    while len(doc):
        state = text.mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)) + np.uint64(1)) * unit) / width
        spot = text.mix(state ^ np.uint64(0xD1B54A32D192ED03))
        place = ((spot >> np.uint64(40)) * np.uint64(PLACES)) >> np.uint64(24)
        counts_here = low + width * ((spot & np.uint64(0xFFFFFF)) * 2.0**-24) < weight
        np.minimum.at(earliest, (doc * PLACES + place.astype(np.int64))[counts_here], time[counts_here])
        go = time < earliest.reshape(n, PLACES).max(1)[doc]
        state, time, doc, low, width, weight = (x[go] for x in (state, time, doc, low, width, weight))
    return earliest.reshape(n, PLACES)


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text.slices(batches):
        doc, hashes, counts, n_words, prints = runs(data, offsets)
        n = len(n_words)
        points = signatures(doc, hashes, counts, n).view(np.uint64).reshape(n, BANDS, BAND_ROWS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS)).copy()
        for k in range(BAND_ROWS):
            keys = text.mix(keys + points[:, :, k])
        has = np.bincount(doc, minlength=n) > 0
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(has * BANDS)]).astype(np.int32)), pa.array(keys[has].reshape(-1).view(np.int64))
        )
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(n_words.astype(np.int64)), pa.array(prints.view(np.int64)), lists], ["doc_id", "n_words", "print", "keys"]
        )


def _bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's multiset as sorted 32-bit numbers, one for each occurrence of a run."""
    for rows, data, offsets in text.slices(batches):
        doc, hashes, counts, n_words, _ = runs(data, offsets)
        many = np.repeat(np.arange(len(doc)), counts)
        nth = np.arange(len(many)) - np.repeat(np.cumsum(counts) - counts, counts)
        numbers = (text.mix(hashes[many] + nth.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
        numbers = numbers[np.lexsort((numbers, doc[many]))]
        cuts = np.cumsum(np.bincount(doc, counts, minlength=len(n_words)).astype(np.int64))[:-1]
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array([b.tobytes() for b in np.split(numbers, cuts)], pa.binary())], ["id", "bag"]
        )


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        overlap = np.zeros(b.num_rows)
        for k, (left, right) in enumerate(zip(b.column("bag"), b.column("other_bag"))):
            both = np.concatenate([np.frombuffer(v.as_buffer(), np.uint32) for v in (left, right)])
            both.sort(kind="stable")
            common = np.count_nonzero(both[1:] == both[:-1])
            overlap[k] = common / max(1, len(both) - common)
        yield pa.RecordBatch.from_arrays([b.column("id"), b.column("other"), pa.array(overlap)], ["id", "other", "overlap"])


def _measure(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The exact overlap of each pair (``id``, ``other``)."""
    kind = dict(bags.dtypes)["id"]
    other = bags.select(F.col("id").alias("other"), F.col("bag").alias("other_bag"))
    return pairs.join(bags, "id").join(other, "other").select("id", "other", "bag", "other_bag").mapInArrow(
        _compare, f"id {kind}, other {kind}, overlap double"
    )


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``class`` (the least id that it is linked to over any number of steps) of all that
    have links. Each turn passes the least class on to neighbours and then skips ahead to that
    class's own class."""
    spark = links.sparkSession
    both = links.select("id", "other").unionAll(links.select(F.col("other").alias("id"), F.col("id").alias("other"))).distinct()
    both = stage(both, new_dir(spark, "links"))
    labels = stage(both.groupBy("id").agg(F.least("id", F.min("other")).alias("class")), new_dir(spark, "classes"))
    while True:
        near = both.join(labels.select(F.col("id").alias("other"), F.col("class").alias("theirs")), "other")
        least = near.groupBy("id").agg(F.min("theirs").alias("theirs"))
        passed = labels.join(least, "id").select("id", F.least("class", "theirs").alias("next"), F.col("class").alias("was"))
        jump = labels.select(F.col("id").alias("next"), F.col("class").alias("beyond"))
        moved = passed.join(jump, "next", "left").select("id", F.least("next", F.coalesce("beyond", "next")).alias("class"), "was")
        moved = stage(moved, new_dir(spark, "classes"))
        labels = moved.drop("was")
        if moved.where(F.col("class") != F.col("was")).isEmpty():
            return labels


def _merge(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The classes of all ids after joining those that ``links`` connect."""
    if links.isEmpty():
        return classes
    mine, theirs = classes.select("id", F.col("class").alias("mine")), classes.select(F.col("id").alias("other"), F.col("class").alias("theirs"))
    between = links.join(mine, "id").join(theirs, "other").select(F.col("mine").alias("id"), F.col("theirs").alias("other")).where("id <> other")
    joined = components(between).select(F.col("id").alias("class"), F.col("class").alias("into"))
    merged = classes.join(joined, "class", "left").select("id", F.coalesce("into", "class").alias("class"))
    return stage(merged, new_dir(classes.sparkSession, "classes"))


def _mixed(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of buckets that hold several classes, with their class."""
    tagged = members.join(classes, "id")
    mixed = tagged.groupBy("key").agg(F.min("class").alias("first"), F.max("class").alias("last")).where("first <> last").select("key")
    return tagged.join(mixed, "key", "left_semi")


def find_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id``, ``class_id`` (least id of its class) and ``copy_of`` (least id with the very same
    words) of every document. Documents are in one class when links of ``least`` overlap join them.

    Classes need no more links than hold them together, so a bucket's members first meet a few of them,
    its leads, as long as it holds several classes. What could still link different classes of a bucket is then searched by rare runs
    (``_across_classes``), so that no link between classes is lost and a large group isn't compared
    member by member.

    Texts without words are copies of nothing; texts under five words only have exact copies. An empty
    table gives an empty result; repeated rows keep their number.
    """
    spark = docs.sparkSession
    kind = dict(docs.dtypes)["doc_id"]
    signed = text.text_of(docs).mapInArrow(_sign, f"doc_id {kind}, n_words long, print long, keys array<long>")
    signed = stage(signed, new_dir(spark, "signatures"))
    texts = signed.where("n_words > 0").groupBy("print", "n_words").agg(F.min("doc_id").alias("id"))
    texts = stage(texts, new_dir(spark, "texts"))
    buckets = signed.join(texts.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").select(F.col("doc_id").alias("id"), F.explode("keys").alias("key")).distinct()
    shared = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = stage(buckets.join(shared, "key"), new_dir(spark, "buckets"))
    involved = members.select(F.col("id").alias("doc_id")).distinct()
    bags = text.text_of(docs).join(broadcast_if_small(involved), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    bags = stage(bags.mapInArrow(_bags, f"id {kind}, bag binary"), new_dir(spark, "bags"))

    classes = texts.select("id", F.col("id").alias("class"))
    for turn in range(LEADS):
        if turn:
            members = stage(_mixed(members, classes).select("key", "id"), new_dir(spark, "buckets"))
            if members.isEmpty():
                break
        draw = F.xxhash64("id", F.lit(turn), *(["key"] if turn >= SHARED_LEADS else []))
        leads = members.groupBy("key").agg(F.min_by("id", draw).alias("lead"))
        leads = leads.join(classes.select(F.col("id").alias("lead"), F.col("class").alias("lead_class")), "lead")
        led = members.join(leads, "key").join(classes, "id").where(F.col("class") != F.col("lead_class"))
        led = stage(led.select(F.least("id", "lead").alias("id"), F.greatest("id", "lead").alias("other")).distinct(), new_dir(spark, "pairs"))
        classes = _merge(classes, stage(_measure(led, bags).where(F.col("overlap") >= least), new_dir(spark, "links")))
    links = _measure(_across_classes(members, classes, bags, least), bags).where(F.col("overlap") >= least)
    classes = _merge(classes, stage(links, new_dir(spark, "links")))

    copies = texts.join(classes, "id").select("print", "n_words", F.col("id").alias("copy_of"), F.col("class").alias("class_id"))
    return signed.drop("keys").join(copies, ["print", "n_words"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("copy_of", "doc_id").alias("copy_of")
    )


def _runs_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for k, bag in enumerate(b.column("bag")):
            numbers = np.frombuffer(bag.as_buffer(), np.int32)
            one = pa.array(np.full(len(numbers), k))
            yield pa.RecordBatch.from_arrays(
                [b.column("id").take(one), b.column("class").take(one), pa.array(np.full(len(numbers), len(numbers), np.int32)), pa.array(numbers)],
                ["id", "class", "size", "run"],
            )


def _across_classes(members: DataFrame, classes: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """Pairs (``id``, ``other``) of different classes that may overlap by ``least``, among the texts
    whose buckets hold several classes.

    With the runs of every text in one order, rarest first, two texts that overlap by ``least`` share
    a run among the first 1 - ``least`` of each, and enough runs follow the first such one in both. So a
    text with that much of its own meets nobody, however many texts share the rest.
    """
    spark = members.sparkSession
    open_texts = _mixed(members, classes).select("id", "class").distinct()
    kind = dict(bags.dtypes)["id"]
    found = bags.join(open_texts, "id").mapInArrow(_runs_of, f"id {kind}, class {kind}, size int, run int")
    found = stage(found, new_dir(spark, "runs"))
    known = found.groupBy("run").agg(F.count("*").alias("n"), F.min("class").alias("first"), F.max("class").alias("last")).where("n > 1")
    from_here = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("n"), F.desc("run")))
    rare = found.join(known, "run").withColumn("rest", from_here).where((F.col("rest") >= F.ceil(least * F.col("size") - 1e-6)) & (F.col("first") != F.col("last")))
    rare = stage(rare.select("run", "id", "class", "size", "rest"), new_dir(spark, "rare-runs"))
    other = rare.select("run", *[F.col(c).alias(a) for c, a in (("id", "other"), ("class", "theirs"), ("size", "other_size"), ("rest", "other_rest"))])
    enough = F.least("rest", "other_rest") >= least / (1 + least) * (F.col("size") + F.col("other_size")) - 1e-6
    pairs = rare.join(other, "run").where((F.col("id") < F.col("other")) & (F.col("class") != F.col("theirs")) & enough)
    return stage(pairs.select("id", "other").distinct(), new_dir(spark, "pairs"))


def keep_one(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each class the one with the least id stays."""
    gone = find_classes(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(broadcast_if_small(gone), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies for every row of ``documents``."""
    return find_classes(spark.read.parquet(table_path(folder, "documents")))
