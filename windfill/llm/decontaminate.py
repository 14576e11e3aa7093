"""Benchmark items that leaked into documents, also reworded. Passages near an item in a latent space (a
truncated singular value decomposition of TF-IDF weights) are checked word by word against it, and so are
all that share most of its words, wherever they lie in that space."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfill.llm import text
from windfill.operators.joins import broadcast_if_small
from windfill.session import new_dir
from windfill.sources.tables import stage, table_path

#: A passage is two neighbouring blocks of words, so any run of a block's length lies in one passage.
BLOCK = 24
PASSAGE = 2 * BLOCK
LEAST_WORDS = 8
#: Items handled together: their words are the columns of the TF-IDF matrix.
ITEMS_AT_ONCE = 5000
#: Words more frequent than once in 1 / COMMON blocks have no weight in the latent space.
COMMON = 0.05
#: Blocks whose latent vectors are compared with the items together.
ROWS_AT_ONCE = 256
#: Blocks multiplied together, as a dense matrix of the words they have: few, since most have few words in common.
DENSE_ROWS = 24
#: Least latent cosine of a passage that is looked at again, and of the item and its own length there.
NEAR_PASSAGE = 0.45
NEAR_STRETCH = 0.5
#: Rows of a matrix product that are sent on together.
TERMS_AT_ONCE = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TABLE_BITS = 20
WORD_COLUMNS = ["terms", "blocks", "n_blocks"]


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, doc = text.words(data, offsets)
    return text.hash_ranges(_LOWER[data], starts, ends), doc, starts, ends


@dataclass
class Items:
    """Benchmark items by their words, as numbers into the sorted ``vocabulary`` of word hashes."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray
    #: Items under ``LEAST_WORDS`` words: for each number of words, the hashes of the whole items and their ids.
    short: dict[int, tuple[np.ndarray, list]]

    @classmethod
    def of(cls, rows: list) -> Items:
        def hashes(values: list[str]) -> list[np.ndarray]:
            data, offsets = text._utf8(pa.array(values, pa.string()))
            found, doc, _, _ = _word_hashes(data, offsets)
            return np.split(found, np.searchsorted(doc, np.arange(1, len(values)))) if values else []

        words = hashes([r["text"] or "" for r in rows])
        answers = hashes([r["answer"] or "" for r in rows])
        kept = [k for k, w in enumerate(words) if len(w) >= LEAST_WORDS]
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *[np.concatenate([words[k], answers[k]]) for k in kept]]))
        place = lambda w: np.searchsorted(vocabulary, w)
        short = {}
        for size in range(1, LEAST_WORDS):
            own = [k for k, w in enumerate(words) if len(w) == size]
            if own:
                whole = [text.shingles(words[k], np.zeros(size, np.int64), size)[0][0] for k in own]
                short[size] = np.array(whole, np.uint64), [rows[k]["item_id"] for k in own]
        return cls([rows[k]["item_id"] for k in kept], [place(words[k]) for k in kept], [place(answers[k]) for k in kept], vocabulary, short)

    def hits(self, hashes: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that the items know, and their numbers."""
        at = np.flatnonzero(seen[hashes >> np.uint64(64 - _TABLE_BITS)])
        term = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), len(self.vocabulary) - 1)
        right = self.vocabulary[term] == hashes[at]
        return at[right], term[right]

    def seen(self) -> np.ndarray:
        table = np.zeros(1 << _TABLE_BITS, bool)
        table[self.vocabulary >> np.uint64(64 - _TABLE_BITS)] = True
        return table


def _blocks(doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Block number of each word (blocks don't cross texts), and the first word of each block."""
    at = np.arange(len(doc))
    new = np.ones(len(doc), bool)
    new[1:] = doc[1:] != doc[:-1]
    first = np.maximum.accumulate(np.where(new, at, 0))
    opens = (at - first) % BLOCK == 0
    return np.cumsum(opens) - 1, np.flatnonzero(opens)


def _numbers(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive stretches of ``values`` as binary values of 32-bit numbers."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(values.astype(np.int32))])


def known_words(docs: DataFrame, items: Items) -> DataFrame:
    """The items' words in every text that has words: their numbers (``terms``), the block of the text in which
    each stands (``blocks``), and the text's number of blocks. Written once, since it is read several times; given
    such a table, returns it."""
    if docs.columns == WORD_COLUMNS:
        return docs
    seen = items.seen()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text.slices(batches):
            hashes, doc, _, _ = _word_hashes(data, offsets)
            if not len(hashes):
                continue
            at, term = items.hits(hashes, seen)
            block, first = _blocks(doc)
            each = np.arange(rows.num_rows + 1)
            opens, ends = np.searchsorted(doc[first], each), np.searchsorted(doc[at], each)
            yield pa.RecordBatch.from_arrays(
                [_numbers(term, ends), _numbers(block[at] - opens[doc[at]], ends), pa.array(np.diff(opens))], WORD_COLUMNS
            )

    found = docs.select("text").mapInArrow(run, "terms binary, blocks binary, n_blocks long").where("n_blocks > 0")
    return stage(found, new_dir(docs.sparkSession, "known-words"))


def _terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a batch of ``known_words``, and the block of each, counted over all its texts."""
    found = []
    for name in ("terms", "blocks"):
        column = batch.column(name).cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] // 4
        found.append(np.frombuffer(data, np.int32)[offsets[0] : offsets[-1]] if data and data.size else np.zeros(0, np.int32))
    n_blocks = batch.column("n_blocks").to_numpy()
    return found[0], found[1] + np.repeat(np.cumsum(n_blocks) - n_blocks, np.diff(offsets))


def _dense(block: np.ndarray, term: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Word counts of the blocks that have words, some blocks at a time: their places among these blocks, the words
    they have, and a matrix of how often."""
    new = np.append(True, block[1:] != block[:-1])
    nth, edges = np.cumsum(new) - 1, np.append(np.flatnonzero(new)[::DENSE_ROWS], len(block))
    for low, high in zip(edges[:-1], edges[1:]):
        own, column = np.unique(term[low:high], return_inverse=True)
        rows = slice(nth[low], nth[high - 1] + 1)
        cells = (nth[low:high] - rows.start) * len(own) + column
        yield rows, own, np.bincount(cells, minlength=(rows.stop - rows.start) * len(own)).reshape(-1, len(own)).astype(np.float32)


def term_counts(docs: DataFrame, items: Items) -> tuple[np.ndarray, int]:
    """How often each word of the items stands in all documents (or their ``known_words``), and their number of blocks."""
    size = len(items.vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(size, np.int64), 0
        for batch in batches:
            counts += np.bincount(_terms(batch)[0], minlength=size)
            total += int(batch.column("n_blocks").to_numpy().sum())
        there = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(there, -1)), pa.array(np.append(counts[there], total))], ["term", "n"])

    rows = known_words(docs, items).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(size + 1, np.int64)
    for r in rows:
        out[r["term"]] = r["n"]
    return out[:-1], int(out[-1])


def latent_basis(docs: DataFrame, items: Items, weights: np.ndarray, rank: int) -> np.ndarray:
    """Columns: the leading right singular vectors of the TF-IDF matrix A whose rows are the items and
    the blocks of all documents. Randomised: tasks multiply their rows of A'A with a random matrix,
    twice, and the products are added up by term; the small sum is factorised here."""
    spark, size, words = docs.sparkSession, len(weights), known_words(docs, items)
    own = np.zeros((len(items.words), size))
    for k, w in enumerate(items.words):
        np.add.at(own[k], w, weights[w])
    own /= np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-12)
    squares = (weights**2).astype(np.float32)

    def times(right: np.ndarray) -> np.ndarray:
        sent = spark.sparkContext.broadcast(right.astype(np.float32))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scaled, out = sent.value * weights[:, None].astype(np.float32), np.zeros(right.shape)
            for batch in batches:
                term, block = _terms(batch)
                weighs = weights[term] > 0
                if weighs.any():
                    for _, own_terms, counts in _dense(block[weighs], term[weighs]):
                        norm = counts @ squares[own_terms]
                        out[own_terms] += counts.T @ (counts @ scaled[own_terms] / norm[:, None])
            out *= weights[:, None]
            for k in range(0, size, TERMS_AT_ONCE):
                if out[k : k + TERMS_AT_ONCE].any():
                    yield pa.RecordBatch.from_pydict({"term": [k], "rows": [out[k : k + TERMS_AT_ONCE].tobytes()]})

        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for k, rows in zip(batch.column("term").to_pylist(), batch.column("rows")):
                    sums[k] = sums.get(k, 0) + np.frombuffer(rows.as_buffer())
            for k, rows in sums.items():
                yield pa.RecordBatch.from_pydict({"term": [k], "rows": [rows.tobytes()]})

        total = own.T @ (own @ right)
        kind = "term long, rows binary"
        for r in words.mapInArrow(run, kind).repartition("term").mapInArrow(add, kind).collect():
            rows = np.frombuffer(r["rows"]).reshape(-1, right.shape[1])
            total[r["term"] : r["term"] + len(rows)] += rows
        return total

    found = np.linalg.qr(np.random.default_rng(1).normal(size=(size, min(size, rank + 8))))[0]
    for _ in range(2):
        product = times(found)
        found, values, _ = np.linalg.svd(product, full_matrices=False)
    return found[:, : min(rank, int((values > values[0] * 1e-9).sum()))]


def common_words(passage: np.ndarray, item: np.ndarray) -> int:
    """Length of the longest common subsequence: one bit per word of the item, one step per word of
    the passage."""
    places: dict[int, int] = {}
    for k, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for w in passage.tolist():
        match = row & places.get(w, 0)
        if match:
            row = ((row + match) | (row - match)) & full
    return len(item) - row.bit_count()


def _covers(passage: np.ndarray, item: np.ndarray, share: float) -> bool:
    """Whether ``share`` of the words of either half of an item follow in order: a paraphrase has the whole
    item, unlike a passage that quotes a part."""
    return all(common_words(passage, half) >= share * len(half) for half in np.array_split(item, 2))


def _cosine(vectors: np.ndarray, found: np.ndarray, item: np.ndarray) -> float:
    """The largest latent cosine between an item and the stretches of its own length in ``found``."""
    asked, size = vectors[item].sum(0), min(len(item), len(found))
    sums = np.concatenate([np.zeros((1, len(asked))), np.cumsum(vectors[found], axis=0, dtype=np.float64)])
    latent = sums[size:] - sums[:-size]
    return float((latent @ asked / np.maximum(np.linalg.norm(latent, axis=1) * np.linalg.norm(asked), 1e-9)).max())


def _near_passages(vectors: np.ndarray, asked: np.ndarray, term: np.ndarray, block: np.ndarray, paired: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Passages and items whose latent cosine reaches ``NEAR_PASSAGE``. ``block`` is that of each term."""
    passages, near = [], []
    edges = np.searchsorted(block, np.arange(0, len(paired) + ROWS_AT_ONCE, ROWS_AT_ONCE))
    for low in range(0, len(paired), ROWS_AT_ONCE):
        # One block more, for the passage that begins with the last one.
        begin, end = edges[low // ROWS_AT_ONCE], np.searchsorted(block, low + ROWS_AT_ONCE + 1)
        if begin == end:
            continue
        own = block[begin:end] - low
        held = own[np.append(True, own[1:] != own[:-1])]
        latent = np.zeros((ROWS_AT_ONCE + 1, vectors.shape[1]), np.float32)
        for rows, own_terms, counts in _dense(own, term[begin:end]):
            latent[held[rows]] = counts @ vectors[own_terms]
        both = paired[low : low + ROWS_AT_ONCE]
        latent[: len(both)][both] += latent[1 : len(both) + 1][both]
        latent = latent[: len(both)]
        latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        row, item = np.nonzero(latent @ asked.T >= NEAR_PASSAGE)
        passages.append(row + low)
        near.append(item)
    return np.concatenate([np.zeros(0, np.int64), *passages]), np.concatenate([np.zeros(0, np.int64), *near])


def _search(
    docs: DataFrame, items: Items, weights: np.ndarray, basis: np.ndarray, shared: float, reworded: float, kinds: tuple[str, str]
) -> DataFrame:
    vectors = (basis * weights[:, None]).astype(np.float32)
    latent_items = np.stack([vectors[w].sum(0) for w in items.words])
    latent_items /= np.maximum(np.linalg.norm(latent_items, axis=1, keepdims=True), 1e-9)
    # Whoever shares ``shared`` of an item's words has many of its rarer ones, wherever the others
    # are. An item and a passage more than its length covers hold all of them, so one passage has an
    # even part. ``lists`` and ``holders`` give the items that have each word among their rarer ones.
    needed, listed = np.zeros(len(items.words), np.int64), []
    for k, w in enumerate(items.words):
        spare = int((1 - shared) * len(w))
        listed += [(t, k) for t in set(w[np.argsort(-weights[w], kind="stable")[: len(w) - spare]].tolist())]
        needed[k] = max(1, (int(np.ceil(shared * len(w))) - spare) // (-(-len(w) // PASSAGE) + 1))
    holders = np.array(sorted(listed), np.int64)
    lists = np.searchsorted(holders[:, 0], np.arange(len(weights) + 1))
    holders = holders[:, 1]
    seen, flat = items.seen(), np.concatenate(items.words)
    lengths = np.array([len(w) for w in items.words])
    starts = np.append(0, np.cumsum(lengths))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text.slices(batches):
            hashes, doc, _, _ = _word_hashes(data, offsets)
            if not len(hashes):
                continue
            at, term = items.hits(hashes, seen)
            block, first = _blocks(doc)
            paired = np.append(doc[first[1:]] == doc[first[:-1]], False)
            size = lists[term + 1] - lists[term]
            item = holders[np.repeat(lists[term] - np.cumsum(size) + size, size) + np.arange(size.sum())]
            own = np.repeat(block[at], size)
            before = (own > 0) & paired[own - 1]
            keys = np.concatenate([own, own[before] - 1]) * len(needed) + np.concatenate([item, item[before]])
            keys, marks = np.unique(keys, return_counts=True)
            keys = keys[marks >= needed[keys % len(needed)]]
            near, like = _near_passages(vectors, latent_items, term, block[at], paired)
            near = near * len(needed) + like
            keys = np.union1d(keys, near)
            least = np.where(np.isin(keys, near), reworded, shared)
            passage, item = keys // len(needed), keys % len(needed)
            stop = np.append(first, [len(doc), len(doc)])[passage + 1 + paired[passage]]
            owner = doc[first[passage]]
            bounds = np.searchsorted(at, np.searchsorted(doc, np.arange(rows.num_rows + 1)))
            begin = np.maximum(np.searchsorted(at, first[passage] - lengths[item]), bounds[owner])
            end = np.minimum(np.searchsorted(at, stop + lengths[item]), bounds[owner + 1])
            # Each word's places in order, to ask which words of an item stand in a stretch at all.
            places = np.sort(term * len(at) + np.arange(len(at)))
            best: dict[tuple[int, int], tuple] = {}
            for k in range(0, len(item), 4096):
                size = starts[item[k : k + 4096] + 1] - starts[item[k : k + 4096]]
                opens = np.cumsum(size) - size
                asked = flat[np.repeat(starts[item[k : k + 4096]] - opens, size) + np.arange(size.sum())] * len(at)
                there = np.searchsorted(places, asked + np.repeat(begin[k : k + 4096], size))
                there = np.append(places, np.iinfo(np.int64).max)[there] < asked + np.repeat(end[k : k + 4096], size)
                for i in k + np.flatnonzero(np.add.reduceat(there, opens, dtype=np.int64) >= least[k : k + 4096] * size - 1e-6):
                    j, found = int(item[i]), term[begin[i] : end[i]]
                    share = common_words(found, items.words[j]) / len(items.words[j])
                    if share < least[i] or share <= best.get((owner[i], j), (0, 0))[1] or 2 * common_words(found, items.answers[j]) < len(items.answers[j]):
                        continue
                    cosine = _cosine(vectors, found, items.words[j])
                    if share >= shared or cosine >= NEAR_STRETCH and _covers(found, items.words[j], reworded):
                        best[owner[i], j] = (cosine, share)
            if best:
                keys = list(best)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array([d for d, _ in keys])), pa.array([items.ids[k] for _, k in keys]),
                     pa.array([best[k][0] for k in keys]), pa.array([best[k][1] for k in keys])],
                    ["doc_id", "item_id", "cosine", "shared"],
                )

    return text.text_of(docs).mapInArrow(run, f"doc_id {kinds[0]}, item_id {kinds[1]}, cosine double, shared double")


def _find_short(docs: DataFrame, items: Items, kinds: tuple[str, str]) -> DataFrame:
    """Documents that hold a short item word for word."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text.slices(batches):
            hashes, doc, _, _ = _word_hashes(data, offsets)
            found = set()
            for size, (whole, ids) in items.short.items():
                runs, at = text.shingles(hashes, doc, size)
                for k, item in enumerate(whole):
                    found |= {(d, ids[k]) for d in np.unique(doc[at[runs == item]]).tolist()}
            if found:
                of, ids = zip(*found)
                ones = pa.array(np.ones(len(of)))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(of)), pa.array(ids), ones, ones], ["doc_id", "item_id", "cosine", "shared"])

    return text.text_of(docs).mapInArrow(run, f"doc_id {kinds[0]}, item_id {kinds[1]}, cosine double, shared double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, shared: float = 0.6, rank: int = 256, reworded: float = 0.4) -> DataFrame:
    """``doc_id``, ``item_id``, the share of the item's words that the document has in order
    (``shared``), and the latent ``cosine`` of the item and the nearest stretch of its own length
    there, for every document that holds a benchmark item.

    A passage counts when at least ``shared`` of the item's words follow in order there, and half of
    the words of its answer, if it has one (column ``answer``). For a passage near the item in the latent
    space ``reworded`` of the words of either half are enough: that finds paraphrases. Word weights
    and the latent basis come from all documents. Items under eight words, which reworded can't be told
    from chance, are found word for word. Null text holds and is no item. Repeated items are reported
    under each of their ids; empty tables give no rows, and rows that repeat a ``doc_id`` are searched each.
    """
    kinds = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    asked = benchmark.select("item_id", "text", answer.alias("answer")).distinct()
    groups = max(1, -(-asked.count() // ITEMS_AT_ONCE))
    found = docs.sparkSession.createDataFrame([], f"doc_id {kinds[0]}, item_id {kinds[1]}, cosine double, shared double")
    for k in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == k).orderBy("item_id", "text").collect()
        items = Items.of(rows)
        if items.short:
            found = found.unionAll(_find_short(docs, items, kinds))
        if items.ids:
            words = known_words(docs, items)
            counts, total = term_counts(words, items)
            weights = np.where(counts > COMMON * total, 0, np.log((total + 1) / (counts + 0.5)).clip(0.05))
            basis = latent_basis(words, items, weights, rank)
            found = found.unionAll(_search(docs, items, weights, basis, shared, reworded, kinds))
    return found


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    gone = stage(find_leaks(docs, benchmark).select("doc_id").distinct(), new_dir(docs.sparkSession, "leaks"))
    return docs.join(broadcast_if_small(gone), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` that holds an item of ``benchmark``."""
    return find_leaks(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark")))
