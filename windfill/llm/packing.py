"""Packing tokenised documents into as few training sequences of a fixed length as possible.

A document longer than a sequence is cut into whole sequences and one shorter first piece. What is left
to decide depends only on how many pieces there are of each length, so Spark counts them, bin completion
finds fillings for these counts (at most one number per length, however many documents there are), and
every piece looks up its sequence by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windfill.llm.text import text_of
from windfill.operators.joins import broadcast_if_small
from windfill.session import new_dir
from windfill.sources.tables import stage, table_path

SEQUENCE = 2048
# Fillings that bin completion looks at before it settles for the best packing found.
STEPS = 2000
VOCABULARY = "byte_bpe_50k.tiktoken"
# How this vocabulary splits text before it merges bytes, and the token that isn't made of bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = {"<|endoftext|>": 50256}
END_OF_DOCUMENT = 0

Packing = list[tuple[tuple[int, ...], int]]


def cut(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE, keep_ids: bool = False) -> DataFrame:
    """The pieces of every document: ``piece`` (from 0), ``start`` and ``length`` in ids, the checksum
    ``ids_crc32`` and, with ``keep_ids``, the ``ids``. ``part`` and ``place`` number the pieces of a
    length within a task.

    ``vocabulary`` is a file of byte-pair ranks. Null text counts as empty and gives the end token
    alone; each row is a document of its own, whatever its id.
    """
    with open(vocabulary, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(lines.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, part int, place long, ids array<int>"

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.value.splitlines())}
        encoding = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=SPECIAL)
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            keys, rows = [], []
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py() or ""
                ids = np.append(encoding.encode_to_numpy(text, allowed_special="all"), END_OF_DOCUMENT).astype("<u4")
                bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                    length = stop - start
                    some = ids[start:stop]
                    keys.append(row)
                    rows.append((piece, start, length, zlib.crc32(some), part, seen[length], some.astype("i4") if keep_ids else None))
                    seen[length] += 1
            if rows:
                types = pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())
                values = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place", "ids"]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(keys)), *values], names)

    found = text_of(docs).mapInArrow(pieces, columns)
    return found if keep_ids else found.drop("ids")


def best_fit(stock: np.ndarray) -> Packing:
    """Pack ``stock[length]`` pieces of each length, longest first, each where it leaves least room.
    Equal bins are kept as one filling with the number of ``times`` it is used."""
    capacity = len(stock) - 1
    bins: dict[int, Packing] = defaultdict(list)
    rooms = 0  # bit r is set where some bin has room r
    for length in np.flatnonzero(stock)[::-1].tolist():
        left = int(stock[length])
        while left:
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                filling, times = bins[room].pop()
                if times > left:
                    bins[room].append((filling, times - left))
                if not bins[room]:
                    rooms &= ~(1 << room)
                used = min(left, times)
                filling += (length,)
            else:
                each = min(left, capacity // length)
                room, filling, used = capacity - (each - 1) * length, (length,) * each, left // each
                left -= used * (each - 1)
            bins[room - length].append((filling, used))
            rooms |= 1 << (room - length)
            left -= used
    return [group for groups in bins.values() for group in groups]


def least_bins(stock: np.ndarray) -> int:
    """No packing needs fewer bins: for any limit, pieces over half a bin take one each, and those from
    the limit to half a bin go into the room beside them or into more bins."""
    capacity = len(stock) - 1
    lengths = np.arange(capacity + 1)
    number, total = np.cumsum(stock), np.cumsum(stock * lengths)
    limits = np.arange(1, capacity // 2 + 1)
    half, high = capacity // 2, capacity - limits
    beside = (number[high] - number[half]) * capacity - (total[high] - total[half])
    small = total[half] - total[limits - 1]
    return int(number[-1] - number[half] + max(0, *-(-(small - beside) // capacity)))


def fillings(stock: np.ndarray, room: int, waste: int) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill ``room`` from ``stock`` up to ``waste``, fullest first.

    A filling is dominated if a piece left out fits in place of some of its pieces that are shorter
    together: the exchange never makes the rest harder to pack.
    """
    lengths = (np.flatnonzero(stock[: room + 1])).tolist()
    sums = [1]  # sums[i]: bit s is set where the first i lengths can add up to s
    for length in lengths:
        reach, copies, step = sums[-1], min(int(stock[length]), room // length), 1
        while copies:
            step = min(step, copies)
            reach |= reach << (length * step)
            copies, step = copies - step, step * 2
        sums.append(reach & ((1 << (room + 1)) - 1))

    def exact(kinds: int, left: int) -> Iterator[tuple[int, ...]]:
        if not left:
            yield ()
            return
        for kind in range(kinds - 1, -1, -1):
            if not sums[kind + 1] >> left & 1:
                return
            length = lengths[kind]
            for copies in range(min(int(stock[length]), left // length), 0, -1):
                if sums[kind] >> (left - copies * length) & 1:
                    for rest in exact(kind, left - copies * length):
                        yield (length,) * copies + rest

    def dominated(filling: tuple[int, ...], slack: int) -> bool:
        one = several = 0
        for length in filling:
            several |= (several | one) << length
            one |= 1 << length
        outside = sum(1 << length for length in lengths if stock[length] > filling.count(length))
        return any(outside & ((several << more) | (one << more if more else 0)) for more in range(slack + 1))

    for slack in range(min(waste, room) + 1):
        if sums[-1] >> (room - slack) & 1:
            for filling in exact(len(lengths), room - slack):
                yield filling if not dominated(filling, slack) else None


def complete_bins(stock: np.ndarray, steps: int = STEPS) -> Packing:
    """Bin completion: branch over the undominated fillings around the longest piece left.

    At every node best fit packs the rest, and the best packing so far is the incumbent. A branch ends
    where its waste leaves no room for a better one. The search stops at a proven optimum or after
    ``steps`` fillings.
    """
    capacity = len(stock) - 1
    total = int((stock * np.arange(capacity + 1)).sum())
    best = best_fit(stock)
    fewest, goal = sum(times for _, times in best), least_bins(stock)

    def branches(stock: np.ndarray, used: int, packed: int) -> Iterator[tuple[tuple[int, ...], int] | None]:
        longest = int(np.flatnonzero(stock)[-1])
        rest = stock.copy()
        rest[longest] -= 1
        waste = (fewest - 1) * capacity - total - (used * capacity - packed)
        for filling in fillings(rest, capacity - longest, waste) if waste >= 0 else ():
            if filling is None:
                yield None
                continue
            whole = (longest, *filling)
            most = min(int(stock[length]) // whole.count(length) for length in set(whole))
            yield from ((whole, times) for times in sorted({most, 1}, reverse=True))

    path: Packing = []
    stack = [(stock, 0, 0, branches(stock, 0, 0))] if fewest > goal else []
    while stack and steps and fewest > goal:
        stock, used, packed, choices = stack[-1]
        steps -= 1
        choice = next(choices, "none")
        if choice == "none":
            stack.pop()
            path = path[: len(stack) - 1] if stack else []
            continue
        if choice is None:
            continue
        filling, times = choice
        rest = stock.copy()
        np.subtract.at(rest, list(filling), times)
        used, packed = used + times, packed + times * sum(filling)
        path = [*path[: len(stack) - 1], choice]
        ending = best_fit(rest)
        bins = used + sum(n for _, n in ending)
        if bins < fewest:
            best, fewest = path + ending, bins
        if rest.any() and used + least_bins(rest) < fewest:
            stack.append((rest, used, packed, branches(rest, used, packed)))
    return best


def _slots(packing: Packing) -> np.ndarray:
    """Per place in a filling: the length it takes, the number of the first piece of that length that
    goes there, that piece's sequence and the offset in it; in order of the first two."""
    taken, rows, sequence = defaultdict(int), [], 0
    for filling, times in packing:
        offset = 0
        for length in filling:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE, keep_ids: bool = False) -> DataFrame:
    """The pieces of ``cut``, each with its ``sequence_id`` and its ``offset`` there. Sequences are
    filled without gaps from 0. An empty table gives no pieces."""
    spark = docs.sparkSession
    pieces = stage(cut(docs, vocabulary, capacity, keep_ids), new_dir(spark, "pieces"))
    counts = stage(pieces.groupBy("length", "part").agg(F.count("*").alias("pieces")), new_dir(spark, "piece-counts"))
    stock = np.zeros(capacity + 1, np.int64)
    for length, number in counts.groupBy("length").agg(F.sum("pieces")).collect():  # at most one row per length
        stock[length] = number
    slots = _slots(complete_bins(stock))

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(broadcast_if_small(before), ["length", "part"]).withColumn("number", F.col("before") + F.col("place"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = slots[:, 0] << 48 | slots[:, 1]
        for batch in batches:
            number = batch.column("number").to_numpy()
            slot = slots[np.searchsorted(first, batch.column("length").to_numpy() << 48 | number, "right") - 1]
            values = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*values, pa.array(slot[:, 2] + number - slot[:, 1]), pa.array(slot[:, 3])], [*columns, "sequence_id", "offset"])

    numbered = numbered.select(*columns, "number")
    types = [f"{f.name} {f.dataType.simpleString()}" for f in numbered.schema.fields[:-1]]
    return numbered.mapInArrow(place, ", ".join([*types, "sequence_id long", "offset long"]))


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves, from pieces packed with ``keep_ids``: one row of ids each."""
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"))


def pack_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Packs all of ``documents``; ``vocabulary`` defaults to the rank file in ``TOKENIZER_DIR``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(spark.read.parquet(table_path(folder, "documents")), vocabulary)
