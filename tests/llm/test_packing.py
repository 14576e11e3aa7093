"""Packing against exhaustive search and against the tokenizer itself. Texts are made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from windfill.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, packing.VOCABULARY)


def fewest_bins(items, capacity):
    items, best = sorted(items, reverse=True), len(items)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(items):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= items[k]:
                rest = list(rooms)
                rest[rest.index(room)] -= items[k]
                place(k + 1, rest)
        place(k + 1, [*rooms, capacity - items[k]])

    place(0, [])
    return best


def test_completed_bins_are_the_fewest(spark):
    rng, improved = random.Random(5), 0
    for trial in range(250):
        capacity = rng.choice([10, 20, 50, 100])
        least, most = (1 if trial % 2 else capacity // 5), (capacity if trial % 3 else capacity // 2 + 1)
        items = [rng.randint(least, most) for _ in range(rng.randint(0, 11))]
        stock = np.bincount(np.array(items, int), minlength=capacity + 1)
        found = packing.complete_bins(stock)
        assert sorted(length for filling, times in found for length in filling * times) == sorted(items)
        assert all(sum(filling) <= capacity for filling, _ in found)
        bins = sum(times for _, times in found)
        assert packing.least_bins(stock) <= bins == fewest_bins(items, capacity)
        improved += bins < sum(times for _, times in packing.best_fit(stock))
    assert improved


def test_sequences_hold_every_document(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["the", "cat", "é", "中文", "😀", "it's", "\n\n", "  x", "2024"], k=rng.randint(1, 200))) for _ in range(150)]
    texts += [None, "", " ", " " * 5000, "a" * 3000, "ends <|endoftext|> twice", "word " * 9000, "same", "same"]
    docs = spark.createDataFrame([(k, t, 1, 2, 3) for k, t in enumerate(texts)], "doc_id long, text string, part int, number long, ids int")
    packed = packing.pack(docs.repartition(7), RANKS, capacity=256, keep_ids=True)
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces, filled = defaultdict(list), defaultdict(list)
    for row in packed.collect():
        pieces[row.doc_id].append(row)
        filled[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in enumerate(texts):
        ids, rows = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [i for r in rows for i in r.ids] == ids and all(r.length == 256 for r in rows[1:])
        assert [r.start for r in rows] == [sum(r.length for r in rows[:k]) for k in range(len(rows))]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)
    for places in map(sorted, filled.values()):
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    total = sum(r.length for rows in pieces.values() for r in rows)
    assert len(filled) == -(-total // 256)
    whole = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert {k: len(v) for k, v in whole.items()} == {k: sum(n for _, n in v) for k, v in filled.items()}
    assert all(whole[r.sequence_id][r.offset:r.offset + r.length] == r.ids for rows in pieces.values() for r in rows)


def test_rows_without_or_with_equal_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (1, "c")], schema)
    rows = packing.pack(docs, RANKS).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 3), (1, 2), (1, 3), (1, 3)]
    assert sorted(r.offset for r in rows)[0] == 0 and len({r.sequence_id for r in rows}) == 1 and len({r.offset for r in rows}) == 4
    assert packing.pack(spark.createDataFrame([], schema), RANKS).count() == 0
