"""Spelling variants: every word of a corpus with the near word that it may be a slip of.

Two words are near if one inserted, deleted or replaced letter leads from one to the other. Letters are
hashed to a few symbols, so that a word has few reduced neighbours. The one-edit neighbourhoods of all
reduced words are joined with the reduced vocabulary, and the pairs found are verified on the words
themselves. Words of any length take part: neighbours travel as 64-bit hashes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windfill.llm.text import Powers, mix, owner, text_of
from windfill.session import new_dir
from windfill.sources.tables import stage

LETTERS = "a-zÀ-ÿ"
MIN_LETTERS, MIN_COUNT = 7, 2
# How many times more often than a word its form must occur.
FORM_RATIO = 10
SYMBOLS = 8
# Letters whose neighbourhoods are built at a time; each letter takes part in some five neighbours.
LETTERS_AT_ONCE = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_weights = Powers(_BASE)


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its number of occurrences ``n``: maximal runs of ``LETTERS``, A-Z in lower case
    and other capitals as they are. Null text has none."""
    run = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Counter()
            for text in batch.column("text"):
                # On bytes, lower() changes A-Z alone.
                words.update(run.findall((text.as_py() or "").encode().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    found = text_of(docs).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _symbols(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words' letters as symbols, one after the other, and where each word starts."""
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4").astype(np.uint64)
    starts = np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False))]).astype(np.int64)
    return mix(letters) % np.uint64(SYMBOLS) + np.uint64(1), starts


def _terms(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every letter's word, its weight (a power of the base by its place) and the sums of the weighted
    symbols before each place."""
    word = owner(np.arange(len(symbols)), starts)
    weight = _weights(int(np.diff(starts).max(initial=0)))[np.arange(len(symbols)) - starts[word]]
    return word, weight, np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * weight, dtype=np.uint64)])


def _key(total: np.ndarray, length: np.ndarray) -> np.ndarray:
    return mix(total + length.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def reduced(words: DataFrame) -> DataFrame:
    """``words`` with ``word_id`` and the hash ``reduced`` of their symbols."""

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, starts = _symbols(batch.column("word"))
            sums = _terms(symbols, starts)[2]
            yield batch.append_column("reduced", pa.array(_key(sums[starts[1:]] - sums[starts[:-1]], np.diff(starts))))

    return words.select("word", "n", F.xxhash64("word").alias("word_id")).mapInArrow(reduce, "word string, n long, word_id long, reduced long")


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """``near`` for every word: the hashes of its reduced form and of all forms one edit away. Each
    pair of reduced neighbours is generated once, from the longer form or from the one with the greater
    symbol; insertions are the deletions of the longer form."""

    def generate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.utf8_length(batch.column("word")).to_numpy(zero_copy_only=False))
            at = 0
            while at < batch.num_rows:
                stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + LETTERS_AT_ONCE, "right")))
                yield around(batch.slice(at, stop - at))
                at = stop

    def around(batch: pa.RecordBatch) -> pa.RecordBatch:
        symbols, starts = _symbols(batch.column("word"))
        word, weight, sums = _terms(symbols, starts)
        length, total = np.diff(starts), sums[starts[1:]] - sums[starts[:-1]]
        owners, keys = [np.arange(len(length))], [_key(total, length)]
        for symbol in range(1, SYMBOLS):
            at = np.flatnonzero(symbols > symbol)
            owners.append(word[at])
            keys.append(_key(total[word[at]] - (symbols[at] - np.uint64(symbol)) * weight[at], length[word[at]]))
        # Of equal symbols side by side, only the last is deleted.
        last = np.append(symbols[1:] != symbols[:-1], True)
        last[starts[1:] - 1] = True
        at = np.flatnonzero(last)
        after = (sums[starts[word[at] + 1]] - sums[at + 1]) * np.uint64(pow(_BASE, -1, 1 << 64))
        owners.append(word[at])
        keys.append(_key(sums[at] - sums[starts[word[at]]] + after, length[word[at]] - 1))
        ids = batch.column("word_id").take(pa.array(np.concatenate(owners)))
        return pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(keys))], ["from_id", "near"])

    return vocabulary.select("word", "word_id").mapInArrow(generate, "from_id long, near long")


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Every pair of near words of a reduced vocabulary once, with their counts."""
    one = vocabulary.select(F.col("word_id").alias("from_id"), *[F.col(c).alias(f"from_{c}") for c in ("word", "n", "reduced")])
    found = neighbours(vocabulary).join(vocabulary, F.col("near") == F.col("reduced")).where("from_id <> word_id").join(one, "from_id")
    once = (F.col("reduced") != F.col("from_reduced")) | (F.col("word") < F.col("from_word"))
    return found.where(once & (F.levenshtein("word", "from_word", 1) == 1)).select("word", "n", "from_word", "from_n")


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Per word of ``words`` (distinct ``word``, count ``n``): ``n_near``, the number of its near words;
    ``form``, the most frequent of them (ties: the first in code point order) if it occurs at least
    ``ratio`` times as often, with its count ``form_n``; and ``root``, where following forms ends.
    """
    spark = words.sparkSession
    vocabulary = stage(reduced(words), new_dir(spark, "vocabulary"))
    both = F.explode(F.array(
        F.struct("word", F.struct((-F.col("from_n")).alias("n"), F.col("from_word").alias("word")).alias("other")),
        F.struct(F.col("from_word").alias("word"), F.struct((-F.col("n")).alias("n"), "word").alias("other")),
    ))
    best = near_pairs(vocabulary).select(both.alias("pair")).groupBy("pair.word").agg(F.count("*").alias("n_near"), F.min("pair.other").alias("best"))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    found = vocabulary.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n"),
    )
    found = stage(found, new_dir(spark, "near-words"))
    return found.join(follow(found.where("form IS NOT NULL").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def follow(links: DataFrame) -> DataFrame:
    """``word`` and the ``root`` where its chain of forms ends. Counts grow with every link by the
    ratio that forms need, so chains are short; each round doubles how far a word has come."""
    roots = links.select("word", F.col("form").alias("root"))
    while not roots.join(links.select(F.col("word").alias("root")), "root", "left_semi").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), new_dir(links.sparkSession, "roots"))
    return roots


def variants(docs: DataFrame) -> DataFrame:
    """The words of ``docs`` with their spelling variants; an empty table gives none."""
    return group_variants(count_words(docs))
