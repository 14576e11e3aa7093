"""Fill-in-the-middle: documents are cut at two places drawn from their ids and their parts put in
another order, so that a model learns to write the middle from what stands around it.

Texts travel as pieces of whole units, keyed by document and place. One shuffle brings a document's
pieces together and a secondary sort puts them in order (``repartition`` and ``sortWithinPartitions``,
the DataFrame form of ``repartitionAndSortWithinPartitions``). Tasks then read them as a stream, so a
document of any length is written, digested and restored a few pieces at a time.

Null text counts as empty. Rows that repeat both id and text give as many equal results; rows that
share only an id are separate documents. A null id is hashed as no digits. An empty table gives none.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from windfill.llm.text import slices, text_of
from windfill.sources.tables import table_path

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Where the part behind each marker stands in the original text.
ORIGINAL_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
# Longest piece in units, and the bytes of pieces that a task hands on at once.
PIECE_UNITS = 2048
FLUSH_BYTES = 1 << 20

ABOUT = [("n", T.LongType()), ("form", T.StringType()), ("prefix_chars", T.LongType()), ("middle_chars", T.LongType())]
KEY = ["doc_id", "text_md5"]


def _piece_schema(docs: DataFrame) -> T.StructType:
    fields = [("doc_id", docs.schema["doc_id"].dataType), ("text_md5", T.BinaryType()), ("place", T.LongType()), ("body", T.BinaryType())]
    return T.StructType([T.StructField(n, t) for n, t in fields + ABOUT])


def _batches(rows: Iterable[tuple], schema: T.StructType, size_of: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of some ``FLUSH_BYTES``, by the length of the value at ``size_of``."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow, waiting, size = to_arrow_schema(schema), [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), arrow)], schema=arrow)

    for row in rows:
        waiting.append(row)
        size += len(row[size_of] or "") + 100
        if size > FLUSH_BYTES:
            yield batch()
            waiting, size = [], 0
    if waiting:
        yield batch()


def _unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where units begin: a unit is a run of the letters A-Z and a-z, or any other
    single character."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    edges = offsets[offsets < len(data)]
    first[edges] = letter[edges]
    return np.flatnonzero(first | ~letter & ((data & 0xC0) != 0x80))


def cut(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The pieces of every document's new text, ``place`` telling their order in it.

    The cuts and the form depend on ``seed`` and the id alone. ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix first) or ``plain``: the text as it is, for ``PLAIN_PERCENT`` of the
    documents, empty texts and those that hold a marker themselves.
    """
    schema = _piece_schema(docs)

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for rows, data, offsets in slices(batches):
            starts = _unit_starts(data, offsets)
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            firsts = np.searchsorted(starts, offsets)
            for k, doc_id in enumerate(rows.column("doc_id").to_pylist()):
                bounds = np.append(starts[firsts[k] : firsts[k + 1]], offsets[k + 1])
                text = data[offsets[k] : offsets[k + 1]].tobytes()
                n = len(bounds) - 1
                digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
                one, two, plain, suffix_first = struct.unpack(">4I", digest[:16])
                a, b = sorted((one % (n + 1), two % (n + 1)))
                if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(m in text for m in ORIGINAL_ORDER):
                    about, parts = (n, "plain", None, None), [(b"", 0, n)]
                else:
                    form = "spm" if suffix_first % 100 < SUFFIX_FIRST_PERCENT else "psm"
                    about = (n, form, int(chars[bounds[a]] - chars[bounds[0]]), int(chars[bounds[b]] - chars[bounds[a]]))
                    parts = [(PREFIX, 0, a), (SUFFIX, b, n), (MIDDLE, a, b)]
                    if form == "spm":
                        parts[:2] = parts[1::-1]
                bodies = [body for marker, start, stop in parts for body in (marker, *(
                    text[bounds[i] - offsets[k] : bounds[min(i + PIECE_UNITS, stop)] - offsets[k]] for i in range(start, stop, PIECE_UNITS)
                ))]
                key = doc_id, hashlib.md5(text).digest()
                yield from ((*key, place, body, *about) for place, body in enumerate(bodies))

    return text_of(docs).mapInArrow(lambda batches: _batches(pieces(batches), schema, 3), schema)


def in_order(pieces: DataFrame) -> DataFrame:
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "place")


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple[tuple, int]]]]:
    """Each document of a sorted stream: its key and its pieces one by one, each with the number of
    equal rows it stands for."""
    stream = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for key, rows in groupby(stream, itemgetter(0, 1)):
        yield key, ((next(same), 1 + sum(1 for _ in same)) for _, same in groupby(rows, itemgetter(2)))


def write_texts(pieces: DataFrame) -> DataFrame:
    """One row per document of sorted pieces, with its whole ``text``."""
    fields = pieces.schema.fields
    schema = T.StructType([fields[0], *fields[4:8], T.StructField("text", T.StringType())])

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in _documents(batches):
            found = list(rows)
            row = key[0], *found[0][0][4:8], b"".join(piece[3] for piece, _ in found).decode()
            yield from [row] * found[0][1]

    return pieces.mapInArrow(lambda batches: _batches(texts(batches), schema, 5), schema)


def rearrange(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Every document's new ``text``, with its ``form``, its number of units ``n`` and the characters
    of its prefix and middle (null if plain)."""
    return write_texts(in_order(cut(docs, seed)))


def restore(pieces: DataFrame) -> DataFrame:
    """Sorted pieces of new texts, sorted back into the original texts by the markers between them.
    A document's last piece is empty and holds ``output_sha256``, the digest of the new text, and
    ``copies``, the equal rows it stands for."""
    schema = T.StructType([*pieces.schema.fields, T.StructField("output_sha256", T.StringType()), T.StructField("copies", T.LongType())])

    def originals(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in _documents(batches):
            digest, part = hashlib.sha256(), 0
            for (_, _, place, body, *about), copies in rows:
                digest.update(body)
                if about[1] != "plain" and body in ORIGINAL_ORDER:
                    part = ORIGINAL_ORDER[body]
                else:
                    yield *key, part << 48 | place, body, *about, None, None
            yield *key, len(ORIGINAL_ORDER) << 48, b"", *about, digest.hexdigest(), copies

    # The pieces of a document are in one partition already: this sort needs no shuffle.
    return pieces.mapInArrow(lambda batches: _batches(originals(batches), schema, 3), schema).sortWithinPartitions(*KEY, "place")


def digests(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Per document, what ``rearrange`` tells of it and the SHA-256 digests of the new text and of the
    text restored from it."""
    pieces = restore(in_order(cut(docs, seed)))
    fields = pieces.schema.fields
    schema = T.StructType([fields[0], *fields[4:9], T.StructField("restored_sha256", T.StringType())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in _documents(batches):
            digest = hashlib.sha256()
            for piece, _ in rows:
                digest.update(piece[3])
            yield from [(key[0], *piece[4:9], digest.hexdigest())] * piece[9]

    return pieces.mapInArrow(lambda batches: _batches(read(batches), schema, 5), schema)


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearranges every text of ``documents`` and restores it, both as digests."""
    return digests(spark.read.parquet(table_path(folder, "documents")))
