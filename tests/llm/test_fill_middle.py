"""Fill-in-the-middle against plain Python. Texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

from windfill.llm import fill_middle

SCHEMA = "doc_id long, text string, n long, form string, place long, copies long"


def expected(doc_id, text):
    """(n, form, prefix, middle, new text) by a regular expression over the whole text."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, plain, first = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, n)))
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
        return n, "plain", None, None, text
    if first % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    rng = random.Random(1)
    some = ["".join(rng.choices(["ab", "Cd", " ", "é", "中", "😀", "\n", "7", "<", "P", ">", "<P", "S>"], k=rng.randint(1, 60))) for _ in range(200)]
    return [*some, None, "", " ", "a", "é", "a <M> b", "x" * 100_000, "x y" * 20_000, "é" * 30_000]


def test_texts_equal_plain_python_and_come_back(spark):
    rows = list(enumerate(texts())) + [(None, "no id"), (5, "other text"), (9, "same row"), (9, "same row"), (9, "same row")]
    docs = spark.createDataFrame([(*row, 1, "x", 2, 3) for row in rows], SCHEMA)
    want = Counter((i, *expected(i, t)) for i, t in rows)
    assert {r[2] for r in want} == {"plain", "psm", "spm"}
    assert Counter(tuple(r) for r in fill_middle.rearrange(docs).collect()) == want

    def sha(text):
        return hashlib.sha256((text or "").encode()).hexdigest()

    digests = Counter((i, *expected(i, t)[:4], sha(expected(i, t)[4]), sha(t)) for i, t in rows)
    assert Counter(tuple(r) for r in fill_middle.digests(docs).collect()) == digests


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert fill_middle.rearrange(docs).count() == fill_middle.digests(docs).count() == 0
