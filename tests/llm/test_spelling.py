"""Spelling variants against comparing all pairs of words. Words are made up for the tests."""

import random

from windfill.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def expected(counts):
    close = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in close.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(close[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_comparing_all_pairs(spark):
    rng, counts = random.Random(3), {}
    for _ in range(60):
        word = "".join(rng.choices("abcéü÷", k=rng.randint(6, 9)))
        for step in range(8):
            counts[word] = rng.choice([1, 3, 10, 30, 100, 1000, 30000])
            at, kind = rng.randrange(len(word)), rng.randrange(3)
            word = word[:at] + ("" if kind == 0 else rng.choice("abcéü")) + word[at + (kind < 2):]
    counts |= {"aaaaaaaa": 5, "aaaaaaaaa": 50, "aaaaaaaaaa": 500, "z" * 20_000: 2, "z" * 20_001: 20, "q": 1, "": 3}
    want = expected(counts)
    assert any(form and want[form][0] for form, *_ in want.values())
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {r.word: tuple(r)[1:] for r in spelling.group_variants(words).collect()} == want


def test_words_of_odd_texts(spark):
    texts = ["Leather LEATHER leather É-leather leatherÉ", "leathe leather", None, "", "×Éclairs éclairs Éclairs", "a" * 50_000, "a" * 50_000]
    docs = spark.createDataFrame([(k % 3, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == {"leather": 5, "a" * 50_000: 2}
    assert spelling.variants(docs.where("doc_id < 0")).count() == 0
