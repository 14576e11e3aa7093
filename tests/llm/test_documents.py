"""Operators over small document tables, against plain Python. All texts, addresses, numbers and
credentials are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from windfill.llm import compression_quality, curriculum, decontaminate, host_rules, near_copies, personal_data, repeated_passages, secret_scan, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, at int, spans string"
VOCABULARY = ["".join(random.Random(k).choices("abcdefghij", k=6)) for k in range(4000)]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, None if i % 5 == 4 else f"s{i % 3}", len(t or ""), 0.5, 1, "x") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "a", "é" * 30_000, "1" * 30_000, "word " * 5000, "word " * 5000]


def test_personal_data_by_form_and_by_introduction(spark):
    seeds = [f"reach me at {u}@mail.example.com today" for u in ("ann", "bob", "cid", "dee")]
    texts = [*seeds, "reach me at 55512345 today", "the number 55512345 alone", "x a@b.c_d@e.f 1.2.3.4.5 999.1.1.1 card 4111 1111 1111 1111 +1 (555) 010-9999", *ODD]
    got = {r.doc_id: r for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert [s.value for s in got[4].context] == ["55512345"] and not got[5].context
    assert [s.value for s in got[6].email] == ["a@b.c", "_d@e.f"]
    assert [s.value for s in got[6].ip] == ["1.2.3.4"]
    assert [s.value for s in got[6].phone] == ["+1 (555) 010-9999"]
    assert [texts[6][s.start:s.stop] for s in got[6].card] == ["4111 1111 1111 1111"]


def test_secrets_through_the_trigram_index(spark):
    assert secret_scan.trigram_query("AKIA[0-9]+") == [["aki", "kia"]]
    assert secret_scan.trigram_query("[0-9a-f]{32,}") is None
    texts = ['é token = "abcdefgh1234" end', "api_key:short", "AKIA" + "A" * 12, "f" * 40 + " g", *ODD]
    docs = table(spark, texts)
    got = {r.doc_id: r.secret_spans for r in secret_scan.find_secrets(docs).collect()}
    assert [(s.rule, texts[k][s.start:s.stop]) for k in range(4) for s in got[k]] == [
        ("assign", 'token = "abcdefgh1234'), ("access", texts[2]), ("hex", "f" * 40),
    ]
    clean = {r.doc_id: r for r in secret_scan.redact(docs).collect()}
    assert clean[0].text == 'é [secret]" end' and clean[0].n_chars == len(clean[0].text) and clean[1].text == texts[1]
    assert secret_scan.redact(docs).columns == docs.columns


def test_private_keys_go_with_their_body(spark):
    """The keys are random characters made up for the test."""
    lines = ["".join(random.Random(k).choices("ABCDEFGHabcdefgh0123+/", k=64)) for k in range(400)] + ["Ab3="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    bodies = ["\n".join(lines), "\\n".join(lines), "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n" + "\n".join(lines)]
    texts = [f"see\n{begin}\n{body}\n{last}then more text" for body in bodies for last in (f"{end}\n", "")]
    texts += [f'{{"key": "{begin}\\n{bodies[1]}\\n{end}"}}', f"a {begin} line opens a key", f"{begin}\n{lines[0]}"]
    clean = [r.text for r in secret_scan.redact(table(spark, texts)).orderBy("doc_id").collect()]
    assert clean == ["see\n[secret]\nthen more text"] * 6 + ['{"key": "[secret]"}', "a [secret] line opens a key", "[secret]"]


def test_host_rules_count_like_plain_python(spark):
    texts = ["a b a b a b", "x\n\nx\n x\nx", "# $ é", prose(1, 80), *ODD]
    for r in host_rules.judge(table(spark, texts)).collect():
        t = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = {}
        for i, w in enumerate(triples):
            seen.setdefault(w, []).append(i)
        again = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert r.kept == (not r.base_failed and not (r.minor_failed and r.host_rate > 0.3))


def test_near_copies_and_shared_passages(spark):
    base = prose(2, 120).split()
    edited = [*base[:60], "other", *base[61:]]
    passage = prose(3, 60)
    texts = [" ".join(base), " ".join(edited), " ".join(base), prose(4, 120), f"{prose(5, 40)} {passage} {prose(6, 9)}", f"{prose(7, 77)} {passage}", *ODD]
    docs = table(spark, texts)
    classes = {r.doc_id: r.class_id for r in near_copies.find_classes(docs).collect()}
    assert [classes[k] for k in range(6)] == [0, 0, 0, 3, 4, 5]
    assert classes[12] == classes[13] == 12 and classes[6] == 6 and classes[7] == 7
    assert {r.doc_id for r in near_copies.keep_one(docs).collect()} == set(range(14)) - {1, 2, 13}
    found = {r.doc_id: r for r in repeated_passages.find_repeats(docs).collect()}
    assert set(found) == {0, 1, 2, 4, 5, 12, 13} and found[5].first_doc_id == 4
    assert set(texts[5][found[5].start:found[5].stop].split()) <= set(passage.split())


def test_copies_that_share_a_header_with_an_earlier_text(spark):
    header, body = prose(30, 60), prose(31, 200)
    texts = [f"{header} {prose(32, 50)}", f"{header} {body}", f"{header} {body}"]
    docs = table(spark, texts)
    rows = repeated_passages.find_repeats(docs).collect()
    assert {(r.doc_id, r.first_doc_id) for r in rows} == {(0, 0), (1, 0), (1, 1), (2, 0), (2, 1)}
    left = {r.doc_id: r.text for r in repeated_passages.remove_repeats(docs).collect()}
    assert left[0] == texts[0] and left[1].endswith(f" {body}") and len(left[1]) < len(texts[1]) and len(left[2].split()) < 30


def test_near_copy_classes_equal_comparing_all_pairs(spark):
    base, rng, texts = prose(20, 100).split(), random.Random(21), []
    for _ in range(90):
        words = list(base)
        for k in rng.sample(range(100), rng.randint(0, 5)):
            words[k] = rng.choice(VOCABULARY)
        texts.append(" ".join(words))
    bags = [Counter(tuple(w[i:i + 5]) for i in range(96)) for w in map(str.split, texts)]
    want = list(range(90))
    for i in range(90):
        for j in range(i):
            if (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total() and want[i] != want[j]:
                low, high = sorted((want[i], want[j]))
                want = [low if c == high else c for c in want]
    assert 3 < len(set(want)) < 80
    assert {r.doc_id: r.class_id for r in near_copies.find_classes(table(spark, texts)).collect()} == dict(enumerate(want))


def test_few_texts_of_a_large_group_are_compared_one_by_one(spark, monkeypatch):
    base, rng, texts = prose(22, 400).split(), random.Random(23), []
    for _ in range(250):
        words = list(base)
        for k in rng.sample(range(400), rng.randint(3, 6)):
            words[k] = rng.choice(VOCABULARY)
        texts.append(" ".join(words))
    real, pairs = near_copies._across_classes, []

    def counted(*args):
        found = real(*args)
        pairs.append(found.count())
        return found

    monkeypatch.setattr(near_copies, "_across_classes", counted)
    found = near_copies.find_classes(table(spark, texts)).collect()
    monkeypatch.setattr(near_copies, "LEADS", near_copies.SHARED_LEADS)
    assert sorted(near_copies.find_classes(table(spark, texts)).collect()) == sorted(found)
    assert 4 * pairs[0] < pairs[1], pairs


def test_leaks_verbatim_and_reworded(spark):
    item = prose(8, 30).split()
    reworded = [w if k % 5 else "changed" for k, w in enumerate(item)]
    texts = [f"{prose(9, 50)} {' '.join(item)} {prose(10, 50)}", f"{prose(11, 33)} {' '.join(reworded)}", prose(12, 200), *ODD]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table(spark, texts), bench).collect()} == {(0, 7), (1, 7)}


def test_short_items_word_for_word(spark):
    short = prose(40, 6)
    texts = [f"{prose(41, 20)} {short.upper()} {prose(42, 20)}", " ".join(short.split()[:5]), f"{short.split()[0]} x {' '.join(short.split()[1:])}", short, *ODD]
    bench = spark.createDataFrame([(7, short), (8, ""), (9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table(spark, texts), bench).collect()} == {(0, 7), (3, 7)}


def test_chunks_depend_on_their_own_text(spark):
    texts = [prose(50 + k, 70) for k in range(30)]
    alone = [repeated_passages.chunks(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]))[1:] for t in texts]
    offsets = np.cumsum([0, *map(len, texts)])
    doc, *together = repeated_passages.chunks(np.frombuffer("".join(texts).encode(), np.uint8), offsets)
    words = 70 * np.arange(30)
    for k in range(30):
        digest, first, end = (column[doc == k] for column in together)
        assert [digest.tolist(), (first - words[k]).tolist(), (end - words[k]).tolist()] == [c.tolist() for c in alone[k]]


def test_leaks_cut_off_before_the_end(spark):
    item = prose(13, 30).split()
    texts = [f"{prose(14, 50)} {' '.join(item[:24])} {prose(15, 50)}", f"{prose(16, 50)} {' '.join(item[:15])} {prose(17, 50)}", *ODD]
    docs, answer = table(spark, texts), prose(18, 4)
    bench = spark.createDataFrame([(1, " ".join(item), None), (2, " ".join(item), answer)], "item_id long, text string, answer string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, bench.drop("answer")).collect()} == {(0, 1), (0, 2)}
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, bench).collect()} == {(0, 1)}


def test_paraphrases_are_found_in_the_latent_space(spark, monkeypatch):
    """Half of the item's words are others, which is too few for the search by shared words."""
    item = prose(60, 30).split()
    reworded = [w if k % 2 else f"other{k}" for k, w in enumerate(item)]
    texts = [f"{prose(61, 50)} {' '.join(reworded)} {prose(62, 50)}", *[prose(63 + k, 120) for k in range(40)], *ODD]
    docs, bench = table(spark, texts), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontaminate.find_leaks(docs, bench).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(0, 7)] and found[0].shared < 0.6
    monkeypatch.setattr(decontaminate, "latent_basis", lambda docs, items, weights, rank: np.zeros((len(weights), 1)))
    assert decontaminate.find_leaks(docs, bench).count() == 0


def test_leaks_made_of_common_words(spark):
    """Words that most passages have weigh nothing, so the latent vectors are empty here."""
    item = prose(19, 12)
    docs = table(spark, [f"{prose(20, 30)} {item} {prose(21, 30)}", prose(22, 60)])
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.shared) for r in decontaminate.find_leaks(docs, bench).collect()] == [(0, 7, 1.0)]


def test_latent_basis_comes_from_all_documents(spark):
    """One document of a large table repeats a word of the item so often that it decides the basis."""
    words = prose(23, 8).split()
    items = decontaminate.Items.of([{"item_id": 1, "text": " ".join(words), "answer": None}])
    again = int(items.words[0][0])
    for place in (5, 17_000, 40_000):
        text = F.when(F.col("id") == place, F.lit(f"{words[0]} " * 2400)).otherwise("nothing")
        docs = spark.range(40_001).select(F.col("id").alias("doc_id"), text.alias("text"))
        basis = decontaminate.latent_basis(docs, items, np.ones(8), 1)
        assert abs(basis[again, 0]) > 0.99


def test_texts_are_cut_into_known_words_once(spark):
    """Many small files of texts become few tasks for the latent search, each of which sends on a whole matrix."""
    item = prose(70, 30)
    docs = table(spark, [f"{prose(71 + k, 60)} {item}" for k in range(40)] + ODD).repartition(40)
    items = decontaminate.Items.of([{"item_id": 1, "text": item, "answer": None}])
    words = decontaminate.known_words(docs, items)
    assert words.rdd.getNumPartitions() < 20 and decontaminate.known_words(words, items) is words
    counts, total = decontaminate.term_counts(words, items)
    assert counts.min() >= 40 and total >= 40 * 4
    assert sorted(decontaminate.term_counts(docs, items)[0]) == sorted(counts)


def test_mix_meets_targets(spark):
    docs = table(spark, [prose(k, 5 + k % 30) for k in range(300)] + ODD)
    plan = curriculum.plan(docs).collect()
    assert len(plan) == 308 and all(r.taken == r.copies * r["size"] and r.copies <= 3 and len(r.positions) == r.copies for r in plan)
    for source in {r.source for r in plan}:
        mine = [r for r in plan if r.source == source]
        largest = max(r["size"] for r in mine)
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= largest
    assert curriculum.mix(docs).count() == sum(r.copies for r in plan)


def test_empty_table(spark):
    docs = table(spark, ["a"]).where("doc_id < 0")
    for run in (personal_data.find_personal_data, secret_scan.find_secrets, host_rules.judge, near_copies.find_classes, repeated_passages.find_repeats, curriculum.plan):
        assert run(docs).count() == 0, run


@pytest.mark.parametrize("table_name", ["quality", "toxic"])
def test_held_out_accuracy(spark, sf001, table_name):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    module, least, limit = (compression_quality, 0.5, 0.95) if table_name == "quality" else (toxicity, 0.3, 0.85)
    scored = module.score(docs, module.train(docs, labels)).join(labels, "doc_id")
    folds = (3, 1) if table_name == "quality" else (4, 2)
    held = scored.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds[0] == folds[1])
    right = held.agg(F.avg(((F.col("score") >= least).cast("int") == F.col(table_name)).cast("double"))).first()[0]
    assert right >= limit
