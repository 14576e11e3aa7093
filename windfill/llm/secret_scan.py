"""Secrets in text by rules, through a trigram index: a rule's regular expression is turned into the
trigrams that any match must contain, documents are looked up by them, and only those found are
matched in full. A rule without mandatory trigrams is matched against every document."""

from __future__ import annotations

from functools import reduce
from re import _constants as sre
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windfill.llm.spans import SPAN, find, joined, replace
from windfill.llm.text import free_names
from windfill.operators.joins import broadcast_if_small
from windfill.session import new_dir
from windfill.sources.tables import stage, table_path

BASE = ("assign", "access", "hex")
# A private key runs to its END line. Without one it takes the lines of base64 after the BEGIN line, the
# last of which may be short. In source code, line breaks may be escaped and lines quoted.
_BREAK = r"(?:\s|\\[nr]|[\\\"'+,])++"
_KEY_LINES = rf"(?:{_BREAK}[A-Za-z][A-Za-z0-9-]*+:[^\n\\]*+)*+(?:{_BREAK}[A-Za-z0-9+/=]{{16,}}+)++(?:{_BREAK}[A-Za-z0-9+/=]++(?=[\x20\t\r]*+(?:[\n\\\"']|$)))?+"
_KEY_BODY = rf"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{{0,20}}PRIVATE KEY-----|{_KEY_LINES})?+"
# Rules in order of rank: the first three are the base kinds, the others known key formats.
RULES = {
    "assign": r"(?i:(?:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]+",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}",
    "github": r"gh[pousr]_[A-Za-z0-9]{36,}",
    "slack": r"xox[abprs]-[A-Za-z0-9-]{10,}",
    "google": r"AIza[A-Za-z0-9_-]{35}",
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----" + _KEY_BODY,
}
# What a match must also satisfy. A failing match still uses up its text.
_VALUE = r"(?i)^[a-z_]+[\"']?\x20*[:=]\x20*[\"']?[a-z0-9+/_.=-]{8,}$"
_ONE_RUN = 20


def literals(pattern: str) -> list[list[str]]:
    """The alternatives of a pattern, each as the literal texts (in lower case) that a match
    contains. Alternatives multiply while they are few; parts that vary end a literal."""
    def walk(items) -> list[list[str]]:
        ways = [[""]]
        for op, value in items:
            if op is sre.LITERAL:
                ways = [[*w[:-1], w[-1] + chr(value).lower()] for w in ways]
            elif op is sre.SUBPATTERN:
                ways = join(ways, walk(value[3]))
            elif op is sre.BRANCH:
                ways = join(ways, [w for branch in value[1] for w in walk(branch)])
            elif op is sre.MAX_REPEAT and value[:2] == (0, 1) and len(value[2]) == 1 and value[2][0][0] is sre.LITERAL:
                ways = join(ways, [[""], *walk(value[2])])
            elif op not in (sre.ASSERT, sre.ASSERT_NOT, sre.AT):
                ways = [[*w, ""] for w in ways]
        return ways

    def join(left: list[list[str]], right: list[list[str]]) -> list[list[str]]:
        if len(left) * len(right) > _ONE_RUN:
            return [[*w, ""] for w in left]
        return [[*a[:-1], a[-1] + b[0], *b[1:]] for a in left for b in right]

    return walk(_parser.parse(pattern))


def trigram_query(pattern: str) -> list[list[str]] | None:
    """Any of these sets of trigrams must occur whole in a text that matches; None: no such rule."""
    ways = [sorted({run[i : i + 3] for run in way for i in range(len(run) - 2)}) for way in literals(pattern)]
    return ways if all(ways) else None


def candidates(docs: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``doc_id`` and the rules whose trigram query it satisfies, from posting lists of the
    trigrams that the rules ask for."""
    spark = docs.sparkSession
    queries = {name: q for name, p in rules.items() if (q := trigram_query(p))}
    terms = [(name, k, t, len(way)) for name, q in queries.items() for k, way in enumerate(q) for t in way]
    grams = sorted({t for _, _, t, _ in terms})
    low = docs.select("doc_id", F.lower("text").alias("low"))
    present = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in grams]))
    postings = low.select("doc_id", F.explode(present).alias("trigram"))
    asked = spark.createDataFrame(terms, "rule string, way int, trigram string, need int")
    return (
        postings.join(F.broadcast(asked), "trigram")
        .groupBy("doc_id", "rule", "way").agg(F.count_distinct("trigram").alias("n"), F.first("need").alias("need"))
        .where("n = need").groupBy("doc_id").agg(F.collect_set("rule").alias("rules"))
    )


def find_secrets(docs: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """All columns of ``docs`` with ``secret_spans`` added: (start, stop, value, rule), by start and
    then by the rules' order. Positions are code points, end exclusive. Null text has none; an
    empty table gives an empty result; rows that repeat a ``doc_id`` are matched each on its own.
    """
    rules = rules or RULES
    hits = stage(candidates(docs, rules), new_dir(docs.sparkSession, "secret-candidates"))
    hit_id, hit_rules = free_names(docs, "hit_id", "hit_rules")
    hits = hits.select(F.col("doc_id").alias(hit_id), F.col("rules").alias(hit_rules))
    text = F.coalesce(docs["text"], F.lit(""))

    def ranked(rank: int, name: str) -> Column:
        check = (lambda v: v.rlike(_VALUE)) if name == "assign" else None
        found = find(text, rules[name], check)
        if trigram_query(rules[name]):
            found = F.when(F.array_contains(hit_rules, name), found).otherwise(F.array().cast(f"array<{SPAN}>"))
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["stop"].alias("stop"), s["value"].alias("value"), F.lit(name).alias("rule")))

    spans = F.array_sort(F.concat(*[ranked(i, n) for i, n in enumerate(rules)]))
    joined_docs = docs.join(broadcast_if_small(hits), docs["doc_id"] == F.col(hit_id), "left")
    return joined_docs.select(*[docs[f"`{c}`"] for c in docs.columns if c != "secret_spans"], spans.alias("secret_spans"))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same documents with every secret replaced by ``mark``, ``n_chars`` following the text.
    Overlapping spans are replaced together. Documents without secrets stay as they are."""
    found = find_secrets(docs)
    spans = F.col("secret_spans")
    out = found.withColumn("text", replace(F.col("text"), spans, mark))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return out.select(*[f"`{c}`" for c in docs.columns])


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the spans of secrets for every row of ``documents``."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    found = find_secrets(docs)
    base = F.filter("secret_spans", lambda s: s["rank"] < len(BASE))
    rule = lambda s: s["rule"]

    def count(kind: str) -> Column:
        return F.size(F.filter("secret_spans", lambda s: s["rule"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE), F.sha2(joined(base, rule), 256).alias("base_sha256"), joined(F.col("secret_spans"), rule).alias("spans"))
