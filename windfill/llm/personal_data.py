"""Personal data in text: e-mail addresses, IP addresses, payment cards and phone numbers by their
form, and further identifiers by the words that introduce them.

The second part learns by bootstrapping. Known identifiers are the seeds. The words before them
are patterns ("reach me at"); a pattern counts for as much as the share of its occurrences anywhere
in the corpus that lead to a known identifier. Good patterns make what else they introduce known,
and that in turn scores more patterns. Everything runs as joins and aggregations over a small
table of mentions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windfill.llm.spans import SPAN, find, joined
from windfill.llm.text import text_of
from windfill.operators.joins import broadcast_if_small
from windfill.session import new_dir
from windfill.sources.tables import stage, table_path

KINDS = ("email", "ip", "card", "phone")
FOUND = "context"

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+"
# Whole runs of 13 to 19 digits with single spaces or hyphens between them.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# An identifier by its looks: a short prefix at most, then six or more letters and digits.
IDENTIFIER = r"(?<![^\s\"'=:(\[<])[A-Za-z]{0,3}+[0-9](?:[-./]?[0-9A-Za-z]){5,}+"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check sum: every second digit from the right counts double."""
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0),
        lambda acc, i: acc + F.when(i % 2 == 1, F.substr(digits, i, F.lit(1)).cast("int"))
        .otherwise(F.substr(F.lit("0246813579"), F.substr(digits, i, F.lit(1)).cast("int") + 1, F.lit(1)).cast("int")),
    )
    return total % 10 == 0


def _base(text: Column) -> dict[str, Column]:
    n_digits = lambda v: F.length(F.regexp_replace(v, "[^0-9]", ""))
    return {
        "email": F.when(text.contains("@"), find(text, EMAIL)).otherwise(F.array().cast(f"array<{SPAN}>")),
        "ip": find(text, IP, lambda v: v.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
        "card": find(text, CARD, _luhn),
        "phone": F.when(text.contains("+"), find(text, PHONE, lambda v: n_digits(v).between(9, 15))).otherwise(F.array().cast(f"array<{SPAN}>")),
    }


def _known(mentions: DataFrame, totals: DataFrame, rounds: int, least: float, support: int) -> DataFrame:
    """Cues worth trusting: each round scores the cues by the known values they lead to, then the
    values by their best cue."""
    edges = mentions.groupBy("cue", "value").agg(F.count("*").alias("n"), F.max("seed").alias("seed"))
    edges = stage(edges.join(totals, "cue"), new_dir(mentions.sparkSession, "cue-edges"))
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for turn in range(rounds):
        cues = scored.groupBy("cue").agg(
            (F.sum(F.col("n") * F.col("score")) / F.max("total")).alias("trust"), F.count_if(F.col("score") > 0).alias("values")
        ).where((F.col("trust") >= least) & (F.col("values") >= support))
        cues = stage(cues.select("cue", "trust"), new_dir(mentions.sparkSession, "cues"))
        if turn < rounds - 1:
            best = edges.join(cues, "cue").groupBy("value").agg(F.max("trust").alias("best"))
            scored = edges.join(best, "value", "left").withColumn(
                "score", F.greatest(F.col("seed").cast("double"), F.coalesce("best", F.lit(0.0)))
            ).drop("best")
    return cues


def find_personal_data(docs: DataFrame, rounds: int = 3, least: float = 0.5, support: int = 3) -> DataFrame:
    """Spans of personal data of every document: an array per kind in ``KINDS``, and ``context``
    for identifiers that only their introduction gives away.

    A cue is the two words before a value. It is trusted when at least ``least`` of its occurrences
    in all texts lead to known values, and at least ``support`` different ones. Null text is empty,
    an empty table gives an empty result, and rows that repeat a ``doc_id`` get the same found spans.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    found = text_of(docs).select("doc_id", text.alias("text"))
    found = found.select("doc_id", "text", *[c.alias(k) for k, c in _base(F.col("text")).items()])
    base = F.concat(*KINDS)
    looks = F.filter(find(F.col("text"), IDENTIFIER), lambda s: ~F.exists(base, lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"])))
    marked = F.concat(
        F.transform(base, lambda s: F.struct(s.alias("span"), F.lit(1).alias("seed"))),
        F.transform(looks, lambda s: F.struct(s.alias("span"), F.lit(0).alias("seed"))),
    )
    cue = lambda m: F.lower(F.regexp_extract(
        F.substr(F.col("text"), F.greatest(m["span"]["start"] - 59, F.lit(1)), F.least(m["span"]["start"], F.lit(60))), r"(\S+\s+\S+)\s*$", 1
    ))
    found = found.select("doc_id", *KINDS, F.transform(marked, lambda m: F.struct(cue(m).alias("cue"), m["seed"].alias("seed"), m["span"].alias("span"))).alias("mentions"))
    found = stage(found, new_dir(spark, "personal-data"))

    mentions = found.select("doc_id", F.explode("mentions").alias("m")).select(
        "doc_id", F.regexp_replace("m.cue", r"\s+", " ").alias("cue"), "m.seed", "m.span", F.col("m.span.value").alias("value")
    ).where("cue <> ''")
    # Only cues that introduce several values can ever be trusted; few do, so the corpus is
    # counted for those alone.
    often = mentions.groupBy("cue", "value").count().groupBy("cue").count().where(F.col("count") >= support).select("cue")
    often = stage(often, new_dir(spark, "frequent-cues"))
    word = F.split(F.lower(F.trim(F.regexp_replace(text, r"[\s\x0B]+", " "))), " ")
    pairs = docs.select(word.alias("w")).select(
        F.explode(F.zip_with("w", F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))).alias("cue")
    )
    totals = pairs.join(broadcast_if_small(often), "cue", "left_semi").groupBy("cue").agg(F.count("*").alias("total"))
    cues = _known(mentions, totals, rounds, least, support)
    extra = mentions.where("seed = 0").join(broadcast_if_small(cues), "cue", "left_semi")
    extra = extra.groupBy("doc_id").agg(F.array_sort(F.collect_set("span")).alias(FOUND))
    return found.join(extra, "doc_id", "left").select(
        "doc_id", *KINDS, F.coalesce(FOUND, F.array().cast(f"array<{SPAN}>")).alias(FOUND)
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the spans of personal data for every row of ``documents``."""
    found = find_personal_data(spark.read.parquet(table_path(folder, "documents")))
    texts = [F.when(F.size(k) > 0, joined(F.col(k), lambda s, k=k: F.lit(k))) for k in (*KINDS, FOUND)]
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.concat_ws(",", *texts[:-1]), 256).alias("base_sha256"), F.concat_ws(",", *texts).alias("spans"),
        F.size(FOUND).cast("long").alias("n_context"),
    )
