"""Where a pattern matches in a text, as column expressions: code points, end exclusive.

Patterns use possessive quantifiers, so that a long run of matching text takes neither quadratic
time nor a deep stack."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,stop:int,value:string>"


def find(text: Column, pattern: str, valid: Callable[[Column], Column] | None = None) -> Column:
    """The leftmost non-overlapping matches as an array of (start, stop, value), without those
    that fail ``valid``. The pieces between matches give the positions: built-in functions return
    matched text but not where it was."""
    empty = F.array().cast(f"array<{SPAN}>")
    pairs = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")),
    )

    def step(seen: Column, pair: Column) -> Column:
        start = seen["at"] + pair["gap"]
        value = pair["value"]
        span = F.struct(start.alias("start"), (start + F.length(value)).alias("stop"), value.alias("value"))
        fits = value.isNotNull() if valid is None else F.when(value.isNull(), False).otherwise(valid(value))
        return F.struct(
            (start + F.coalesce(F.length(value), F.lit(0))).alias("at"),
            F.when(fits, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).cast(f"array<{SPAN}>").alias("spans"),
        )

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    found = F.aggregate(pairs, start, step, lambda seen: seen["spans"])
    return F.when(text.rlike(pattern), found).otherwise(empty)


def joined(spans: Column, kind: Callable[[Column], Column]) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["stop"])), ",")


def replace(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with every span replaced by ``mark``; spans come by start, overlapping ones go together."""
    parts = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda seen, s: F.struct(
            F.greatest(seen["at"], s["stop"]).alias("at"),
            F.when(s["start"] >= seen["at"], F.concat(seen["parts"], F.array(F.substr(text, seen["at"] + 1, s["start"] - seen["at"]), F.lit(mark))))
            .otherwise(seen["parts"]).alias("parts"),
        ),
        lambda seen: F.concat(F.array_join(seen["parts"], ""), F.substr(text, seen["at"] + 1)),
    )
    return F.when(F.size(spans) > 0, parts).otherwise(text)
