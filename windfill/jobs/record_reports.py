"""Reports that turn the feeds' publications into records: the unlock calendar, the revision
history of unlocks, and who held which post on a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windfill.datasets import SHARE_FLOAT
from windfill.functions.dates import parse_date
from windfill.jobs.defaults import RANGE_END
from windfill.operators.dedup import keep_last
from windfill.sources.tables import read_table

FEED_ORDER = ["published_at", "pub_seq"]


def _without_spaces(col: str, brackets: bool = False) -> Column:
    """Text without ordinary and full-width spaces; with ``brackets``, full-width round brackets
    become ordinary ones."""
    return F.translate(col, "（）　 ", "()") if brackets else F.translate(col, "　 ", "")


def _unlock_records(spark: SparkSession, folder: str) -> DataFrame:
    """Unlocks with a valid date as last published, once per record; ``holder`` is the holder's name as
    it stands there, without spaces."""
    feed = read_table(spark, folder, "unlock_feed").where(parse_date("float_date").isNotNull())
    feed = feed.withColumns({
        "ts_code": F.upper("ts_code"), "holder_name": _without_spaces("holder_name", brackets=True), "holder": _without_spaces("holder_name"),
    })
    return keep_last(feed, SHARE_FLOAT.keys, FEED_ORDER)


def unlock_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Shares that come free per security and day, with the security's name and industry.

    Corrections replace what they correct, also when the code's case or the holder's spacing or
    brackets differ. Unlocks without a valid date are left out; securities missing from the list stay.
    """
    per_day = _unlock_records(spark, folder).groupBy("ts_code", parse_date("float_date").alias("float_date")).agg(
        F.count("*").alias("records"), F.sum("float_share").alias("float_share"), F.sum("float_ratio").alias("float_ratio")
    )
    listed = read_table(spark, folder, "security_list").groupBy(F.upper("ts_code").alias("ts_code")).agg(
        F.max_by(F.struct("name", "industry"), "resp_row").alias("security")
    )
    return per_day.join(listed, "ts_code", "left").select(
        "ts_code", "float_date", "security.name", "security.industry", "records", "float_share", "float_ratio"
    )


def unlock_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every unlock record with the time it was valid, so that the table can be
    read as of any moment. Republishing the same amounts opens no version. All steps share one
    shuffle by record."""
    record = Window.partitionBy(*SHARE_FLOAT.keys)
    published = record.orderBy(*FEED_ORDER)
    rows = read_table(spark, folder, "unlock_feed").withColumn("later", F.lead("published_at").over(published))
    rows = rows.where(~F.col("published_at").eqNullSafe(F.col("later")) | F.col("later").isNull())
    same = F.lit(True)
    for amount in ("float_share", "float_ratio"):
        same = same & F.col(amount).eqNullSafe(F.lag(amount).over(published))
    opening = rows.withColumn("opens", (F.row_number().over(published) == 1) | ~same).where("opens")
    return opening.select(
        *SHARE_FLOAT.keys, F.row_number().over(published).cast("long").alias("version"), "float_share", "float_ratio",
        F.col("published_at").alias("valid_from"), F.lead("published_at").over(published).alias("valid_to"),
    )


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every post with its end. A departure is published as another row of the post with its end date;
    the last end date published counts, and rows without one don't reopen the post."""
    end = parse_date("end_date")
    feed = read_table(spark, folder, "appointment_feed").select(
        "ts_code", _without_spaces("name").alias("name"), "title", parse_date("begin_date").alias("begin_date"),
        end.alias("end_date"), F.when(end.isNotNull(), F.struct(*FEED_ORDER)).alias("announced"),
    )
    known = feed.where(F.col("name").isNotNull() & F.col("title").isNotNull() & F.col("begin_date").isNotNull())
    return known.groupBy("ts_code", "name", "title", "begin_date").agg(F.max_by("end_date", "announced").alias("end_date"))


def _held(day: Column) -> Column:
    return (F.col("begin_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") >= day))


def officers_in_post(spark: SparkSession, folder: str, day: dt.date = RANGE_END) -> DataFrame:
    """Posts held on ``day``."""
    return _posts(spark, folder).where(_held(F.lit(day)))


def insider_unlocks(spark: SparkSession, folder: str) -> DataFrame:
    """Shares that come free for people who hold a post at the company on the unlock day, with the number
    of their titles there. A person is known by name; spaces don't matter."""
    person = ["ts_code", "float_date", "name"]
    unlocks = _unlock_records(spark, folder).groupBy("ts_code", parse_date("float_date").alias("float_date"), F.col("holder").alias("name")).agg(
        F.count("*").alias("records"), F.sum("float_share").alias("float_share"), F.sum("float_ratio").alias("float_ratio")
    )
    posts = _posts(spark, folder).withColumn("ts_code", F.upper("ts_code"))
    titles = unlocks.select(*person).join(posts, ["ts_code", "name"]).where(_held(F.col("float_date"))).groupBy(*person).agg(
        F.count_distinct("title").alias("titles")
    )
    return unlocks.join(titles, person).select(*person, "titles", "records", "float_share", "float_ratio")
