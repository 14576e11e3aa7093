"""Stream ingestion and consolidation equal the batch result for any batching and restarts."""

import os

from tests.conftest import sql_rows, rows_of
from tests.helpers import feed, manifest, unlock
from windfill.datasets import SHARE_FLOAT, UNLOCK_FEED
from windfill.jobs import oracle_sql as q
from windfill.session import new_dir
from windfill.sources.store import Store
from windfill.streaming.consolidate import current, merge_batch, stream_consolidate


def split_feed(spark, folder, out, parts, reverse=False):
    """The unlock feed cut into ``parts`` single Parquet files by publication sequence."""
    feed = spark.read.schema(UNLOCK_FEED).parquet(f"{folder}/unlock_feed.parquet")
    n = feed.count()
    step = n // parts + 1
    ordered = feed.orderBy("pub_seq").collect()
    names = []
    for i in range(parts):
        chunk = ordered[i * step:(i + 1) * step]
        if not chunk:
            continue
        tmp = f"{out}/chunk-{i}"
        spark.createDataFrame(chunk, UNLOCK_FEED).coalesce(1).write.parquet(tmp)
        part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
        name = f"{out}/part-{(parts - i) if reverse else i:03d}.parquet"
        os.rename(f"{tmp}/{part}", name)
        names.append(name)
    return names


def test_stream_consolidate_out_of_order_equals_keep_last(spark, sf0001):
    root = new_dir(spark, "streamc")
    src = f"{root}/src"
    os.makedirs(src)
    names = split_feed(spark, sf0001, f"{root}/staging", 4, reverse=True)
    store = Store(spark, f"{root}/store")
    ck = f"{root}/checkpoint"
    for name in reversed(names):
        os.rename(name, f"{src}/{os.path.basename(name)}")
        stream_consolidate(spark, src, UNLOCK_FEED, SHARE_FLOAT, store, ck, max_files_per_trigger=1)
    got = current(store, SHARE_FLOAT, UNLOCK_FEED).select(
        "ts_code", "float_date", "holder_name", "share_type", "ann_date", "float_share", "float_ratio", "published_at", "pub_seq",
    )
    assert rows_of(got) == sql_rows(sf0001, q.STREAM_CONSOLIDATE_SHARE_FLOAT_SQL)


def test_stream_continues_an_existing_table(spark):
    """What a table held stays unless the feed has its key, and a replayed batch changes nothing."""
    root = new_dir(spark, "continue")
    store = Store(spark, f"{root}/store")
    old = feed(spark, [unlock(1, "20240102", holder="stays"), unlock(2, "20240102", holder="corrected")])
    store.replace_curated("share_float", old.drop("pub_seq", "published_at"))
    first = feed(spark, [unlock(3, "20240102", holder="corrected", share=7.0), unlock(4, "2024-01-02", holder="no date")])
    merge_batch(store, SHARE_FLOAT, first, 0, "a")
    merge_batch(store, SHARE_FLOAT, feed(spark, [unlock(5, "20240103", holder="another stream")]), 0, "b")
    version = store.curated_version("share_float")
    merge_batch(store, SHARE_FLOAT, first, 0, "a")
    assert store.curated_version("share_float") == version
    got = {(r["holder_name"], r["float_share"], r["pub_seq"]) for r in current(store, SHARE_FLOAT, UNLOCK_FEED).collect()}
    assert got == {("stays", 1.0, None), ("corrected", 7.0, 3), ("another stream", 1.0, 5)}
