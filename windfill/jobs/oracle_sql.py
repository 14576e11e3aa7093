"""Reference SQL (DuckDB dialect) stating what the named reports return, over views named as
the source tables. Tests run each statement next to the Spark job and compare the results."""

from __future__ import annotations


def valid_date(col: str) -> str:
    """SQL for the DATE of valid yyyyMMdd text, else NULL."""
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') THEN try_strptime({col}, '%Y%m%d')::DATE END)"


MANIFEST_CTE = """
m AS (SELECT DISTINCT * FROM fetch_log),
live AS (
  SELECT * FROM m WHERE status IN ('landed', 'split')
  QUALIFY row_number() OVER (PARTITION BY dataset, window_start, window_end
                             ORDER BY finished_at DESC, run_id DESC, status DESC) = 1),
ll AS (SELECT * FROM live WHERE status = 'landed')
"""

LIVE_WINDOWS_SQL = f"""WITH {MANIFEST_CTE}
SELECT dataset, window_start, window_end, run_id, status,
       CASE WHEN status = 'landed' THEN rows END AS rows, finished_at
FROM live"""

RUN_SUMMARY_SQL = """
SELECT dataset, run_id,
       count(*) FILTER (WHERE status IN ('landed', 'skipped'))::BIGINT AS windows,
       coalesce(sum(rows) FILTER (WHERE status = 'landed'), 0)::BIGINT AS rows,
       count(*) FILTER (WHERE status = 'landed')::BIGINT AS files
FROM (SELECT DISTINCT * FROM fetch_log) GROUP BY dataset, run_id"""

RUNNING_PROGRESS_CTE = """
prog AS (
  SELECT dataset, run_id, window_start, window_end, status, finished_at,
    sum(CASE WHEN status IN ('landed', 'skipped') THEN 1 ELSE 0 END) OVER w::BIGINT AS cum_windows,
    sum(CASE WHEN status = 'landed' THEN coalesce(rows, 0) ELSE 0 END) OVER w::BIGINT AS cum_rows,
    sum(CASE WHEN status = 'landed' THEN 1 ELSE 0 END) OVER w::BIGINT AS cum_files
  FROM m
  WINDOW w AS (PARTITION BY dataset, run_id ORDER BY finished_at, window_start, window_end, status
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

RUNNING_PROGRESS_SQL = f"""WITH {MANIFEST_CTE}, {RUNNING_PROGRESS_CTE}
SELECT dataset, run_id, window_start, window_end, status, cum_windows, cum_rows, cum_files FROM prog"""

CHECKPOINT_STATE_SQL = f"""WITH {MANIFEST_CTE}, {RUNNING_PROGRESS_CTE},
last AS (
  SELECT * FROM m WHERE status IN ('landed', 'split')
  QUALIFY row_number() OVER (PARTITION BY dataset
          ORDER BY finished_at DESC, run_id DESC, window_start DESC, window_end DESC) = 1)
SELECT l.dataset, l.window_end AS last_end_date, l.run_id, p.cum_windows AS windows, p.cum_rows AS rows
FROM last l JOIN prog p USING (dataset, run_id, window_start, window_end, status, finished_at)"""

FAILED_WINDOWS_SQL = f"""WITH {MANIFEST_CTE},
f AS (SELECT * FROM m WHERE status = 'failed'
      QUALIFY row_number() OVER (PARTITION BY dataset, window_start, window_end
                                 ORDER BY finished_at DESC, run_id DESC) = 1)
SELECT dataset, window_start, window_end, run_id, finished_at FROM f
WHERE NOT EXISTS (SELECT 1 FROM m w WHERE w.status IN ('landed', 'split') AND w.dataset = f.dataset
                  AND w.window_start = f.window_start AND w.window_end = f.window_end
                  AND w.finished_at > f.finished_at)"""

COVERAGE_GAPS_SQL = f"""WITH {MANIFEST_CTE},
ends AS (SELECT dataset, max(window_end) AS e FROM ll GROUP BY dataset),
days AS (SELECT dataset, unnest(generate_series(DATE '2019-01-01', e, INTERVAL 1 DAY))::DATE AS d
         FROM ends WHERE e >= DATE '2019-01-01'),
unc AS (SELECT * FROM days WHERE NOT EXISTS (
          SELECT 1 FROM ll WHERE ll.dataset = days.dataset AND days.d BETWEEN ll.window_start AND ll.window_end)),
g AS (SELECT dataset, d, d - (row_number() OVER (PARTITION BY dataset ORDER BY d))::INTEGER AS grp FROM unc)
SELECT dataset, min(d) AS gap_start, max(d) AS gap_end, count(*)::BIGINT AS days FROM g GROUP BY dataset, grp"""

WINDOW_OVERLAPS_SQL = f"""WITH {MANIFEST_CTE}
SELECT a.dataset, a.window_start AS a_start, a.window_end AS a_end, b.window_start AS b_start,
       b.window_end AS b_end,
       (least(a.window_end, b.window_end) - greatest(a.window_start, b.window_start) + 1)::BIGINT AS overlap_days
FROM ll a JOIN ll b ON a.dataset = b.dataset
  AND (a.window_start < b.window_start OR (a.window_start = b.window_start AND a.window_end < b.window_end))
  AND a.window_start <= b.window_end AND b.window_start <= a.window_end"""

TRUNCATION_AUDIT_SQL = """
SELECT DISTINCT dataset, run_id, window_start, window_end, raw_rows FROM fetch_log
WHERE status = 'landed' AND dataset = 'share_float' AND raw_rows >= 5500"""

SPLIT_REQUESTS_SQL = f"""WITH {MANIFEST_CTE},
s AS (SELECT dataset, window_start AS parent_start, window_end AS parent_end,
             unnest(generate_series(window_start, window_end, INTERVAL 1 DAY))::DATE AS day
      FROM live WHERE status = 'split')
SELECT * FROM s WHERE NOT EXISTS (
  SELECT 1 FROM ll WHERE ll.dataset = s.dataset AND ll.window_start = s.day AND ll.window_end = s.day)"""

RAW_WINDOWS_CTE = """
raw AS (SELECT 'share_float' AS dataset, run_id, window_start, window_end FROM landed_unlocks
        UNION ALL
        SELECT 'stk_managers', run_id, window_start, window_end FROM landed_appointments),
orph AS (SELECT dataset, run_id, window_start, window_end, count(*)::BIGINT AS n_rows FROM raw r
         WHERE NOT EXISTS (SELECT 1 FROM fetch_log f WHERE f.status = 'landed' AND f.dataset = r.dataset
                           AND f.run_id = r.run_id AND f.window_start = r.window_start
                           AND f.window_end = r.window_end)
         GROUP BY ALL)
"""

ORPHAN_ROWS_SQL = f"WITH {RAW_WINDOWS_CTE} SELECT * FROM orph"


def _late(dataset: str, feed: str, col: str) -> str:
    return f"""
  SELECT l.dataset, l.window_start, l.window_end, l.run_id, l.finished_at, count(*)::BIGINT AS late_rows
  FROM ll l JOIN (SELECT published_at, {valid_date(col)} AS d FROM {feed}) u
    ON u.d BETWEEN l.window_start AND l.window_end AND u.published_at > l.finished_at
  WHERE l.dataset = '{dataset}' GROUP BY ALL"""


STALE_WINDOWS_SQL = f"""WITH {MANIFEST_CTE}, late AS ({_late('share_float', 'unlock_feed', 'float_date')})
SELECT window_start, window_end, run_id, finished_at, late_rows FROM late"""

REPAIR_PLAN_SQL = f"""WITH {MANIFEST_CTE}, {RAW_WINDOWS_CTE},
f AS (SELECT * FROM m WHERE status = 'failed'
      QUALIFY row_number() OVER (PARTITION BY dataset, window_start, window_end
                                 ORDER BY finished_at DESC, run_id DESC) = 1),
late AS ({_late('share_float', 'unlock_feed', 'float_date')}
  UNION ALL {_late('stk_managers', 'appointment_feed', 'ann_date')})
SELECT dataset, window_start, window_end, 'failed' AS reason FROM f
WHERE NOT EXISTS (SELECT 1 FROM m w WHERE w.status IN ('landed', 'split') AND w.dataset = f.dataset
                  AND w.window_start = f.window_start AND w.window_end = f.window_end
                  AND w.finished_at > f.finished_at)
UNION
SELECT dataset, window_start, window_end, 'orphan' FROM orph o
WHERE NOT EXISTS (SELECT 1 FROM live WHERE live.dataset = o.dataset AND live.window_start = o.window_start
                  AND live.window_end = o.window_end)
UNION
SELECT dataset, window_start, window_end, 'late' FROM late"""

RUN_RANGES_CTE = """
rr AS (SELECT dataset, run_id, min(window_start) AS s, max(window_end) AS e FROM fetch_log GROUP BY ALL)
"""

DAY_WINDOWS_SQL = f"""WITH {RUN_RANGES_CTE}
SELECT dataset, run_id, d AS window_start, d AS window_end FROM (
  SELECT dataset, run_id, unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE AS d FROM rr WHERE s <= e)"""

WEEK_WINDOWS_SQL = f"""WITH {RUN_RANGES_CTE}
SELECT dataset, run_id, w AS window_start, least(w + 6, e) AS window_end FROM (
  SELECT dataset, run_id, e, unnest(generate_series(s, e, INTERVAL 7 DAY))::DATE AS w FROM rr WHERE s <= e)"""

MONTH_WINDOWS_SQL = f"""WITH {RUN_RANGES_CTE}
SELECT dataset, run_id, greatest(mo, s) AS window_start, least(last_day(mo), e) AS window_end FROM (
  SELECT dataset, run_id, s, e, unnest(generate_series(date_trunc('month', s), e, INTERVAL 1 MONTH))::DATE AS mo
  FROM rr WHERE s <= e)"""

PLAN_CTE = """
plan AS (
  SELECT 'share_float' AS dataset, w::DATE AS window_start, least(w + INTERVAL 6 DAY, DATE '2024-12-31')::DATE AS window_end
  FROM generate_series(DATE '2019-01-01', DATE '2024-12-31', INTERVAL 7 DAY) t(w)
  UNION ALL
  SELECT 'stk_managers', greatest(mo, DATE '2019-01-01')::DATE, least(last_day(mo), DATE '2024-12-31')::DATE
  FROM generate_series(DATE '2019-01-01', DATE '2024-12-31', INTERVAL 1 MONTH) t(mo))
"""

PENDING_WINDOWS_SQL = f"""WITH {PLAN_CTE}
SELECT * FROM plan p WHERE NOT EXISTS (
  SELECT 1 FROM fetch_log f WHERE f.status IN ('landed', 'split') AND f.dataset = p.dataset
    AND f.window_start = p.window_start AND f.window_end = p.window_end)"""

UNLOCK_KEY = "ts_code, float_date, holder_name, share_type, ann_date"
MANAGER_KEY = "ts_code, ann_date, name, title, begin_date, end_date"

DEDUP_KEEP_LAST_SQL = f"""
SELECT * FROM unlock_feed
QUALIFY row_number() OVER (PARTITION BY {UNLOCK_KEY} ORDER BY published_at DESC, pub_seq DESC) = 1"""

DEDUP_KEEP_LAST_MANAGERS_SQL = f"""
SELECT * FROM appointment_feed
QUALIFY row_number() OVER (PARTITION BY {MANAGER_KEY} ORDER BY published_at DESC, pub_seq DESC) = 1"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM landed_unlocks"

UNION_BY_NAME_SQL = """
SELECT run_id, window_start, window_end, resp_row, ts_code, ann_date, float_date, holder_name, share_type,
       float_share, float_ratio, NULL::BIGINT AS pub_seq, NULL::TIMESTAMPTZ AS published_at, 1 AS input
FROM landed_unlocks
UNION ALL
SELECT NULL, NULL, NULL, NULL, ts_code, ann_date, float_date, holder_name, share_type, float_share,
       float_ratio, pub_seq, published_at, 2 FROM unlock_feed"""

NORMALIZE_DATES_SQL = f"""
SELECT pub_seq, {valid_date('ann_date')} AS ann_day, {valid_date('float_date')} AS float_day,
       strftime({valid_date('ann_date')}, '%Y%m%d') AS ann_text,
       strftime({valid_date('float_date')}, '%Y%m%d') AS float_text
FROM unlock_feed"""


def _repair(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]{{8}}\\.0') THEN left({col}, 8) ELSE {col} END"


REPAIR_LEGACY_DATES_SQL = f"""
SELECT run_id, window_start, window_end, resp_row, {_repair('ann_date')} AS ann_date,
       {_repair('float_date')} AS float_date FROM landed_unlocks"""


def _reason(col: str) -> str:
    return f"""CASE WHEN {col} = '' THEN 'empty'
       WHEN regexp_full_match({col}, '[0-9]{{8}}\\.0') AND {valid_date(f'left({col}, 8)')} IS NOT NULL THEN 'legacy_float'
       ELSE 'other' END"""


QUARANTINE_BAD_DATES_SQL = f"""
WITH v AS (
  SELECT 'unlock_feed' AS source, pub_seq, 'ann_date' AS column_name, ann_date AS value FROM unlock_feed
  UNION ALL SELECT 'unlock_feed', pub_seq, 'float_date', float_date FROM unlock_feed
  UNION ALL SELECT 'appointment_feed', pub_seq, 'ann_date', ann_date FROM appointment_feed
  UNION ALL SELECT 'appointment_feed', pub_seq, 'begin_date', begin_date FROM appointment_feed
  UNION ALL SELECT 'appointment_feed', pub_seq, 'end_date', end_date FROM appointment_feed)
SELECT source, pub_seq, column_name, value, {_reason('value')} AS reason
FROM v WHERE value IS NOT NULL AND {valid_date('value')} IS NULL"""

FILTER_LIST_STATUS_SQL = "SELECT * FROM security_list WHERE list_status = 'L'"

FILTER_EXCHANGES_SQL = """
SELECT ts_code, exchange, resp_row, (CASE exchange WHEN 'SZSE' THEN 1 WHEN 'SSE' THEN 2 END)::INTEGER AS precedence
FROM company_profiles WHERE exchange IN ('SZSE', 'SSE')"""

FILTER_DATE_RANGE_SQL = f"""
SELECT * FROM unlock_feed WHERE {valid_date('float_date')} BETWEEN DATE '2021-03-01' AND DATE '2021-03-31'"""

PROJECT_FIELDS_SQL = """
SELECT ts_code, float_date, share_type, float_share FROM unlock_feed
QUALIFY row_number() OVER (PARTITION BY ts_code, float_date, share_type ORDER BY published_at DESC, pub_seq DESC) = 1"""

WEEK_GRID_CTE = """
grid AS (SELECT w::DATE AS window_start, least(w + INTERVAL 6 DAY, DATE '2024-12-31')::DATE AS window_end
         FROM generate_series(DATE '2019-01-01', DATE '2024-12-31', INTERVAL 7 DAY) t(w))
"""

WINDOW_COUNTS_SQL = f"""WITH {WEEK_GRID_CTE},
f AS (SELECT *, {valid_date('float_date')} AS d FROM unlock_feed)
SELECT g.window_start, g.window_end, count(f.d)::BIGINT AS raw_rows,
       count(DISTINCT CASE WHEN f.d IS NOT NULL THEN struct_pack(a := f.ts_code, b := f.float_date, c := f.holder_name,
                                                       e := f.share_type, h := f.ann_date) END)::BIGINT AS kept_rows
FROM grid g LEFT JOIN f ON f.d BETWEEN g.window_start AND g.window_end
GROUP BY g.window_start, g.window_end"""

ADAPTIVE_SPLIT_SQL = f"""WITH {WEEK_GRID_CTE},
f AS (SELECT {valid_date('float_date')} AS d FROM unlock_feed),
sized AS (SELECT g.window_start, g.window_end, count(f.d)::BIGINT AS raw_rows
          FROM grid g LEFT JOIN f ON f.d BETWEEN g.window_start AND g.window_end GROUP BY ALL),
hot AS (SELECT * FROM sized WHERE window_start < window_end AND raw_rows >= 5500),
days AS (SELECT window_start AS parent_start, unnest(generate_series(window_start, window_end, INTERVAL 1 DAY))::DATE AS day FROM hot)
SELECT window_start, window_end, raw_rows, NULL::DATE AS parent_start FROM sized
WHERE NOT (window_start < window_end AND raw_rows >= 5500)
UNION ALL
SELECT day, day, (SELECT count(*) FROM f WHERE f.d = days.day)::BIGINT, parent_start FROM days"""

ASSIGN_WINDOWS_SQL = f"""WITH {MANIFEST_CTE}
SELECT u.pub_seq, l.window_start, l.window_end
FROM (SELECT pub_seq, {valid_date('float_date')} AS d FROM unlock_feed) u
JOIN live l ON l.dataset = 'share_float' AND u.d BETWEEN l.window_start AND l.window_end"""

EXCHANGE_CONFLICTS_SQL = """
WITH c AS (SELECT ts_code, list(DISTINCT exchange) AS ex, count(*)::BIGINT AS n_rows FROM company_profiles
           WHERE exchange IN ('SSE', 'SZSE', 'BSE') GROUP BY ts_code HAVING count(DISTINCT exchange) >= 2)
SELECT ts_code,
       list_filter(['SSE', 'SZSE', 'BSE'], lambda x: list_contains(ex, x)) AS exchanges, n_rows,
       list_filter(['SSE', 'SZSE', 'BSE'], lambda x: list_contains(ex, x))[-1] AS winner
FROM c"""

LIVE_ROWS_CTE = f"""{MANIFEST_CTE},
lr AS (SELECT r.*, l.finished_at AS entry_finished_at FROM landed_unlocks r
       JOIN ll l ON l.dataset = 'share_float' AND l.run_id = r.run_id
        AND l.window_start = r.window_start AND l.window_end = r.window_end)
"""

KEY_CONFLICTS_SQL = f"""WITH {LIVE_ROWS_CTE}
SELECT ts_code, float_date, holder_name, share_type, ann_date,
       count(DISTINCT (window_start, window_end))::BIGINT AS n_windows,
       count(DISTINCT struct_pack(s := float_share, r := float_ratio))::BIGINT AS n_payloads
FROM lr GROUP BY ALL HAVING count(DISTINCT struct_pack(s := float_share, r := float_ratio)) > 1"""

CONSOLIDATE_SHARE_FLOAT_SQL = f"""WITH {LIVE_ROWS_CTE}
SELECT ts_code, ann_date, float_date, holder_name, share_type, float_share, float_ratio FROM lr
QUALIFY row_number() OVER (PARTITION BY {UNLOCK_KEY} ORDER BY window_start DESC, window_end DESC, resp_row DESC) = 1"""

CONSOLIDATE_FETCH_ORDER_SQL = f"""WITH {LIVE_ROWS_CTE}
SELECT ts_code, ann_date, float_date, holder_name, share_type, float_share, float_ratio FROM lr
QUALIFY row_number() OVER (PARTITION BY {UNLOCK_KEY}
        ORDER BY entry_finished_at DESC, window_start DESC, window_end DESC, resp_row DESC) = 1"""

CONSOLIDATE_STK_MANAGERS_SQL = f"""WITH {MANIFEST_CTE},
lr AS (SELECT r.* FROM landed_appointments r
       JOIN ll l ON l.dataset = 'stk_managers' AND l.run_id = r.run_id
        AND l.window_start = r.window_start AND l.window_end = r.window_end)
SELECT ts_code, ann_date, name, title, begin_date, end_date, gender FROM lr
QUALIFY row_number() OVER (PARTITION BY {MANAGER_KEY} ORDER BY window_start DESC, window_end DESC, resp_row DESC) = 1"""

SCAN_RAW_SQL = "SELECT * FROM landed_unlocks"
PARQUET_IO_SQL = "SELECT * FROM unlock_feed"
CSV_IO_SQL = "SELECT * FROM company_profiles"

CALL_BUDGET_SQL = f"""WITH {WEEK_GRID_CTE},
f AS (SELECT {valid_date('float_date')} AS d FROM unlock_feed),
sized AS (SELECT g.window_start, g.window_end, count(f.d) AS n
          FROM grid g LEFT JOIN f ON f.d BETWEEN g.window_start AND g.window_end GROUP BY ALL),
c AS (SELECT 'stock_basic' AS dataset, 1::BIGINT AS calls
      UNION ALL SELECT 'stock_company', 3
      UNION ALL SELECT 'stk_managers', count(*) FROM generate_series(DATE '2019-01-01', DATE '2024-12-31', INTERVAL 1 MONTH)
      UNION ALL SELECT 'share_float', count(*) + coalesce(sum(CASE WHEN window_start < window_end AND n >= 5500
                                                  THEN window_end - window_start + 1 END), 0) FROM sized)
SELECT dataset, calls::BIGINT AS calls, calls * 60.0 / 200 AS min_seconds FROM c"""

SECURITY_ROWS_CTE = """
sec AS (SELECT ts_code, symbol, name, area, industry, market, exchange, list_status, list_date, is_hs FROM security_list
        QUALIFY row_number() OVER (PARTITION BY ts_code ORDER BY resp_row DESC) = 1)
"""

INGEST_STOCK_BASIC_SQL = f"WITH {SECURITY_ROWS_CTE} SELECT * FROM sec"

WRITE_SNAPSHOT_SQL = f"""WITH {SECURITY_ROWS_CTE}
SELECT DATE '2024-06-28' AS snapshot_date, * FROM sec
UNION ALL SELECT DATE '2024-06-29', * FROM sec WHERE list_status = 'L'"""

WRITE_CURATED_SQL = f"WITH {SECURITY_ROWS_CTE} SELECT * FROM sec WHERE list_status = 'P'"

INGEST_STOCK_COMPANY_SQL = """
SELECT ts_code, exchange, chairman, manager, secretary, reg_capital, setup_date, province, city, website,
       employees, introduction, main_business, business_scope
FROM company_profiles WHERE exchange IN ('SSE', 'SZSE', 'BSE')
QUALIFY row_number() OVER (PARTITION BY ts_code
        ORDER BY CASE exchange WHEN 'SSE' THEN 1 WHEN 'SZSE' THEN 2 ELSE 3 END DESC, resp_row DESC) = 1"""

WRITE_WINDOWS_SQL = f"""
WITH f AS (SELECT *, {valid_date('float_date')} AS d FROM unlock_feed),
t AS (SELECT *, DATE '2024-01-02' + (7 * ((d - DATE '2024-01-02') // 7))::INTEGER AS ws FROM f
      WHERE d BETWEEN DATE '2024-01-02' AND DATE '2024-12-31')
SELECT ws AS window_start, least(ws + 6, DATE '2024-12-31') AS window_end,
       (row_number() OVER (PARTITION BY ws ORDER BY published_at, pub_seq) - 1)::BIGINT AS resp_row, pub_seq
FROM t"""

STREAM_INGEST_SHARE_FLOAT_SQL = f"""
WITH f AS (SELECT *, {valid_date('float_date')} AS d FROM unlock_feed),
t AS (SELECT *, DATE '2019-01-01' + (7 * ((d - DATE '2019-01-01') // 7))::INTEGER AS ws FROM f
      WHERE d BETWEEN DATE '2019-01-01' AND DATE '2024-12-31')
SELECT ws AS window_start, least(ws + 6, DATE '2024-12-31') AS window_end, pub_seq,
       ts_code, ann_date, float_date, holder_name, share_type, float_share, float_ratio
FROM t QUALIFY row_number() OVER (PARTITION BY ws, {UNLOCK_KEY} ORDER BY published_at DESC, pub_seq DESC) = 1"""

STREAM_INGEST_STK_MANAGERS_SQL = f"""
WITH f AS (SELECT *, {valid_date('ann_date')} AS d FROM appointment_feed),
t AS (SELECT *, greatest(date_trunc('month', d)::DATE, DATE '2019-01-01') AS ws FROM f
      WHERE d BETWEEN DATE '2019-01-01' AND DATE '2024-12-31')
SELECT ws AS window_start, least(last_day(d), DATE '2024-12-31') AS window_end, pub_seq,
       ts_code, ann_date, name, title, begin_date, end_date, gender
FROM t QUALIFY row_number() OVER (PARTITION BY ws, {MANAGER_KEY} ORDER BY published_at DESC, pub_seq DESC) = 1"""

STREAM_CONSOLIDATE_SHARE_FLOAT_SQL = f"""
SELECT ts_code, float_date, holder_name, share_type, ann_date, float_share, float_ratio, published_at, pub_seq
FROM unlock_feed WHERE {valid_date('float_date')} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {UNLOCK_KEY} ORDER BY published_at DESC, pub_seq DESC) = 1"""

STREAM_CONSOLIDATE_STK_MANAGERS_SQL = f"""
SELECT ts_code, ann_date, name, title, begin_date, end_date, gender, resume, published_at, pub_seq
FROM appointment_feed WHERE {valid_date('ann_date')} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {MANAGER_KEY} ORDER BY published_at DESC, pub_seq DESC) = 1"""

BACKFILL_STK_MANAGERS_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM fetch_log),
grid AS (SELECT greatest(mo, DATE '2019-01-01')::DATE AS ws, least(last_day(mo), DATE '2024-12-31')::DATE AS we
         FROM generate_series(DATE '2019-01-01', DATE '2024-12-31', INTERVAL 1 MONTH) t(mo)),
stored AS (SELECT DISTINCT window_start, window_end FROM m WHERE dataset = 'stk_managers' AND status = 'landed'),
f AS (SELECT *, {valid_date('ann_date')} AS d FROM appointment_feed),
todo AS (SELECT * FROM grid g WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.window_start = g.ws AND s.window_end = g.we))
SELECT t.ws AS window_start, t.we AS window_end, 'landed' AS status, count(f.d)::BIGINT AS raw_rows,
       count(DISTINCT CASE WHEN f.d IS NOT NULL THEN struct_pack(a := ts_code, b := ann_date, c := name, e := title,
                                                    g := begin_date, h := end_date) END)::BIGINT AS rows
FROM todo t LEFT JOIN f ON f.d BETWEEN t.ws AND t.we GROUP BY ALL
UNION ALL
SELECT ws, we, 'skipped', NULL, NULL FROM grid g
WHERE EXISTS (SELECT 1 FROM stored s WHERE s.window_start = g.ws AND s.window_end = g.we)"""


def _backfill_share_float(start: str, end: str, threshold: int, force: bool) -> str:
    """Reference SQL of a share-unlock backfill over [start, end] from the given manifest."""
    skip = "FALSE" if force else "TRUE"
    return f"""
WITH m AS (SELECT DISTINCT * FROM fetch_log),
live AS (SELECT * FROM m WHERE status IN ('landed', 'split') AND dataset = 'share_float'
         QUALIFY row_number() OVER (PARTITION BY window_start, window_end
                                    ORDER BY finished_at DESC, run_id DESC, status DESC) = 1),
grid AS (SELECT w::DATE AS ws, least(w + INTERVAL 6 DAY, DATE '{end}')::DATE AS we
         FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 7 DAY) t(w)),
g AS (SELECT grid.*, live.status AS live_status FROM grid LEFT JOIN live ON live.window_start = ws AND live.window_end = we),
f AS (SELECT *, {valid_date('float_date')} AS d FROM unlock_feed),
sized AS (SELECT g.ws, g.we, g.live_status, count(f.d)::BIGINT AS raw_rows,
                 count(DISTINCT CASE WHEN f.d IS NOT NULL THEN struct_pack(a := ts_code, b := float_date, c := holder_name,
                                                           e := share_type, h := ann_date) END)::BIGINT AS rows
          FROM g LEFT JOIN f ON f.d BETWEEN g.ws AND g.we
          WHERE NOT {skip} OR g.live_status IS NULL GROUP BY ALL),
probed AS (SELECT ws, we, CASE WHEN ws < we AND raw_rows >= {threshold} THEN 'split' ELSE 'landed' END AS status,
                  raw_rows, rows, live_status IS NOT NULL AS replaced FROM sized),
parents AS (SELECT ws, we FROM probed WHERE status = 'split'
            UNION ALL SELECT ws, we FROM g WHERE {skip} AND live_status = 'split'),
days AS (SELECT unnest(generate_series(ws, we, INTERVAL 1 DAY))::DATE AS d FROM parents),
dl AS (SELECT days.d, live.status AS live_status FROM days LEFT JOIN live ON live.window_start = days.d AND live.window_end = days.d),
dsized AS (SELECT dl.d, dl.live_status, count(f.d)::BIGINT AS raw_rows,
                  count(DISTINCT CASE WHEN f.d IS NOT NULL THEN struct_pack(a := ts_code, b := float_date, c := holder_name,
                                                            e := share_type, h := ann_date) END)::BIGINT AS rows
           FROM dl LEFT JOIN f ON f.d = dl.d GROUP BY ALL),
out AS (
  SELECT ws, we, status, raw_rows, CASE WHEN status = 'landed' THEN rows END AS rows, replaced FROM probed
  UNION ALL
  SELECT ws, we, 'skipped', NULL, NULL, FALSE FROM g WHERE {skip} AND live_status = 'landed'
  UNION ALL
  SELECT d, d, CASE WHEN {skip} AND live_status = 'landed' THEN 'skipped' ELSE 'landed' END,
         CASE WHEN {skip} AND live_status = 'landed' THEN NULL ELSE raw_rows END,
         CASE WHEN {skip} AND live_status = 'landed' THEN NULL ELSE rows END,
         live_status IS NOT NULL FROM dsized)
SELECT ws AS window_start, we AS window_end, status, raw_rows, rows,
       coalesce(status = 'landed' AND raw_rows >= {threshold}, FALSE) AS truncated, replaced
FROM out"""


BACKFILL_SHARE_FLOAT_SQL = f"""SELECT window_start, window_end, status, raw_rows, rows, truncated FROM
({_backfill_share_float('2019-01-01', '2024-12-31', 5500, False)})"""

WINDOW_PLAN_SQL = """
WITH m AS (SELECT DISTINCT * FROM fetch_log),
cp AS (SELECT dataset, window_end AS cp FROM m WHERE status IN ('landed', 'split')
       QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY finished_at DESC, run_id DESC,
                                  window_start DESC, window_end DESC) = 1),
req AS (SELECT d AS dataset, CASE WHEN cp.cp IS NULL THEN DATE '2020-01-01'
                                 ELSE greatest(DATE '2020-01-01', cp.cp + 1) END AS s, DATE '2025-01-01' AS e
        FROM (SELECT unnest(['share_float', 'stk_managers']) AS d) LEFT JOIN cp ON cp.dataset = d),
plan AS (
  SELECT 'share_float' AS dataset, w::DATE AS window_start, least(w + INTERVAL 6 DAY, e)::DATE AS window_end
  FROM req, generate_series(s, e, INTERVAL 7 DAY) t(w) WHERE dataset = 'share_float' AND s <= e
  UNION ALL
  SELECT 'stk_managers', greatest(mo, s)::DATE, least(last_day(mo), e)::DATE
  FROM req, generate_series(date_trunc('month', s)::DATE, e, INTERVAL 1 MONTH) t(mo)
  WHERE dataset = 'stk_managers' AND s <= e)
SELECT * FROM plan p WHERE NOT EXISTS (
  SELECT 1 FROM m WHERE m.status IN ('landed', 'split') AND m.dataset = p.dataset
    AND m.window_start = p.window_start AND m.window_end = p.window_end)"""

UNLOCK_CALENDAR_SQL = f"""
WITH f AS (
  SELECT * REPLACE (upper(ts_code) AS ts_code,
                    replace(replace(replace(replace(holder_name, ' ', ''), '\u3000', ''), '（', '('), '）', ')') AS holder_name)
  FROM unlock_feed WHERE {valid_date('float_date')} IS NOT NULL),
k AS (SELECT * FROM f QUALIFY row_number() OVER (
        PARTITION BY ts_code, float_date, holder_name, share_type, ann_date ORDER BY published_at DESC, pub_seq DESC) = 1),
s AS (SELECT upper(ts_code) AS ts_code, name, industry FROM security_list
      QUALIFY row_number() OVER (PARTITION BY upper(ts_code) ORDER BY resp_row DESC) = 1)
SELECT k.ts_code, {valid_date('float_date')} AS float_date, any_value(s.name) AS name, any_value(s.industry) AS industry,
       count(*) AS records, sum(float_share) AS float_share, sum(float_ratio) AS float_ratio
FROM k LEFT JOIN s USING (ts_code) GROUP BY 1, 2"""

UNLOCK_REVISIONS_SQL = """
WITH one AS (
  SELECT * FROM unlock_feed QUALIFY row_number() OVER (
    PARTITION BY ts_code, float_date, holder_name, share_type, ann_date, published_at ORDER BY pub_seq DESC) = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR float_share IS DISTINCT FROM lag(float_share) OVER w
            OR float_ratio IS DISTINCT FROM lag(float_ratio) OVER w AS opens
  FROM one WINDOW w AS (PARTITION BY ts_code, float_date, holder_name, share_type, ann_date ORDER BY published_at))
SELECT ts_code, float_date, holder_name, share_type, ann_date, row_number() OVER w AS version, float_share, float_ratio,
       published_at AS valid_from, lead(published_at) OVER w AS valid_to
FROM marked WHERE opens WINDOW w AS (PARTITION BY ts_code, float_date, holder_name, share_type, ann_date ORDER BY published_at)"""

OFFICERS_IN_POST_SQL = f"""
WITH f AS (
  SELECT ts_code, replace(replace(name, ' ', ''), '\u3000', '') AS name, title, {valid_date('begin_date')} AS begin_date,
         {valid_date('end_date')} AS end_date, published_at, pub_seq
  FROM appointment_feed),
posts AS (
  SELECT ts_code, name, title, begin_date,
         last(end_date ORDER BY published_at, pub_seq) FILTER (WHERE end_date IS NOT NULL) AS end_date
  FROM f WHERE name IS NOT NULL AND title IS NOT NULL AND begin_date IS NOT NULL GROUP BY ALL)
SELECT * FROM posts WHERE begin_date <= DATE '2024-12-31' AND (end_date IS NULL OR end_date >= DATE '2024-12-31')"""

RETRY_FAILED_WINDOWS_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM outage_log),
failed AS (
  SELECT dataset, window_start, window_end FROM m GROUP BY ALL
  HAVING max(finished_at) FILTER (WHERE status = 'failed')
         >= coalesce(max(finished_at) FILTER (WHERE status IN ('landed', 'split')), TIMESTAMPTZ '1970-01-01 00:00:00+00')),
feed AS (
  SELECT 'share_float' AS dataset, {valid_date('float_date')} AS day,
         struct_pack(a := ts_code, b := float_date, c := holder_name, d := share_type, e := ann_date, f := '')::VARCHAR AS key
  FROM unlock_feed
  UNION ALL
  SELECT 'stk_managers', {valid_date('ann_date')},
         struct_pack(a := ts_code, b := ann_date, c := name, d := title, e := begin_date, f := end_date)::VARCHAR
  FROM appointment_feed),
sized AS (
  SELECT w.dataset, window_start, window_end, count(key) AS raw_rows
  FROM failed w LEFT JOIN feed ON feed.dataset = w.dataset AND day BETWEEN window_start AND window_end GROUP BY ALL),
marked AS (SELECT *, dataset = 'share_float' AND window_start < window_end AND raw_rows >= 5500 AS full_window FROM sized),
fetched AS (
  SELECT dataset, window_start, window_end FROM marked WHERE NOT full_window
  UNION
  SELECT dataset, d::DATE, d::DATE FROM (
    SELECT dataset, unnest(generate_series(window_start, window_end, INTERVAL 1 DAY)) AS d FROM marked WHERE full_window))
SELECT w.dataset, window_start, window_end, 'landed' AS status, count(key) AS raw_rows, count(DISTINCT key) AS rows
FROM fetched w LEFT JOIN feed ON feed.dataset = w.dataset AND day BETWEEN window_start AND window_end GROUP BY ALL
UNION ALL
SELECT dataset, window_start, window_end, 'split', raw_rows, NULL FROM marked WHERE full_window"""

COMPACT_RAW_ZONE_SQL = f"""
WITH {MANIFEST_CTE},
raw AS (
  SELECT 'share_float' AS dataset, run_id, window_start, window_end, landed_unlocks::VARCHAR AS line FROM landed_unlocks
  UNION ALL
  SELECT 'stk_managers', run_id, window_start, window_end, landed_appointments::VARCHAR FROM landed_appointments),
copies AS (
  SELECT dataset, run_id, window_start, window_end, count(*) AS stored_rows, count(DISTINCT line) AS unlike_rows
  FROM raw GROUP BY ALL),
marked AS (
  SELECT c.*, CASE
    WHEN EXISTS (SELECT 1 FROM ll WHERE ll.dataset = c.dataset AND ll.run_id = c.run_id
                 AND ll.window_start = c.window_start AND ll.window_end = c.window_end) THEN 'live'
    WHEN EXISTS (SELECT 1 FROM m WHERE m.status = 'landed' AND m.dataset = c.dataset AND m.run_id = c.run_id
                 AND m.window_start = c.window_start AND m.window_end = c.window_end) THEN 'superseded'
    ELSE 'orphan' END AS state
  FROM copies c)
SELECT dataset, run_id, window_start, window_end, state, stored_rows,
       CASE WHEN state = 'live' THEN unlike_rows ELSE 0 END AS kept_rows FROM marked"""

STREAM_UPDATE_CURATED_SHARE_FLOAT_SQL = f"""
WITH had AS ({CONSOLIDATE_SHARE_FLOAT_SQL}),
rows AS (
  SELECT ts_code, ann_date, float_date, holder_name, share_type, float_share, float_ratio, pub_seq, published_at
  FROM unlock_feed WHERE {valid_date('float_date')} IS NOT NULL
  UNION ALL BY NAME
  SELECT ts_code, ann_date, float_date, holder_name, share_type, float_share, float_ratio FROM had)
SELECT * EXCLUDE (published_at) FROM rows QUALIFY row_number() OVER (
  PARTITION BY ts_code, float_date, holder_name, share_type, ann_date
  ORDER BY published_at DESC NULLS LAST, pub_seq DESC NULLS LAST) = 1"""


def _versions(dataset: str, raw: str, key: str) -> str:
    """The curated table of ``dataset`` after each run (``pub``, published at ``done``), by consolidating the
    whole raw zone every time; ``no`` numbers the publications."""
    return f"""m AS (SELECT DISTINCT * FROM fetch_log WHERE dataset = '{dataset}' AND status IN ('landed', 'split')),
pubs AS (SELECT run_id AS pub, max(finished_at) AS done FROM m GROUP BY run_id),
entries AS (
  SELECT pub, done, m.* FROM pubs JOIN m ON finished_at <= done
  QUALIFY row_number() OVER (PARTITION BY pub, window_start, window_end ORDER BY finished_at DESC, run_id DESC, status DESC) = 1),
kept AS (
  SELECT e.pub, e.done, r.* FROM entries e JOIN {raw} r USING (run_id, window_start, window_end) WHERE e.status = 'landed'
  QUALIFY row_number() OVER (PARTITION BY e.pub, {key} ORDER BY window_start DESC, window_end DESC, resp_row DESC) = 1),
v AS (SELECT *, dense_rank() OVER (ORDER BY done, pub) AS no FROM kept)"""


PUBLISH_CHANGED_MONTHS_SQL = f"""WITH {_versions('share_float', 'landed_unlocks', UNLOCK_KEY)},
both_sides AS (
  SELECT no, {UNLOCK_KEY}, float_share, float_ratio, TRUE AS newer FROM v
  UNION ALL
  SELECT no + 1, {UNLOCK_KEY}, float_share, float_ratio, FALSE FROM v WHERE no < (SELECT max(no) FROM v)),
keys AS (
  SELECT no, date_trunc('month', {valid_date('float_date')})::DATE AS month, bool_or(newer) AS is_in, bool_or(NOT newer) AS was_in,
         count(DISTINCT struct_pack(a := float_share, b := float_ratio)) AS payloads
  FROM both_sides GROUP BY no, {UNLOCK_KEY})
SELECT pub AS run_id, done AS published_at, month, count(*) FILTER (WHERE NOT was_in) AS added,
       count(*) FILTER (WHERE is_in AND was_in AND payloads > 1) AS changed, count(*) FILTER (WHERE NOT is_in) AS removed
FROM keys JOIN (SELECT DISTINCT pub, done, no FROM v) USING (no) GROUP BY ALL HAVING added + changed + removed > 0"""

EXPIRE_CURATED_VERSIONS_SQL = " UNION ALL ".join(f"""SELECT * FROM (WITH {_versions(dataset, raw, key)},
sized AS (SELECT pub, done, no, count(*) AS n FROM v GROUP BY ALL),
marked AS (SELECT *, coalesce(lead(done) OVER (ORDER BY no) > TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 150 DAY, TRUE) AS kept FROM sized)
SELECT '{dataset}' AS dataset, pub AS run_id, done AS published_at, kept, CASE WHEN kept THEN n END AS rows FROM marked)"""
    for dataset, raw, key in (("share_float", "landed_unlocks", UNLOCK_KEY), ("stk_managers", "landed_appointments", MANAGER_KEY)))

ADD_RESUME_COLUMN_SQL = f"""WITH {MANIFEST_CTE},
months AS (SELECT mo::DATE AS ws, last_day(mo) AS we FROM generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(mo)),
zone AS (
  SELECT r.window_start AS ws, r.window_end AS we, resp_row, {MANAGER_KEY}, gender, NULL AS resume
  FROM landed_appointments r JOIN ll l ON l.dataset = 'stk_managers' AND l.run_id = r.run_id
   AND l.window_start = r.window_start AND l.window_end = r.window_end
  WHERE (r.window_start, r.window_end) NOT IN (SELECT (ws, we) FROM months)
  UNION ALL
  SELECT ws, we, row_number() OVER (PARTITION BY ws ORDER BY published_at, pub_seq) AS resp_row, {MANAGER_KEY}, gender, resume
  FROM appointment_feed JOIN months ON {valid_date('ann_date')} BETWEEN ws AND we)
SELECT {MANAGER_KEY}, gender, resume FROM zone
QUALIFY row_number() OVER (PARTITION BY {MANAGER_KEY} ORDER BY ws DESC, we DESC, resp_row DESC) = 1"""

INGEST_WITH_OPTIONS_SQL = f"""WITH
weeks AS (SELECT w::DATE AS ws, least(w + INTERVAL 6 DAY, DATE '2024-12-31')::DATE AS we
          FROM generate_series(DATE '2021-12-31', DATE '2024-12-31', INTERVAL 7 DAY) t(w)),
months AS (SELECT greatest(mo, DATE '2021-12-31')::DATE AS ws, last_day(mo) AS we
           FROM generate_series(DATE '2021-12-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(mo)),
posts AS (SELECT count(DISTINCT struct_pack(a := ts_code, b := ann_date, c := name, d := title, e := begin_date, f := end_date)) AS n
          FROM appointment_feed WHERE {valid_date('ann_date')} BETWEEN DATE '2021-12-31' AND DATE '2024-12-31'),
f AS (SELECT ts_code, {valid_date('float_date')} AS d FROM unlock_feed),
sized AS (SELECT ws, we, count(d) AS n FROM months LEFT JOIN f ON d BETWEEN ws AND we GROUP BY ALL),
landing AS (
  SELECT ws, we FROM sized WHERE n < 5500 OR ws = we
  UNION ALL
  SELECT d::DATE, d::DATE FROM (SELECT unnest(generate_series(ws, we, INTERVAL 1 DAY)) AS d FROM sized WHERE n >= 5500 AND ws < we)),
unlocks AS (SELECT count(DISTINCT struct_pack(a := ts_code, b := d)) AS n FROM f WHERE d BETWEEN DATE '2021-12-31' AND DATE '2024-12-31')
SELECT 'stock_basic' AS dataset, 1 AS windows,
       (SELECT count(DISTINCT ts_code) FROM security_list WHERE list_status = 'L') AS rows, 2 AS files
UNION ALL SELECT 'stock_company', 2, (SELECT count(DISTINCT ts_code) FROM company_profiles WHERE exchange IN ('SZSE', 'SSE')), 2
UNION ALL SELECT 'stk_managers', (SELECT count(*) FROM weeks), (SELECT n FROM posts), (SELECT count(*) FROM weeks)
UNION ALL SELECT 'share_float', (SELECT count(*) FROM landing), (SELECT n FROM unlocks), (SELECT count(*) FROM landing)"""

INSIDER_UNLOCKS_SQL = f"""
WITH f AS (
  SELECT upper(ts_code) AS code, replace(replace(holder_name, ' ', ''), '\u3000', '') AS name, {valid_date('float_date')} AS day, *
  FROM unlock_feed WHERE {valid_date('float_date')} IS NOT NULL),
k AS (SELECT * FROM f QUALIFY row_number() OVER (
        PARTITION BY code, float_date, replace(replace(name, '（', '('), '）', ')'), share_type, ann_date
        ORDER BY published_at DESC, pub_seq DESC) = 1),
a AS (
  SELECT ts_code, replace(replace(name, ' ', ''), '\u3000', '') AS name, title, {valid_date('begin_date')} AS begins,
         {valid_date('end_date')} AS ends, published_at, pub_seq
  FROM appointment_feed),
posts AS (
  SELECT ts_code, name, title, begins, last(ends ORDER BY published_at, pub_seq) FILTER (WHERE ends IS NOT NULL) AS ends
  FROM a WHERE name IS NOT NULL AND title IS NOT NULL AND begins IS NOT NULL GROUP BY ALL),
held AS (
  SELECT k.pub_seq, count(DISTINCT title) AS titles FROM k JOIN posts p
    ON upper(p.ts_code) = k.code AND p.name = k.name AND begins <= day AND (ends IS NULL OR ends >= day) GROUP BY 1)
SELECT code AS ts_code, day AS float_date, name, max(titles) AS titles, count(*) AS records,
       sum(float_share) AS float_share, sum(float_ratio) AS float_ratio
FROM k JOIN held USING (pub_seq) GROUP BY 1, 2, 3"""
