"""Dataset presets and the declared schemas of every table the library reads or writes.

Dates inside records stay ``yyyyMMdd`` text as the vendor sends them; windows, plans and
manifests use ``DATE``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, D, L, DBL, TS = T.StringType(), T.DateType(), T.LongType(), T.DoubleType(), T.TimestampType()


def schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class DatasetSpec:
    """A dataset: its default columns, dedup key, the date its range requests filter on,
    default window grain and the row count at which a window is split."""

    name: str
    columns: T.StructType
    keys: tuple[str, ...]
    date_column: str | None = None
    grain: str | None = None
    threshold: int | None = None
    optional: T.StructType = field(default_factory=lambda: schema())

    @property
    def column_names(self) -> list[str]:
        return [f.name for f in self.columns.fields]


# Default column lists, in the vendor's order.
STOCK_BASIC_COLUMNS = schema(
    ("ts_code", S), ("symbol", S), ("name", S), ("area", S), ("industry", S), ("market", S),
    ("exchange", S), ("list_status", S), ("list_date", S), ("is_hs", S),
)
STOCK_COMPANY_COLUMNS = schema(
    ("ts_code", S), ("exchange", S), ("chairman", S), ("manager", S), ("secretary", S),
    ("reg_capital", DBL), ("setup_date", S), ("province", S), ("city", S), ("website", S),
    ("employees", L), ("introduction", S), ("main_business", S), ("business_scope", S),
)
STK_MANAGERS_COLUMNS = schema(
    ("ts_code", S), ("ann_date", S), ("name", S), ("title", S), ("begin_date", S), ("end_date", S),
)
SHARE_FLOAT_COLUMNS = schema(
    ("ts_code", S), ("ann_date", S), ("float_date", S), ("holder_name", S), ("share_type", S),
    ("float_share", DBL), ("float_ratio", DBL),
)

# Dedup keys per dataset, in the vendor's order.
STOCK_BASIC_KEYS = ("ts_code",)
STOCK_COMPANY_KEYS = ("ts_code",)
STK_MANAGERS_KEYS = ("ts_code", "ann_date", "name", "title", "begin_date", "end_date")
SHARE_FLOAT_KEYS = ("ts_code", "float_date", "holder_name", "share_type", "ann_date")

# Exchanges queried for company profiles, in the default order; a later one wins a shared code.
DEFAULT_EXCHANGES = ("SSE", "SZSE", "BSE")
# Default split threshold for share unlocks: the server returns at most 6,000 rows per call.
SHARE_FLOAT_THRESHOLD = 5500
# Default lookback of a backfill whose start is not given.
DEFAULT_YEARS = 5
# Rate limit of the vendor API, requests per minute.

STOCK_BASIC = DatasetSpec("stock_basic", STOCK_BASIC_COLUMNS, STOCK_BASIC_KEYS)
STOCK_COMPANY = DatasetSpec("stock_company", STOCK_COMPANY_COLUMNS, STOCK_COMPANY_KEYS)
STK_MANAGERS = DatasetSpec(
    "stk_managers", STK_MANAGERS_COLUMNS, STK_MANAGERS_KEYS, date_column="ann_date", grain="month",
    optional=schema(("gender", S), ("resume", S)),
)
SHARE_FLOAT = DatasetSpec(
    "share_float", SHARE_FLOAT_COLUMNS, SHARE_FLOAT_KEYS, date_column="float_date", grain="week",
    threshold=SHARE_FLOAT_THRESHOLD,
)

# Datasets in the fixed order a full ingestion runs them.
DATASETS = {s.name: s for s in (STOCK_BASIC, STOCK_COMPANY, STK_MANAGERS, SHARE_FLOAT)}

# Source tables as received.
FEED_LINEAGE = (("pub_seq", L), ("published_at", TS))
UNLOCK_FEED = schema(*FEED_LINEAGE, *[(f.name, f.dataType) for f in SHARE_FLOAT_COLUMNS.fields])
APPOINTMENT_FEED = schema(
    *FEED_LINEAGE, *[(f.name, f.dataType) for f in STK_MANAGERS_COLUMNS.fields], ("gender", S), ("resume", S)
)
SECURITY_LIST = schema(*[(f.name, f.dataType) for f in STOCK_BASIC_COLUMNS.fields], ("resp_row", L))
COMPANY_PROFILES = schema(*[(f.name, f.dataType) for f in STOCK_COMPANY_COLUMNS.fields], ("resp_row", L))

# Raw zone: the request window, the row's position in the response, then the data columns.
RAW_PREFIX = (("run_id", L), ("window_start", D), ("window_end", D), ("resp_row", L))
LANDED_UNLOCKS = schema(*RAW_PREFIX, *[(f.name, f.dataType) for f in SHARE_FLOAT_COLUMNS.fields])
LANDED_APPOINTMENTS = schema(
    *RAW_PREFIX, *[(f.name, f.dataType) for f in STK_MANAGERS_COLUMNS.fields], ("gender", S)
)
RAW_SCHEMAS = {"share_float": LANDED_UNLOCKS, "stk_managers": LANDED_APPOINTMENTS}
FEED_SCHEMAS = {"share_float": UNLOCK_FEED, "stk_managers": APPOINTMENT_FEED}

# Run manifest: one row per window a run handled.
MANIFEST = schema(
    ("run_id", L), ("dataset", S), ("window_start", D), ("window_end", D), ("status", S),
    ("raw_rows", L), ("rows", L), ("finished_at", TS),
)

# Run summary and checkpoint shapes.
SUMMARY = schema(("dataset", S), ("windows", L), ("rows", L), ("files", L))

# Source table name -> declared schema, for reading a folder of given tables.
SOURCE_TABLES = {
    "unlock_feed": UNLOCK_FEED,
    "appointment_feed": APPOINTMENT_FEED,
    "security_list": SECURITY_LIST,
    "company_profiles": COMPANY_PROFILES,
    "landed_unlocks": LANDED_UNLOCKS,
    "landed_appointments": LANDED_APPOINTMENTS,
    "fetch_log": MANIFEST,
    "outage_log": MANIFEST,
}


def spec(name: str) -> DatasetSpec:
    try:
        return DATASETS[name]
    except KeyError:
        raise ValueError(f"unknown dataset {name!r}; expected one of {', '.join(DATASETS)}") from None
