"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = (
    "drop_results",
    "offer_catalog",
    "data_sources",
    "drop_schedule",
    "content_library",
    "affiliate_overrides",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        if v == 0:
            return 0.0
        # Relative rounding: compare doubles to ``digits`` significant digits.
        return float(f"{v:.{digits}g}")
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def normalise(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff_rows(spark_rows, ref_rows, digits: int = 10) -> str:
    a, b = normalise(spark_rows, digits), normalise(ref_rows, digits)
    if a == b:
        return ""
    only_spark = list((a - b).elements())[:5]
    only_ref = list((b - a).elements())[:5]
    return (
        f"spark rows {sum(a.values())}, reference rows {sum(b.values())}\n"
        f"only in spark: {only_spark}\nonly in reference: {only_ref}"
    )
