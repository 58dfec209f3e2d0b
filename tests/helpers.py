"""Comparison helpers for tests: rows as plain Python values, compared as multisets."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def plain(v, digits=6):
    if v is None:
        return None
    if not isinstance(v, (list, tuple, str, bytes)) and getattr(v, "ndim", 0) == 0 and not hasattr(v, "__len__"):
        try:
            import pandas as pd

            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, digits)
    if isinstance(v, Decimal):
        f = float(v)
        return int(f) if f.is_integer() else round(f, digits)
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return tuple(plain(x) for x in v.tolist())
    if hasattr(v, "item"):
        return plain(v.item())
    try:
        import pandas as pd

        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(plain(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns):
    frame = con.execute(sql).df()[columns]
    return Counter(tuple(plain(v) for v in rec) for rec in frame.itertuples(index=False))


def duck_views(folder):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["sale_rows", "address_requests", "geocoder_replies", "address_results", "workbook_files"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con
