"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal


def _value(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return str(v.astimezone(timezone.utc).replace(tzinfo=None))
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else "NaN"
    if isinstance(v, float):
        return round(v, 9)
    if v is None:
        return None
    return str(v)


def row_multiset(rows):
    return Counter(tuple(_value(v) for v in row) for row in rows)


def duckdb_rows(sql: str, tables_dir: str, names=("releases", "packages", "release_feed")):
    import duckdb

    con = duckdb.connect()
    for name in names:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    result = con.sql(sql)
    return [c[0] for c in result.description], result.fetchall()


def difference(spark_rows, duck_rows, limit=3):
    a, b = row_multiset(spark_rows), row_multiset(duck_rows)
    only_spark = list((a - b).elements())
    only_duck = list((b - a).elements())
    return only_spark[:limit], only_duck[:limit], len(only_spark), len(only_duck)
