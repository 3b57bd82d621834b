import math

import duckdb


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def as_multiset(rows):
    return sorted((norm(tuple(r)) for r in rows), key=repr)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    import os
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con.execute(sql).fetchall()
