import math
import os

import duckdb
import pytest

from riskatlas.plans import heat, migration, sales

CASES = [
    ("yearly_prices", sales.yearly_prices, sales.YEARLY_PRICES_SQL),
    ("property_type_shares", sales.property_type_shares, sales.PROPERTY_TYPE_SHARES_SQL),
    ("describe_price", sales.describe_price, sales.DESCRIBE_PRICE_SQL),
    ("flow_totals", migration.flow_totals, migration.FLOW_TOTALS_SQL),
    ("net_migration_by_area", migration.net_migration_by_area, migration.NET_MIGRATION_BY_AREA_SQL),
    ("cube_profile", heat.cube_profile, heat.CUBE_PROFILE_SQL),
    ("ensemble_daily_means", heat.ensemble_daily_means, heat.ENSEMBLE_DAILY_MEANS_SQL),
]
TABLES = ("migration_flows", "area_boundaries", "heat_cube", "price_paid")


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def sort_key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_equals_reference_sql(spark, data_root, folder_name, name, query, sql):
    folder = os.path.join(data_root, folder_name)
    cols, expected = duck_rows(folder, sql)
    got_df = query(spark, folder)
    assert got_df.columns == cols
    got = [tuple(r) for r in got_df.collect()]
    assert len(got) == len(expected)
    for g, e in zip(sorted(got, key=sort_key), sorted(expected, key=sort_key)):
        assert all(close(x, y) for x, y in zip(g, e)), (g, e)
