import decimal

import duckdb
import pytest

from landform.plans import deals, ads, tasks
from landform.sql import expected_sql

QUERIES = {
    "owner_lookup": deals.run_owner_lookup,
    "attach_parent": deals.run_attach_parent,
    "filter_window": ads.run_filter_window,
    "value_distribution": tasks.run_value_distribution,
}


def normalise(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_expected_sql(spark, data_root, sf, name):
    folder = f"{data_root}/{sf}"
    con = duckdb.connect()
    for table in ("crm_deals", "crm_users", "crm_contacts", "lead_fields", "ad_insights", "deal_stages", "task_export"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    want = con.execute(expected_sql()[name]).fetchall()
    df = QUERIES[name](spark, folder)
    got = [tuple(r) for r in df.collect()]
    def key(row):
        return tuple((x is None, str(x)) for x in row)

    assert sorted([tuple(map(normalise, r)) for r in got], key=key) == sorted([tuple(map(normalise, r)) for r in want], key=key)
