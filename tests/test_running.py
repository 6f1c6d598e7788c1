import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landform.operators.components import components
from landform.operators.profile import value_distribution
from landform.operators.running import exact_median, running_total
from landform.plans.deals import split_by_tenant


@pytest.mark.parametrize("values", [[5.0], [1.0, 2.0], [3.0] * 500 + [4.0, None], [random.Random(1).gauss(0, 9) for _ in range(999)]])
def test_median_is_exact(spark, values):
    table = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    assert exact_median(table, "v").first()[0] == pytest.approx(statistics.median(v for v in values if v is not None))


def test_totals_run_over_all_ranges(spark):
    rows = spark.range(1000).withColumn("n", F.col("id") % 7)
    got = {r.id: r.upto for r in running_total(rows, [F.desc("id")], F.col("n"), "upto").collect()}
    assert got == {i: sum(j % 7 for j in range(i, 1000)) for i in range(1000)}
    assert exact_median(rows.limit(0), "n").first()[0] is None


def test_distribution_ranks_every_value(spark):
    words = ["a"] * 5 + ["b"] * 2 + ["c"] * 2 + [None]
    got = sorted(value_distribution(spark.createDataFrame([(w,) for w in words], "w string"), "w").collect(), key=lambda r: r["rank"])
    assert [tuple(r) for r in got] == [("a", 5, 50.0, 1), ("b", 2, 20.0, 2), ("c", 2, 20.0, 3)]


def test_large_tenant_is_written_by_many_tasks(spark, tmp_path):
    rows = [(i, "big" if i % 2 else f"t{i % 10}", {"k": "v"}) for i in range(2000)]
    table = spark.createDataFrame(rows, "id long, account string, m map<string,string>")
    for _ in range(2):
        counts = {r.account: r.rows for r in split_by_tenant(table, str(tmp_path / "out"), rows_per_file=100).collect()}
        assert counts == Counter(r[1] for r in rows)
    assert len(list((tmp_path / "out" / "account=big").glob("*.parquet"))) > 4
    assert split_by_tenant(table.where("account = 't0'"), str(tmp_path / "out")).count() == 1


def test_components_of_a_chain_and_a_star(spark):
    links = [(f"c{i:03}", f"c{i + 1:03}") for i in range(0, 90)] + [("x", f"y{i}") for i in range(50)] + [("z", "z"), ("z", None)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert set(found.values()) == {"c000", "x", "z"} and len(found) == 91 + 51 + 1
