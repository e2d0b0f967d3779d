"""Every job that has a SQL statement of its result must return exactly that result."""

import pytest

from hirelake import jobs
from hirelake.oracle import sql_statements
from oracle_compare import assert_same, data_dir

# Has millions of rows on small data too; compared below.
LONG = "station_demand_features"
NAMES = sorted(set(sql_statements()) - {LONG})


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, scale):
    data = data_dir(scale)
    df = getattr(jobs, name)(spark, data)
    assert_same(df, sql_statements()[name], data)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_demand_features_match_sql(spark, scale):
    rows = getattr(jobs, LONG)(spark, data_dir(scale)).where("day between '2019-06-01' and '2019-06-30'")
    assert_same(rows, f"SELECT * FROM ({sql_statements()[LONG]}) WHERE day BETWEEN '2019-06-01' AND '2019-06-30'", data_dir(scale))
