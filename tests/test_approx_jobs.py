"""Approximate jobs against exact counts: visitors within 5 %, quantiles within the stated rank error."""

import pytest

from basketflow.plans import ingest, ingest_sql
from tests.compare import assert_same_rows, duck, rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [(ingest.approx_daily_uv_job, ingest_sql.EXACT_DAILY_UV_SQL), (ingest.approx_hourly_uv_job, ingest_sql.EXACT_HOURLY_UV_SQL)],
)
def test_visitors_are_close_to_exact(spark, sf001, job, sql):
    found, exact = (dict(rows(table)) for table in (job(spark, sf001).toPandas(), duck(sql, sf001)))
    assert found.keys() == exact.keys() and len(exact) > 20
    for key, visitors in exact.items():
        assert abs(found[key] - visitors) <= max(1, 0.05 * visitors)


ACTIVITY_SQL = ingest_sql.CODED_ACTIONS_SQL + """
, per_user AS (SELECT behavior_type, user_id, count(*) AS n FROM coded WHERE behavior_type BETWEEN 1 AND 4 GROUP BY ALL)
SELECT behavior_type, count(*) AS users, quantile_disc(n, 0.5) AS p50, quantile_disc(n, 0.9) AS p90,
  quantile_disc(n, 0.99) AS p99, max(n) AS "max"
FROM per_user GROUP BY behavior_type
"""


def test_activity_quantiles_of_few_users_are_exact(spark, sf001):
    assert_same_rows(ingest.user_activity_quantiles_job(spark, sf001).toPandas(), duck(ACTIVITY_SQL, sf001))
