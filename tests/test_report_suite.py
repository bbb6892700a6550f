"""The reports made together against the same reports made one by one."""

import pytest

from basketflow.plans import report_suite
from basketflow.plans.inputs import hourly_log
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_suite_equals_single_reports(spark, request, tmp_path, folder):
    log = hourly_log(spark, request.getfixturevalue(folder))
    together = report_suite.ReportSuite(spark, log, f"{tmp_path}/together")
    counted = {row.report: row.rows for row in together.run_all().collect()}
    alone = report_suite.ReportSuite(spark, log, f"{tmp_path}/alone")
    assert set(counted) == set(report_suite.REPORT_SCHEMAS)
    for name in report_suite.REPORT_SCHEMAS:
        expected = alone.run(name).toPandas()
        assert_same_rows(together.read(name).toPandas(), expected)
        assert counted[name] == len(expected)
