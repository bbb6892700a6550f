"""Results must not change when adaptive execution splits skewed join partitions, as it
does on a cluster when one user or item holds a large share of the rows."""

from basketflow.operators import features as FT
from basketflow.operators.matrix import feature_matrix
from basketflow.operators.prepare import dedupe_item_catalog, history_slice
from basketflow.plans.inputs import coded_actions
from basketflow.plans.feature_jobs import stored_under
from basketflow.sources.tables import load_table

DAY = "2017-12-02"
FORCE_SPLIT = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    # One task per stored file: a partition is split along the tasks that wrote it.
    "spark.sql.files.maxPartitionBytes": "16384",
    "spark.sql.files.openCostInBytes": "16384",
}


def _named(keep, job):
    return lambda df, name: keep(df, f"{job}-{name}")


def _frames(spark, sf001, keep=FT.as_is):
    log = coded_actions(spark, sf001, until="2017-12-03")
    facts = FT.event_facts(history_slice(log, DAY))
    catalog = dedupe_item_catalog(load_table(spark, sf001, "item_catalog"))
    return {
        "matrix": feature_matrix(log, DAY, keep=_named(keep, "matrix")),
        "share": FT.pair_category_share(facts, catalog, _named(keep, "share")),
        "gaps": FT.pair_sibling_recency_gap(facts, catalog, _named(keep, "gaps")),
    }


def test_joins_are_split_and_change_no_result(spark, sf001, tmp_path):
    normal = {k: v.collect() for k, v in _frames(spark, sf001).items()}
    saved = {k: spark.conf.get(k, None) for k in FORCE_SPLIT}
    try:
        for k, v in FORCE_SPLIT.items():
            spark.conf.set(k, v)
        split = _frames(spark, sf001, stored_under(str(tmp_path)))
        for name, df in split.items():
            rows = df.collect()
            plan = df._jdf.queryExecution().executedPlan().toString()
            # The matrix has hot users and items here; the others must at least join stored tables only.
            assert "skew=true" in plan if name == "matrix" else "Aggregate" not in plan, name
            assert len(rows) == len(normal[name])
            assert spark.createDataFrame(rows, df.schema).exceptAll(spark.createDataFrame(normal[name], df.schema)).count() == 0
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
