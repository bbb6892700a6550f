"""Model jobs share a stored matrix for as long as the log stays the same."""

from pyspark.sql import functions as F

from basketflow.plans.feature_jobs import build_feature_matrix, shared_matrix
from tests.compare import assert_same_rows


def test_matrix_is_built_again_only_for_another_log_or_day(spark, odd_dir, tmp_path):
    log = spark.read.parquet(f"{odd_dir}/user_actions.parquet")
    log.write.parquet(f"{tmp_path}/user_actions.parquet")
    first = shared_matrix(spark, str(tmp_path))
    assert shared_matrix(spark, str(tmp_path)).inputFiles() == first.inputFiles()
    assert_same_rows(first.toPandas(), build_feature_matrix(spark, str(tmp_path)).toPandas())
    assert shared_matrix(spark, str(tmp_path), "2017-12-01").inputFiles() != first.inputFiles()

    log.where(F.col("user_id") % 2 == 0).write.mode("overwrite").parquet(f"{tmp_path}/user_actions.parquet")
    assert_same_rows(shared_matrix(spark, str(tmp_path)).toPandas(), build_feature_matrix(spark, str(tmp_path)).toPandas())
