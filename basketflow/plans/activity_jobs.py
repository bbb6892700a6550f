"""Jobs over the epoch-second action log that serve analysts: the clean log and the visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators.cleaning import ACTION_COLUMNS, count_valid_rows, rejected_rows
from basketflow.operators.sessions import user_sessions
from basketflow.plans.inputs import coded_actions
from basketflow.sources.tables import load_table
from basketflow.sources.writers import read_columnar, write_columnar
from basketflow.workspace import run_folder

FIRST_DAY, LAST_DAY = "2017-11-25", "2017-12-03"


def store_clean_log(
    spark: SparkSession, actions: DataFrame, dest: str,
    first_day: str | dt.date = FIRST_DAY, last_day: str | dt.date = LAST_DAY,
) -> tuple[DataFrame, DataFrame]:
    """Stores ``dest/clean`` (each valid row once, with the number of its copies) and
    ``dest/quarantine`` (every other row with its reason), and returns both."""
    write_columnar(count_valid_rows(actions, first_day, last_day), f"{dest}/clean")
    counted = read_columnar(spark, f"{dest}/clean")
    write_columnar(rejected_rows(actions, counted, first_day, last_day), f"{dest}/quarantine")
    return counted.select(*ACTION_COLUMNS), read_columnar(spark, f"{dest}/quarantine")


def clean_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean action log of the nine recorded days."""
    return store_clean_log(spark, load_table(spark, data_dir, "user_actions"), run_folder(spark, "clean_log"))[0]


def user_sessions_job(spark: SparkSession, data_dir: str, gap_s: int = 1800) -> DataFrame:
    """Every user's visits; a pause of more than half an hour ends one."""
    return user_sessions(coded_actions(spark, data_dir), gap_s)
