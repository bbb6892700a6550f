"""Column expressions shared by the operators: behaviour coding, time parsing, safe ratios
and repeatable key hashing. All are built-in Spark SQL expressions (no Python UDFs)."""

from basketflow.functions.codes import (
    behavior_code,
    epoch_date,
    epoch_hour,
    hour_text_parts,
    ratio,
)
from basketflow.functions.hashing import unit_hash

__all__ = ["behavior_code", "epoch_date", "epoch_hour", "hour_text_parts", "ratio", "unit_hash"]
