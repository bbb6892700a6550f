"""A folder of named feature tables that can be rebuilt table by table.

Each table is written to ``<root>/<name>`` and then marked complete; the marker tells a
finished table from one a stopped job left half-written, and notes what it was built from. A
rerun skips finished tables of the same source and rebuilds the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from basketflow.sources.writers import is_complete, mark_complete, read_columnar, write_columnar


class FeatureStore:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", source: str = ""):
        """``source`` names what the tables are built from, such as a day and the input files."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.source = source

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def is_complete(self, name: str) -> bool:
        return is_complete(self.spark, self.path(name), self.source)

    def save(self, name: str, df: DataFrame) -> None:
        write_columnar(df, self.path(name), fmt=self.fmt, mode="overwrite")
        mark_complete(self.spark, self.path(name), self.source)

    def load(self, name: str) -> DataFrame:
        return read_columnar(self.spark, self.path(name), self.fmt)

    def build(
        self,
        tables: dict[str, Callable[[], DataFrame]],
        depends: Mapping[str, list[str]] | None = None,
        parallel: int = 4,
    ) -> list[tuple[str, bool]]:
        """Stores every table not yet complete; returns (name, built_now) per table.

        Without ``depends`` the tables are built one by one in the given order. With it,
        tables are built in waves: every table whose inputs (among ``tables``) are stored is
        written in the same wave, up to ``parallel`` Spark jobs at once.
        """
        built = {}
        pending = []
        for name in tables:
            if self.is_complete(name):
                built[name] = False
            else:
                pending.append(name)
        if depends is None:
            for name in pending:
                self.save(name, tables[name]())
                built[name] = True
            return [(n, built[n]) for n in tables]
        while pending:
            wave = [n for n in pending if all(d in built or d not in tables for d in depends.get(n, []))]
            if not wave:
                raise ValueError(f"circular table dependencies among {pending}")
            with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
                list(pool.map(lambda n: self.save(n, tables[n]()), wave))
            for n in wave:
                built[n] = True
            pending = [n for n in pending if n not in built]
        return [(n, built[n]) for n in tables]
