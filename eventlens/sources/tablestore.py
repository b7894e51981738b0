"""Result tables that are replaced atomically.

A job writes the new contents of a table to a fresh folder and then points
the catalog table at it with ``ALTER TABLE ... SET LOCATION``.  Readers see the
old contents or the new, never a half-written folder, and a job that fails
before the switch leaves the table as it was -- so it can simply be re-run.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def _location(spark: SparkSession, name: str) -> tuple[str | None, str | None]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    info = {r["col_name"]: r["data_type"] for r in rows}
    return info.get("Type"), info.get("Location")


def _has_files(spark: SparkSession, path: str) -> bool:
    try:
        return bool(spark.read.parquet(path).inputFiles())
    except AnalysisException:
        return False


def create_table(
    spark: SparkSession, name: str, ddl_columns: str, location: str, partitioned_by: str | None = None
) -> None:
    """Declare ``name`` as a parquet table at ``location``.

    An earlier declaration is replaced only if it is an external table:
    dropping one removes the declaration, never files.  A managed table of
    that name (whose drop would delete data) is left alone and the call fails.
    """
    if spark.catalog.tableExists(name):
        kind, _ = _location(spark, name)
        if kind != "EXTERNAL":
            raise ValueError(f"table {name} exists and is not an external table; choose another name")
        spark.sql(f"DROP TABLE {name}")
    parts = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE {name} ({ddl_columns}) USING parquet{parts} LOCATION '{_quote(location)}'")
    if partitioned_by and _has_files(spark, location):
        # Partitions written by an earlier run at the same location.
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def declare_source(
    spark: SparkSession, name: str, ddl_columns: str, path: str, fmt: str = "csv", options: dict | None = None
) -> str:
    """Declare a named, typed SQL view over files (CSV by default) with a fixed schema; nothing is inferred."""
    opts = {"path": path, **(options or {})}
    rendered = ", ".join(f"{k} '{_quote(str(v))}'" for k, v in opts.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} ({ddl_columns}) USING {fmt} OPTIONS ({rendered})")
    return name


def replace_contents(spark: SparkSession, name: str, contents: DataFrame, root: str) -> str:
    """Write ``contents`` to a new folder under ``root`` and switch table ``name`` to it."""
    location = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    contents.write.mode("errorifexists").parquet(location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{_quote(location)}'")
    spark.catalog.refreshTable(name)
    return location
