"""Named jobs over the shop's raw tables.

Each job is a function ``(spark, data_dir, ...) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and composes operators.  Next to a job's
module lie ``.sql`` files that state the same result in plain SQL over the raw
tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL statement of the result of job ``name``, from ``plans/<name>.sql``."""
    return resources.files("eventlens.plans").joinpath(f"{name}.sql").read_text()
