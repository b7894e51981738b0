"""Text-line sources: plain lines, CSV lines and ``key seconds`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.behavior import whole_seconds


def read_lines(spark: SparkSession, path: str, *, streaming: bool = False, max_files: int | None = None) -> DataFrame:
    """One row (``value``) per line of the text files under ``path``, as a table or a stream.

    A line ends at a newline only, together with a carriage return right
    before it; a carriage return elsewhere is text.  Nothing else is trimmed,
    so an empty line is an empty value.  Large files are read by several tasks.
    A stream takes at most ``max_files`` files per batch.
    """
    reader = spark.readStream if streaming else spark.read
    if streaming and max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    lines = reader.option("lineSep", "\n").text(path)
    ended = F.col("value").endswith(F.lit("\r"))
    return lines.select(F.when(ended, F.expr("left(value, length(value) - 1)")).otherwise(F.col("value")).alias("value"))


def csv_rows(lines: DataFrame, ddl_columns: str) -> DataFrame:
    """The rows of CSV lines without a header, typed by ``ddl_columns``; nothing is inferred.

    A field in double quotes may hold commas, and two double quotes for one.  An
    empty or missing field is null, and so is one that its type can't hold;
    the row stays.  Fields beyond the declared ones are ignored (up to 20,480
    in a line) and empty lines give no row.  Works on tables and streams.
    """
    row = F.from_csv("value", F.lit(ddl_columns), {"escape": '"'})
    return lines.where("value != ''").select(row.alias("row")).select("row.*")


def parse_key_time(lines: DataFrame, line_col: str = "line", id_col: str = "line_no") -> DataFrame:
    """``key seconds`` lines: key as written, ts from epoch seconds, ``valid`` flag.

    A line is valid when, split on single spaces with trailing empty fields
    dropped, it has at least two fields and the second is an integer written
    exactly.  Splitting with a limit of three keeps fields one and two apart
    and leaves the rest (ignored) in a third part.
    """
    split = lines.select(F.col(id_col).alias("line_no"), F.split(F.col(line_col), " ", 3).alias("_p"))
    parts = F.col("_p")
    seconds = whole_seconds(F.get(parts, 1))
    valid = seconds.isNotNull()
    return split.select(
        "line_no",
        F.when(valid, F.get(parts, 0)).alias("key"),
        F.timestamp_seconds(seconds).alias("ts"),
        valid.alias("valid"),
    )
