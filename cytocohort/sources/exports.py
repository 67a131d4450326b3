"""Wide export lines: reading CSV exports by header name, and writing CSV outputs."""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cytocohort.schema import EXPORT_FIELDS
from cytocohort.session import materialize
from cytocohort.sources.files import exists


def export_lines(df: DataFrame) -> DataFrame:
    """Select ``row_seq`` and the fifteen export fields by name, as untouched strings.

    Column order and extra columns of the source do not matter. A column that
    the source lacks is an error, as a missing header would be.
    """
    cols = [F.col("row_seq").cast("bigint").alias("row_seq")]
    cols += [F.col(f"`{c}`").cast("string").alias(c) for c in EXPORT_FIELDS]
    return df.select(*cols)


def _literal(path: str) -> str:
    """A path whose brackets, braces and other signs Spark does not read as a pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def _headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files below ``path`` by the text of their first line."""
    first = (spark.read.option("recursiveFileLookup", True).text(_literal(path)).select(F.col("_metadata.file_path").alias("file"), "value",
                                          F.col("_metadata.file_block_start").alias("block"),
                                          F.monotonically_increasing_id().alias("pos"))
             .where("block = 0").groupBy("file").agg(F.min_by("value", "pos").alias("header")))
    found: dict[str, list[str]] = {}
    for row in sorted(first.collect()):
        found.setdefault(row["header"], []).append(_literal(unquote(row["file"])))
    return found


def read_export_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV exports with a header each, every field as text, keeping file order.

    Columns are found by each file's own header, so their order may differ between files; a file
    without one of the export fields is an error.

    ``row_seq`` orders lines by file path and then by position in the file. The
    position comes from the split's start offset and the line's index within the
    split, so it is file order even when splits are packed into tasks out of order.
    Quoted fields may hold commas and doubled quotes; ``multi_line`` also allows
    line breaks inside quotes, at the cost of splitting each file only once.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"export input not found: {path}")
    make_reader = lambda: (spark.read.option("recursiveFileLookup", True).option("header", True).option("escape", '"').option("multiLine", multi_line)
              .option("inferSchema", False).option("mode", "PERMISSIVE").option("emptyValue", ""))
    reader = make_reader()
    # Spark gives one header to all files of a read, so files are read by header. Lines inside one
    # task come in file order, and the id grows by one per line within a task, so a line's place in
    # its split is its id minus the split's first id. Parsed once into a Parquet stage; extra
    # columns are ignored and may have any header text.
    parts = []
    for header, files in _headers(spark, path).items():
        if multi_line and any("\\" in f for f in files):
            # To find the columns of such files, Spark would read their names as patterns again.
            columns = reader.option("multiLine", False).csv(files).columns
            raw = reader.option("multiLine", True).schema(T.StructType([T.StructField(c, T.StringType()) for c in columns])).csv(files)
            reader = make_reader()
        else:
            raw = reader.csv(files)
        missing = [c for c in EXPORT_FIELDS if c not in raw.columns]
        if missing:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}; its header is {header!r}")
        parts.append(raw.select(
            *[F.col(f"`{c}`") for c in EXPORT_FIELDS],
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
        ))
    if not parts:
        raise ValueError(f"no header line in {path}")
    ordered = materialize(reduce(DataFrame.unionByName, parts), "csv-lines")
    # One row per split: small, bounded by the number of input splits.
    splits = ordered.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_p0")
    )
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = ordered.join(F.broadcast(splits), ["_file", "_block"]).withColumn(
        "row_seq", (F.col("_off") + F.col("_pos") - F.col("_p0") + F.lit(1)).cast("bigint")
    )
    return export_lines(ranked)


def write_csv(df: DataFrame, path: str, rename: dict[str, str] | None = None) -> None:
    """Write a table as CSV with a header, replacing earlier output at ``path``."""
    out = df
    for old, new in (rename or {}).items():
        out = out.withColumnRenamed(old, new)
    out.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV output written by ``write_csv`` back with a declared schema."""
    return spark.read.schema(schema).option("header", True).option("escape", '"').option(
        "enforceSchema", False).csv(path)
