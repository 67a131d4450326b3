"""Reading the stored trial tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cytocohort.schema import COUNTS_SCHEMA, SAMPLES_SCHEMA, SUBJECTS_SCHEMA
from cytocohort.sources.files import is_complete


class StoreMissing(FileNotFoundError):
    """A required table is absent or only partly written."""


DECLARED = {
    "trial_subjects": SUBJECTS_SCHEMA,
    "trial_samples": SAMPLES_SCHEMA,
    "trial_counts": COUNTS_SCHEMA,
    "subjects": SUBJECTS_SCHEMA,
    "samples": SAMPLES_SCHEMA,
    "cell_counts": COUNTS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of one-Parquet-per-table tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table, failing when it is absent or partly written."""
    if not is_complete(spark, path):
        raise StoreMissing(f"table is absent or incomplete: {path}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_trial_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored subjects, samples and counts of a table folder, with declared schemas."""
    return tuple(
        read_table(spark, table_path(root, name), DECLARED[name])
        for name in ("trial_subjects", "trial_samples", "trial_counts")
    )


def scan_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, as one small DataFrame (table_name, n_rows)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
