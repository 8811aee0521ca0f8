"""A table replaced atomically by publishing numbered versions.

Each write goes to a new ``<root>/version=<n>`` folder; only after that
write has committed is ``n`` appended to ``<root>/commits``.  Readers take
the highest committed version, so they see either the old table or the new
one, never a mix, and a writer that stops midway leaves only an orphaned,
uncommitted folder.  One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def latest_version(spark: SparkSession, root: str) -> int | None:
    try:
        commits = spark.read.parquet(f"{root.rstrip('/')}/commits")
    except AnalysisException:
        return None
    return commits.agg(F.max("version")).first()[0]


def publish(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version and commit it; returns the version number."""
    spark = df.sparkSession
    version = (latest_version(spark, root) or 0) + 1
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/version={version}")
    spark.createDataFrame([(version,)], "version int").coalesce(1).write.mode("append").parquet(
        f"{root.rstrip('/')}/commits"
    )
    return version


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed version of the table."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/version={version}")
