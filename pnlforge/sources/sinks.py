"""Publishing models: temp views, partitioned tables, partition refresh, JSON export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model to SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, path: str, partition_by: str | None = None,
                  partitions: int | None = None) -> None:
    """Store a model by full rebuild, replacing the previous table.

    Rows are first rebalanced on the partition column: adaptive execution
    gives each partition folder few, large files, and splits a large
    month over several tasks instead of sending it to one.
    """
    w = df
    if partition_by:
        w = df.repartition(partitions, partition_by) if partitions else df.hint("rebalance", partition_by)
    writer = w.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def publish_version(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Store a full rebuild beside the earlier ones below ``path``; return its folder.

    The newest complete version is the table (``latest_version``). Earlier ones stay,
    so rows read from them remain readable and a stopped rebuild changes nothing;
    removing old versions is left to whoever owns the folder.
    """
    latest = latest_version(df.sparkSession, path)
    number = int(latest.rsplit("version=", 1)[1].split("-")[0]) + 1 if latest else 0
    folder = f"{path}/version={number:08d}-{uuid.uuid4().hex[:8]}"
    publish_table(df, folder, partition_by)
    return folder


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version below ``path``, or None."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    complete = files.globStatus(jvm.org.apache.hadoop.fs.Path(root, "version=*/_SUCCESS"))
    names = sorted(s.getPath().getParent().getName() for s in complete or [])
    return f"{path}/{names[-1]}" if names else None


def json_records(df: DataFrame) -> DataFrame:
    """Each row as one JSON object text, NULLs written as null."""
    return df.select(F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("record"))


def export_json(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write each table as JSON records, one data set per table; return all records."""
    out = None
    for name, df in tables.items():
        df.write.mode("overwrite").options(**JSON_OPTIONS).json(f"{path}/{name}")
        part = json_records(df).select(F.lit(name).alias("source_table"), "record")
        out = part if out is None else out.unionByName(part)
    return out
