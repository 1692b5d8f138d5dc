"""Detail tables from, and the Form 101 report to, a relational database over JDBC.

Reads are partitioned on a numeric column when bounds are given, so a large
table is read by many tasks; writes batch inserts per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, partitions: int = 8) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                mode: str = "append", batch_size: int = 10_000) -> None:
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).mode(mode))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
