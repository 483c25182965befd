"""Writers for the job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a result table as parquet; `overwrite` makes reruns idempotent."""
    df.write.mode(mode).parquet(path)


def write_jdbc(
    df: DataFrame, url: str, dbtable: str, mode: str = "append", batchsize: int = 1000, **options: str
) -> None:
    """Write rows to a database table in batches of `batchsize` statements.

    Each task writes its own partition; a failed task is retried by Spark.
    The JDBC writer appends or overwrites but does not update rows in place:
    write the folded trip table (`plans.batch.trip_table`, which already
    applies the partial-update rule) to a staging table and merge it on the
    trip key in the database, or overwrite the target with the merged store
    (`plans.batch.merge_into_store`).
    """
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", dbtable)
    writer = writer.option("batchsize", str(batchsize))
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
