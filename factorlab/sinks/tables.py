"""Writers for error histories and factor matrices that read back exactly.

Tables are parquet (doubles, NaN, infinity and NULL survive unchanged); reruns replace, never
append. The text export writes one line per vector, range-partitioned by id so that the part
files of a kind, read in name order, list ids in ascending order, and no step gathers a
matrix in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_history(history: DataFrame, path: str) -> None:
    history.write.mode("overwrite").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_factors(factors: DataFrame, path: str, id_col: str = "idx") -> None:
    """W and H in one table split by ``kind`` (one folder per kind)."""
    factors.select("kind", id_col, "vec").write.mode("overwrite").partitionBy("kind").parquet(path)


def read_factors(spark: SparkSession, path: str, id_col: str = "idx") -> DataFrame:
    return spark.read.parquet(path).select("kind", id_col, "vec")


def export_dense_text(factors: DataFrame, path: str, parts: int | None = None, id_col: str = "idx") -> None:
    """One text line ``id,v1,...,vk`` per vector, folders per kind, ascending id across files.

    Values are written with the shortest decimal spelling that parses back to the same double.
    """
    spark = factors.sparkSession
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    line = F.concat_ws(
        ",",
        F.col(id_col).cast("string"),
        F.array_join(F.transform(F.col("vec"), lambda x: x.cast("double").cast("string")), ","),
    )
    (
        factors.select("kind", F.col(id_col), line.alias("value"))
        .repartitionByRange(n, "kind", id_col)
        .sortWithinPartitions("kind", id_col)
        .select("kind", "value")
        .write.mode("overwrite")
        .partitionBy("kind")
        .text(path)
    )


def read_dense_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of an export as ``(kind, idx, line)``."""
    raw = spark.read.text(path)
    return raw.select(
        "kind",
        F.split(F.col("value"), ",", 2).getItem(0).cast("bigint").alias("idx"),
        F.col("value").alias("line"),
    )
