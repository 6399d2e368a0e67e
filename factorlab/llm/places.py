"""Number the rows of each group in order, however many rows one group holds.

Rows are dealt to tasks by ranges of group and order, so a large group covers several tasks. Each task
numbers its own rows; what lies before them follows from one count per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab.workspace import written


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows``, which must be stored, plus ``place`` (from 0) and ``group_size``.

    Nulls come first; a null group is a group. Rows that tie in ``order`` get their places in any order.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = written(ranged.withColumn("row", F.monotonically_increasing_id()), "numbered")
    task = F.shiftright("row", 33)
    runs = ranged.groupBy(F.col(group).alias("run_group"), task.alias("task")).agg(F.count("*").alias("n"), F.min("row").alias("first"))
    within = Window.partitionBy("run_group")
    before = F.coalesce(F.sum("n").over(within.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = written(runs.select("run_group", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(within).alias("group_size")), "runs")
    same = F.equal_null(F.col(group), F.col("run_group")) & (task == F.col("task"))
    return ranged.join(runs, same).withColumn("place", F.col("row") + F.col("shift")).drop("run_group", "task", "shift", "row")
