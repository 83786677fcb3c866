"""Finding the next row of a group when one group can hold a large share of all rows.

A window over whole groups would put such a group into one task.  Here each
group is cut into parts whose order is that of their rows (such as calendar
days).  A window inside each part finds most successors; the last row of a part
is followed by the first row of the group's next part, which a second window
finds among one row per part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, group: str, part: Column, order: list[str], values: list[str],
              name: str = "next") -> DataFrame:
    """Add the struct ``next`` of the following row's ``values``; null for the last row of a group.

    Rows of a group are ordered by ``order``, which must be unique there and
    must not go back when ``part`` moves on.
    """
    row = F.struct(*order, *[value for value in values if value not in order])
    parts = rows.withColumn("__part", part)
    inside = Window.partitionBy(group, "__part").orderBy(*order)
    firsts = parts.groupBy(group, "__part").agg(F.min(row).alias("__first"))
    following = firsts.select(group, "__part", F.lead("__first").over(
        Window.partitionBy(group).orderBy("__part")).alias("__following"))
    return (parts.withColumn("__inside", F.lead(row).over(inside)).join(following.hint("merge"), [group, "__part"])
            .withColumn("__next", F.coalesce("__inside", "__following"))
            .select(*rows.columns, F.when(F.col("__next").isNotNull(), F.struct(
                *[F.col("__next")[value].alias(value) for value in values])).alias(name)))
