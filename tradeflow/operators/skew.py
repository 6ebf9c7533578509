"""Skew-aware join between rows and their group-level data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

MAX_HOT_GROUPS = 10_000


def join_skewed_groups(
    df: DataFrame, groups_df: DataFrame, join_key: str | list[str], size_col: str
) -> DataFrame:
    """Join each row to its group's columns. Both inputs are read more than once.

    `groups_df` has one narrow row per `join_key`, with the group's row count in `size_col`. At most
    `MAX_HOT_GROUPS` groups can each exceed 1 / `MAX_HOT_GROUPS` of the total, so they are broadcast to
    avoid shuffling their rows. The remaining rows are shuffled, and none of their keys can overload a task.
    """
    total_rows = groups_df.agg(F.sum(size_col)).first()[0] or 0
    hot_groups_df = groups_df.filter(
        col(size_col) > max(1, total_rows // MAX_HOT_GROUPS)
    )
    non_skewed_df = df.join(
        broadcast(hot_groups_df.select(join_key)), join_key, "left_anti"
    )
    return df.join(broadcast(hot_groups_df), join_key).unionByName(
        non_skewed_df.join(groups_df, join_key)
    )
