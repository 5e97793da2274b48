"""Salted lookup join for skewed data, where a single join key may account for a third of all rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join ``df`` to ``lookup_df``, which must have one row per ``key``. The join is null-safe.

    Keys are salted with the partition id, and each lookup row is replicated once per partition that contains its key.
    No salted key therefore has more rows than one input partition held. ``df`` is read twice, so it must come from a
    checkpoint.
    """
    null_safe_key = F.struct(key).alias("boxed_key")
    salted_df = df.select("*", null_safe_key, F.spark_partition_id().alias("salt"))
    salted_lookup_df = (
        salted_df.select("boxed_key", "salt")
        .distinct()
        .join(lookup_df.select("*", null_safe_key).drop(key), "boxed_key")
    )
    return salted_df.join(salted_lookup_df, ["boxed_key", "salt"]).drop(
        "boxed_key", "salt"
    )
