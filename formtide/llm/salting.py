"""Salt hot keys so that hash partitioning distributes their rows evenly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id, when

from formtide.workspace import materialize

# A hot key has more than 1 / _MAX_HOT_KEYS of all rows, which bounds the size of the broadcast.
_MAX_HOT_KEYS = 100_000


def with_salts(df: DataFrame, hot_rows: int) -> tuple[DataFrame, int]:
    """Add a ``salt`` to rows with a 64-bit ``key``, and return them with the row count.

    Each row of a key with more than ``hot_rows`` rows gets a unique salt; other rows get null. The
    rows are materialized, so salts are stable across reads, even after executor loss.
    """
    staged = materialize(df.withColumn("serial", monotonically_increasing_id()))
    n_rows = staged.count()
    is_hot = col("count") > max(hot_rows, n_rows / _MAX_HOT_KEYS)
    hot_keys = staged.groupBy("key").count().where(is_hot)
    salt = when(col("count").isNotNull(), col("serial")).alias("salt")
    return (
        staged.join(broadcast(hot_keys), "key", "left").select(*df.columns, salt),
        n_rows,
    )
