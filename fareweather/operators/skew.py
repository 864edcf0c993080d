"""Hot key detection and salting to mitigate data skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from fareweather.sources.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.fareweather.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Expected number of sampled rows for a key at the hot key threshold.
_HOT_KEY_SAMPLE_HITS = 50
# Use several salts per task to balance the load when salts hash to the same partition.
_SALTS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """A materialized table of each hot key's ``_hash`` and salt count (``_salts``).

    Spark broadcasts it if its files are small. Otherwise both sides of the join come directly
    from a shuffle, so adaptive query execution can split skewed partitions. A cold key whose hash
    collides with a hot key's is also salted, which is harmless.
    """

    keys: Sequence[str]
    table: DataFrame

    def _with_salts(self, df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_hash", xxhash64(*self.keys))
        return hashed.join(self.table, "_hash", "left")

    def salted(self, df: DataFrame) -> DataFrame:
        """Add ``_salt``: 0 for cold keys, 1 or higher for hot keys, stable across task retries."""
        with_salt_counts = self._with_salts(
            df.withColumn("_origin", spark_partition_id())
        )
        salt = zeroifnull(col("_origin") % col("_salts") + 1)
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    def repeated(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per possible ``_salt`` value of its key."""
        salts = coalesce(sequence(lit(1), "_salts"), lit([0]))
        return self._with_salts(df).select(*df.columns, explode(salts).alias("_salt"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered too large for one task."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys by sampling the key columns. This affects partitioning, never results."""
    threshold = get_hot_key_threshold(df.sparkSession)
    min_hits = min(_HOT_KEY_SAMPLE_HITS, threshold)
    partition_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    task_count = least(ceil(col("count") / min_hits), lit(partition_count))
    hot_keys_df = materialize(
        df.sample(min_hits / threshold, seed=0)
        .groupBy(xxhash64(*keys).alias("_hash"))
        .count()
        .filter(col("count") >= min_hits)
        .select("_hash", (_SALTS_PER_TASK * task_count).cast("int").alias("_salts"))
    )
    return None if hot_keys_df.isEmpty() else HotKeys(keys, hot_keys_df)
