"""Row hashes for comparing wide rows without shuffling them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

DIGEST_COLUMNS = ("digest_high", "digest_low")


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Hash ``columns`` into a 128-bit digest for row comparison, split across ``DIGEST_COLUMNS``.

    Equality matches ``groupBy`` semantics: null equals null, NaN equals NaN and 0.0 equals -0.0.
    """
    # Spark's hash skips nulls, so also hash a bitmask of their positions.
    null_mask = " + ".join(
        f"if({name} IS NULL, {1 << bit}L, 0L)" for bit, name in enumerate(columns)
    )
    columns_sql = ", ".join(columns)
    return [
        expr(f"xxhash64('{name}', {null_mask}, {columns_sql})").alias(name)
        for name in DIGEST_COLUMNS
    ]
