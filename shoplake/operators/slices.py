"""Range-partition a sort order into slices of similar size.

Each window partition runs in a single task, so a hot key or a global ordering would stall a job.
Ordered computations therefore run per slice, and only one summary row per slice is propagated to
the later slices.

The bounds are sampled and then fixed as literals. They affect only how evenly the work is
distributed, never the result. Unlike the partition ids of ``repartitionByRange``, they are the same
in every branch of a plan and across task retries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

SLICE_COLUMN = "_slice"

ROWS_PER_SLICE = 2_000_000
SLICES_PER_CORE = 4
MAX_SLICES = 2**16
SAMPLES_PER_SLICE = 20

_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Slices:
    """Contiguous ranges over the ``sort_key`` columns, in ascending order.

    ``bounds`` holds the JSON-encoded lower bound of every slice except the first. The number of
    slices is a power of two and at most ``MAX_SLICES``, which limits the total per-slice state.
    """

    sort_key: StructType
    bounds: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        order_by: Sequence[str],
        rows_per_slice: int = ROWS_PER_SLICE,
    ) -> "Slices":
        """Compute the slice bounds. Scans the sort columns twice, to count and to sample them."""
        keys_df = rows.select(*order_by)
        num_rows = max(keys_df.count(), 1)
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        target_slices = min(
            max(num_rows / rows_per_slice, SLICES_PER_CORE * num_cores), MAX_SLICES
        )
        num_slices = 2 ** math.ceil(math.log2(target_slices))

        def get_lower_bound(slice_id: Column) -> Column:
            key = F.get(
                "sample", (slice_id / num_slices * F.size("sample")).cast("int")
            )
            return F.coalesce(F.to_json(key, _FULL_PRECISION_OPTIONS), F.lit("null"))

        (bounds,) = (
            keys_df.sample(min(1.0, num_slices * SAMPLES_PER_SLICE / num_rows), seed=0)
            .agg(F.sort_array(F.collect_list(F.struct(*order_by))).alias("sample"))
            .select(
                F.transform(
                    F.sequence(F.lit(1), F.lit(num_slices - 1)), get_lower_bound
                )
            )
            .first()
        )
        return cls(keys_df.schema, tuple(bounds))

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice id, using a binary search that determines one bit per step."""
        rows = rows.withColumns(
            {"_key": F.struct(*self.sort_key.names), SLICE_COLUMN: F.lit(0)}
        )
        width = len(self.bounds) + 1
        while width > 1:
            midpoint = F.get(
                self._literal(self.bounds[width // 2 - 1 :: width]), F.col(SLICE_COLUMN)
            )
            in_upper_half = F.when(F.col("_key") >= midpoint, 1).otherwise(0)
            rows = rows.withColumn(
                SLICE_COLUMN, 2 * F.col(SLICE_COLUMN) + in_upper_half
            )
            width //= 2
        return rows.drop("_key")

    def starts(self, spark: SparkSession) -> DataFrame:
        """Return the id and lower-bound sort key of every slice except the first."""
        bounds_df = spark.range(0, 1, numPartitions=1).select(
            F.posexplode(self._literal(self.bounds))
        )
        return bounds_df.select((F.col("pos") + 1).alias(SLICE_COLUMN), "col.*")

    def _literal(self, bounds: Sequence[str]) -> Column:
        bounds_json = F.lit(f"[{','.join(bounds)}]")
        return F.from_json(
            bounds_json, ArrayType(self.sort_key), _FULL_PRECISION_OPTIONS
        )
