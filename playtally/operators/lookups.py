"""Selective key lookups in a large static table, such as for each streaming micro-batch."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from playtally.sources.workspace import new_scratch_path, materialize

ROWS_PER_BUCKET = 50_000
MAX_BUCKETS = 20_000


class LookupTable:
    """A table partitioned by a hash bucket of its key, so lookups can use partition pruning."""

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        spark = rows.sparkSession
        self.key = list(key)
        self.rows = materialize(rows, "lookup")
        self._buckets = min(
            max(1, math.ceil(self.rows.count() / ROWS_PER_BUCKET)), MAX_BUCKETS
        )
        self._bucket = pmod(xxhash64(*key), lit(self._buckets))
        self._stored = self.rows.withColumn("_bucket", self._bucket)
        if self._buckets > 1:
            path = new_scratch_path(spark, "buckets")
            self._stored.repartition("_bucket").write.partitionBy("_bucket").parquet(
                path
            )
            self._stored = spark.read.schema(self._stored.schema).parquet(path)

    def matching(self, lookup_keys: DataFrame) -> DataFrame:
        """Return rows whose key is in `lookup_keys`, a materialized table Spark broadcasts if small."""
        candidates = self._stored
        if self._buckets > 1:
            (bucket_ids,) = lookup_keys.agg(collect_set(self._bucket)).first()
            candidates = candidates.filter(
                f"_bucket IN ({', '.join(map(str, bucket_ids or [-1]))})"
            )
        return candidates.drop("_bucket").join(lookup_keys, self.key, "left_semi")
