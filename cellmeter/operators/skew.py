"""Data skew handling: skew-aware joins and hot key salting."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.predicates import all_not_null
from cellmeter.operators.partial_sums import sum_within_tasks
from cellmeter.session import fits_broadcast

# Keys beyond this limit each hold under 0.1% of the rows and are left to Spark's skew join.
_MAX_HOT_KEYS = 1000
# Salt buckets are sized so that about this many fit in one shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 8
# With little data and many partitions, smaller buckets would make nearly every key look hot.
_MIN_ROWS_PER_SALT_BUCKET = 250


def skew_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str | list[str],
    how: str = "inner",
    summable: Sequence[str] = (),
    keys_from: DataFrame | None = None,
    counted_in: str | None = None,
    partial_sums: bool = False,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on a possibly skewed ``key`` (inner, left, semi or anti join).

    A lookup within the session's broadcast threshold is broadcast to avoid shuffling the facts.
    Otherwise, one scan of the join key detects hot keys. Each is salted in proportion to its row
    count, and its lookup rows are replicated to every salt bucket.

    ``summable`` lists columns that the caller only sums. If set, the facts are pre-aggregated by
    all other columns before the shuffle, which reduces skew without that scan. If the facts are
    expensive to compute, ``keys_from`` supplies a materialized DataFrame with the same hot keys.
    If its rows each represent multiple facts, ``counted_in`` names the column holding the count.

    Full pre-aggregation requires an extra shuffle. With ``partial_sums``, each task aggregates only
    its own partition, so the facts are shuffled once but a group may yield several partial sums.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied lookup rows")
    join_keys = [key] if isinstance(key, str) else key
    if facts.select(*join_keys).dtypes != lookup.select(*join_keys).dtypes:
        raise TypeError(
            f"{key} must have one type on both sides, or its hashes would differ"
        )
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)

    if summable and partial_sums:
        return sum_within_tasks(facts, summable, order=join_keys).join(lookup, key, how)
    if summable:
        sums = [F.sum(name).alias(name) for name in summable]
        aggregated = facts.groupBy(*facts.drop(*summable).columns).agg(*sums)
        return aggregated.select(*facts.columns).join(lookup, key, how)

    salter = HotKeySalter(
        facts if keys_from is None else keys_from, *join_keys, counted_in=counted_in
    )
    salted_facts = facts.withColumn("_salt", salter.one(facts.columns))
    replicated_lookup = lookup.filter(all_not_null(*join_keys)).withColumn(
        "_salt", F.explode(salter.every())
    )
    return salted_facts.join(replicated_lookup, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


class HotKeySalter:
    """Distributes each hot key's rows across salt buckets. All other keys get salt 0.

    Construction scans the key columns of ``rows`` once. Keys are identified by hash, so they can
    have any type and length. Each row counts once unless ``counted_in`` names a weight column.
    """

    def __init__(self, rows: DataFrame, *key: str, counted_in: str | None = None):
        key_hash = F.xxhash64(*key)
        weighted_keys = rows.select(key_hash, counted_in or F.lit(1)).toDF(
            "hash", "rows"
        )
        counts_with_total = weighted_keys.rollup("hash").agg(
            F.sum("rows").alias("count")
        )
        counts = dict(
            counts_with_total.orderBy(F.desc("count")).take(_MAX_HOT_KEYS + 1)
        )
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        total_rows = counts.pop(None, 0)
        bucket_size = max(
            math.ceil(total_rows / num_partitions / _SALT_BUCKETS_PER_PARTITION),
            _MIN_ROWS_PER_SALT_BUCKET,
        )
        buckets_by_hash = {
            value: math.ceil(count / bucket_size)
            for value, count in counts.items()
            if count > bucket_size
        }

        self._pieces = F.lit(1)
        if buckets_by_hash:
            num_buckets = F.map_from_arrays(
                F.lit(list(buckets_by_hash)), F.lit(list(buckets_by_hash.values()))
            )[key_hash]
            self._pieces = F.when(
                key_hash.isin(list(buckets_by_hash)), num_buckets
            ).otherwise(1)

    def one(self, columns: Sequence[str]) -> Column:
        """Return the row's salt. Unlike a random salt, it is deterministic across task retries."""
        return F.pmod(F.hash(F.spark_partition_id(), *columns), self._pieces)

    def every(self) -> Column:
        """Return an array of all salt values for the row's key."""
        return F.sequence(F.lit(0), self._pieces - 1)
