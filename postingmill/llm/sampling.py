"""Bounded random sampling for fitting models and choosing range boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def random_rows(
    df: DataFrame, key_col: str, total_rows: int, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows, selected and ordered by a hash of their unique key.

    ``total_rows`` may be approximate. Rows are prefiltered to about twice the sample size during
    the scan, so the cost of the final selection does not grow with the number of partitions.
    """
    hash_bucket = F.pmod(F.xxhash64(key_col, F.lit(seed)), F.lit(max(total_rows, 1)))
    return (
        df.filter(hash_bucket < 2 * sample_size + 100)
        .orderBy(hash_bucket, key_col)
        .limit(sample_size)
    )
