"""Deterministic sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def sample_by_key(df: DataFrame, key_col: str, fraction: float, seed: int) -> DataFrame:
    """Sample each row with probability ``fraction``, preserving class, year and location shares in expectation.

    Selection depends only on a hash of the key and seed, so it is unaffected by row order, file layout and task
    retries. A sample with a larger fraction is a superset of one with a smaller fraction.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), key_col), 11) / 2**53
    return df.where(normalized_hash < fraction)
