"""Train/test splitting and fold assignment."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 10
TEST_FOLDS = 3
# Test fraction and seed for random splits.
TEST_SHARE = Fraction(3, 10)
SPLIT_SEED = 7

_HASH_BITS = 64
_BITS_PER_PASS = 12


def fold_expr(id_column: str) -> str:
    """Return SQL for a row's fold, which depends only on its id and is stable as data grows."""
    return f"int(pmod({id_column}, {FOLDS}))"


def holdout_condition(id_column: str) -> str:
    """Return a SQL condition for the 30% holdout set, used for evaluation and never training."""
    return f"({fold_expr(id_column)} < {TEST_FOLDS})"


def with_random_split(
    df: DataFrame, id_column: str, test_fraction: Fraction, seed: int
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``test_fraction`` of the rows, rounded up, else 'train'.

    The test rows are those whose unique integer ids have the smallest seeded hashes, which
    can't collide. Only the hash threshold is computed, so the rows are neither sorted nor shuffled.
    """
    id_hash = F.xxhash64(F.lit(seed), id_column)
    test_count = math.ceil(df.count() * test_fraction)
    is_test = (
        _smallest_n_condition(df, id_hash, test_count) if test_count else F.lit(False)
    )
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def _smallest_n_condition(df: DataFrame, id_hash: Column, n: int) -> Column:
    """Return a condition for the ``n`` smallest hashes, using radix selection on leading bits."""
    shift = _HASH_BITS
    while True:
        shift = max(shift - _BITS_PER_PASS, 0)
        prefix = F.shiftright(id_hash, shift)
        for bucket, count in sorted(df.groupBy(prefix).count().collect()):
            if count >= n:
                break
            n -= count
        if count == n or shift == 0:
            return prefix <= bucket
        df = df.where(prefix == bucket)
