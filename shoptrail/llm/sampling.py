"""Size-limited sampling for classifiers that are trained in a single process."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 1 << 40
_OVERSAMPLING_FACTOR = 8


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` distinct rows, selected and ordered deterministically by a hash of their values.

    Rows are prefiltered on the hash, so about ``8 * max_rows`` rows are shuffled regardless of the number of tasks.
    """
    row_hash = pmod(xxhash64(*df.columns), lit(_HASH_RANGE))
    candidates = df.filter(
        row_hash
        <= _HASH_RANGE * min(1.0, _OVERSAMPLING_FACTOR * max_rows / max(df.count(), 1))
    )
    return candidates.distinct().orderBy(row_hash, *df.columns).limit(max_rows)
