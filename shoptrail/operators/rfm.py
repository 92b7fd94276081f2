"""Recency, frequency and monetary (RFM) scoring of buyers.

Scoring has two steps: compute four quintile cutoffs per measure, then compare each buyer
with those twelve constants, which needs neither a join nor a window. The input is read
more than once, so pass a stored or materialized DataFrame.

With n buyers in ascending order, cutoff j is the buyer at zero-based position
j * (n - 1) // 5. Ranking above that buyer is equivalent to exceeding the interpolated
quintile edge, and avoids floating-point arithmetic. ``ntile`` would give different boundaries.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from shoptrail.functions.literals import array_literal
from shoptrail.operators.ordering import add_global_row_number

RFM_MEASURES = ("recency_days", "frequency", "monetary")
NUM_SCORE_BINS = 5

# Each of these settings limits its contribution to a cutoff's rank error to about 0.1% of buyers.
_PERCENTILE_ACCURACY = 10_000
_TIE_SKETCH_SIZE = 4096
_TIE_QUANTILE_STEPS = 1000


class Cutoff(NamedTuple):
    """A boundary between two scores. Ties on ``value`` are broken by ``user_id``."""

    value: float
    user_id: int | None = None


CutoffsByMeasure = Mapping[str, Sequence[Cutoff]]


def exact_cuts(buyers: DataFrame) -> CutoffsByMeasure:
    """Compute exact cutoffs for all three measures with one distributed sort."""
    values = posexplode(array(*(col(name).cast("double") for name in RFM_MEASURES)))
    unpivoted = buyers.select(values.alias("measure", "value"), "user_id")
    numbered = add_global_row_number(unpivoted, unpivoted.columns, "position", first=0)
    n = numbered.count // len(RFM_MEASURES)
    cutoff_positions = {
        name: [i * n + pos for pos in _quintile_positions(n)]
        for i, name in enumerate(RFM_MEASURES)
    }
    cutoff_rows = numbered.rows.filter(
        col("position").isin(sum(cutoff_positions.values(), []))
    ).collect()
    cutoff_by_position = {
        row.position: Cutoff(row.value, row.user_id) for row in cutoff_rows
    }
    return {
        name: [cutoff_by_position[pos] for pos in positions]
        for name, positions in cutoff_positions.items()
    }


def approximate_cuts(buyers: DataFrame) -> CutoffsByMeasure:
    """Estimate the cutoffs in two scans without sorting, with a rank error well under 0.5%.

    The first scan computes approximate percentiles. Most buyers have a frequency of 1 or 2, so a
    value alone is not a usable cutoff: the second scan sketches the user ids within each tie.
    """
    quantiles = [step / NUM_SCORE_BINS for step in range(1, NUM_SCORE_BINS)]
    edges = buyers.agg(
        count("*").alias("n"),
        *(
            percentile_approx(name, quantiles, _PERCENTILE_ACCURACY).alias(name)
            for name in RFM_MEASURES
        ),
    ).first()
    if edges.n == 0:
        return {name: [] for name in RFM_MEASURES}
    ranked_measures = ("frequency", "monetary")
    tie_stats = buyers.agg(
        *(
            array(*(_tie_stats(name, value) for value in edges[name])).alias(name)
            for name in ranked_measures
        )
    ).first()
    cutoffs = {"recency_days": [Cutoff(value) for value in edges.recency_days]}
    for name in ranked_measures:
        cutoffs[name] = []
        for value, tie, position in zip(
            edges[name], tie_stats[name], _quintile_positions(edges.n)
        ):
            tie_quantile = min(max((position - tie.below + 0.5) / tie.size, 0), 1)
            cutoffs[name].append(
                Cutoff(value, tie.user_ids[round(tie_quantile * _TIE_QUANTILE_STEPS)])
            )
    return cutoffs


def recency_score(cutoffs: CutoffsByMeasure) -> Column:
    """Score recency from 5 (most recent) down to 1. Equal values get the same score."""
    above_flags = (
        (col("recency_days") > cutoff.value).cast("int")
        for cutoff in cutoffs["recency_days"]
    )
    return lit(NUM_SCORE_BINS) - sum(above_flags)


def rank_score(measure: str, cutoffs: CutoffsByMeasure) -> Column:
    """Score 1 to 5 by ascending rank, breaking ties by user_id so each score covers a fifth of the buyers."""
    value, user_id = col(measure), col("user_id")
    above_flags = (
        (
            (value > cutoff.value)
            | ((value == cutoff.value) & (user_id > cutoff.user_id))
        ).cast("int")
        for cutoff in cutoffs[measure]
    )
    return lit(1) + sum(above_flags)


def assign_rfm_segments(scored_df: DataFrame) -> DataFrame:
    """Add rfm_score (the three scores as digits) and rfm_segment (the first matching segment)."""
    r = col("r_score")
    f = col("f_score")
    m = col("m_score")
    segment = (
        when(least(r, f, m) >= 4, "Champions")
        .when(least(r, f) >= 3, "Loyal Customers")
        .when((r >= 4) & (f <= 2), "New Customers")
        .when((r <= 2) & (least(f, m) >= 3), "At Risk")
        .when(greatest(r, f) <= 2, "Lost")
        .otherwise("Potential")
    )
    return scored_df.withColumns(
        {"rfm_score": 100 * r + 10 * f + m, "rfm_segment": segment}
    )


def score_buyers(
    buyers: DataFrame, cutoffs: CutoffsByMeasure | None = None
) -> DataFrame:
    """Add r_score, f_score, m_score, rfm_score and rfm_segment, using exact cutoffs by default."""
    cutoffs = exact_cuts(buyers) if cutoffs is None else cutoffs
    scores = {
        "r_score": recency_score(cutoffs),
        "f_score": rank_score("frequency", cutoffs),
        "m_score": rank_score("monetary", cutoffs),
    }
    return assign_rfm_segments(buyers.withColumns(scores))


def _quintile_positions(n: int) -> list[int]:
    return (
        [step * (n - 1) // NUM_SCORE_BINS for step in range(1, NUM_SCORE_BINS)]
        if n
        else []
    )


def _tie_stats(measure: str, value: float) -> Column:
    is_tied = col(measure) == value
    sketch = kll_sketch_agg_bigint(when(is_tied, col("user_id")), _TIE_SKETCH_SIZE)
    quantiles = array_literal(
        (step / _TIE_QUANTILE_STEPS for step in range(_TIE_QUANTILE_STEPS + 1)),
        "double",
    )
    return struct(
        count_if(col(measure) < value).alias("below"),
        count_if(is_tied).alias("size"),
        kll_sketch_get_quantile_bigint(sketch, quantiles).alias("user_ids"),
    )
