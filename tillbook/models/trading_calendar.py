"""Model daily sales seasonality by day of week, day of month and month of year."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    dayofmonth,
    lit,
    sequence,
    var_pop,
)

from tillbook.schema import DATE_COLUMN

_CYCLE_LENGTHS = (7, 31, 12)
_NUM_ITERATIONS = 5


def _places(day: Column) -> list[Column]:
    return [F.weekday(day), dayofmonth(day) - 1, F.month(day) - 1]


@dataclass(frozen=True)
class TradingCalendar:
    """Seasonal factors, centred on 1, for weekday, day of month and month. A day's weight is their product."""

    factors: tuple[list[float], ...]

    @classmethod
    def fit(cls, sales: DataFrame) -> "TradingCalendar":
        """Fit the factors to the chain's daily net sales, aggregated to at most 7 x 31 x 12 rows."""
        daily_totals = (
            sales.groupBy(DATE_COLUMN)
            .agg(F.sum("netsales").cast("double").alias("total"))
            .filter("total > 0")
        )
        summary = daily_totals.groupBy(*_places(col(DATE_COLUMN))).agg(
            F.count("*"), avg("total"), var_pop("total")
        )
        stats = np.array(sorted(summary.collect()), dtype=float).reshape(
            -1, len(_CYCLE_LENGTHS) + 3
        )
        positions, (count, mean, variance) = stats[:, :3].astype(int).T, stats[:, 3:].T
        factors = [np.ones(cycle_length) for cycle_length in _CYCLE_LENGTHS]
        for _ in range(_NUM_ITERATIONS if len(stats) else 0):
            for i, cycle_length in enumerate(_CYCLE_LENGTHS):
                other_factors = np.prod(
                    [
                        factors[j][positions[j]]
                        for j in range(len(_CYCLE_LENGTHS))
                        if j != i
                    ],
                    axis=0,
                )
                factors[i] = _estimate_shrunk_factors(
                    positions[i],
                    cycle_length,
                    count,
                    mean / other_factors,
                    variance / other_factors**2,
                )
        return cls(tuple(factor.tolist() for factor in factors))

    def weight(self, day: Column) -> Column:
        """Return the day's expected sales relative to an average day."""
        weekday, day_of_month, month = (
            lit(factor)[index] for factor, index in zip(self.factors, _places(day))
        )
        return weekday * day_of_month * month

    def weight_between(self, start: Column, end: Column) -> Column:
        """Sum the daily weights from ``start`` to ``end``, inclusive."""
        return aggregate(
            sequence(start, end), lit(0.0), lambda acc, day: acc + self.weight(day)
        )


def _estimate_shrunk_factors(
    position: np.ndarray,
    cycle_length: int,
    count: np.ndarray,
    mean: np.ndarray,
    variance: np.ndarray,
) -> np.ndarray:
    """Estimate each cycle position's mean relative to the overall mean, shrunk towards 1 to account for noise."""
    overall_mean = np.average(mean, weights=count)
    day_counts = np.bincount(position, count, cycle_length)
    deviation = np.bincount(
        position, count * (mean - overall_mean), cycle_length
    ) / np.maximum(day_counts, 1)
    residual_sum_squares = np.sum(
        count * (variance + (mean - overall_mean - deviation[position]) ** 2)
    )
    degrees_of_freedom = count.sum() - np.count_nonzero(day_counts)
    if degrees_of_freedom == 0:
        return np.ones(cycle_length)
    noise = residual_sum_squares / degrees_of_freedom / np.maximum(day_counts, 1)
    signal = np.mean((deviation**2 - noise)[day_counts > 0])
    return (
        1 + deviation / overall_mean * signal / (signal + noise)
        if signal > 0
        else np.ones(cycle_length)
    )
