"""Raking: scale a table by one factor per row and one per column until its marginals match the target totals.

Iterative proportional fitting converges slowly when parts of the table are weakly coupled, so the division factors
are found by Newton's method, and each store is then rescaled to its own total. Divisions are partitioned into blocks,
each block's Newton system is solved in a task, and conjugate directions account for the coupling between blocks.
The cells stay in long format throughout, and only a few aggregates are collected to the driver.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit, pmod, xxhash64

from tillbook.functions.periods import Comparison
from tillbook.operators.compare import compare
from tillbook.operators.ordering import with_dense_index
from tillbook.operators.presentation import as_doubles
from tillbook.workspace import materialize

_CELL_KEYS = ("store_code", "div")
_ROUNDING_TOLERANCE = 1e-13
_STORES_PER_TASK = 2048
# Multiples of the damped step size to try in the line search.
_STEP_MULTIPLIERS = (2, 4, 8)


def raked_sales(
    sales: DataFrame, windows: Comparison, block_divisions: int = 1024
) -> DataFrame:
    """Compute the raked baseline for each store and division with positive net sales in both years.

    ``expected`` is last year's value scaled to this year's store and division totals, and ``performance``
    is this year's value divided by ``expected``. The fit iterates until it converges to within rounding error.
    """
    totals = compare(sales, windows, _CELL_KEYS, ["netsales"]).filter(
        "netsales_cur > 0 AND netsales_prev > 0"
    )
    cells = materialize(as_doubles(totals))
    n_store_buckets = math.ceil(
        max(cells.select("store_code").distinct().count(), 1) / _STORES_PER_TASK
    )

    fitted = _update_log_factors(
        with_dense_index(cells, "div").withColumn("expected", col("netsales_prev")),
        lit(0.0),
    )
    while (
        not _compute_marginals(fitted)
        .filter(F.abs("missing") > col("target") * _ROUNDING_TOLERANCE)
        .isEmpty()
    ):
        proposed = fitted.join(
            _compute_block_newton_steps(fitted, block_divisions, n_store_buckets),
            "slot",
        )
        proposed = materialize(
            proposed.withColumns(
                {name: _centre_within_store(name) for name in ("step", "last_move")}
            )
        )
        direction, range_bound = _compute_conjugate_direction(proposed)
        if range_bound < _ROUNDING_TOLERANCE:
            break
        fitted = _update_log_factors(
            proposed, direction * _find_step_size(proposed, direction, range_bound)
        ).drop("step")
    return fitted.select(
        *cells.columns, "expected", expr("netsales_cur / expected").alias("performance")
    )


def _sum_over_store(value: Column | str) -> Column:
    return F.sum(value).over(Window.partitionBy("store_code"))


def _centre_within_store(name: str) -> Column:
    """Subtract the per-store weighted mean from a log-factor update, since rescaling the store cancels that mean."""
    return col(name) - _sum_over_store(col(name) * col("expected")) / _sum_over_store(
        "expected"
    )


def _update_log_factors(cells: DataFrame, delta: Column) -> DataFrame:
    """Add ``delta`` to the log factors and rescale each store to its total."""
    scaled = col("expected") * exp(delta)
    share = scaled / _sum_over_store(scaled)
    total = _sum_over_store("netsales_cur")
    return materialize(
        cells.withColumns(
            {"share": share, "expected": share * total, "last_move": delta}
        )
    )


def _compute_marginals(fitted: DataFrame) -> DataFrame:
    aggs = expr("sum(netsales_cur) AS target"), expr(
        "sum(netsales_cur - expected) AS missing"
    )
    return fitted.groupBy("slot").agg(*aggs)


def _compute_block_newton_steps(
    fitted: DataFrame, block_divisions: int, n_store_buckets: int
) -> DataFrame:
    """Compute each division's Newton ``step``, holding the divisions in all other blocks fixed."""

    def compute_partial_hessian(cells: pa.Table) -> pa.Table:
        store_idx = (
            cells["store_code"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        div_idx = cells["slot"].to_numpy() % block_divisions
        expected, share = np.zeros((2, store_idx.max() + 1, div_idx.max() + 1))
        expected[store_idx, div_idx], share[store_idx, div_idx] = (
            cells["expected"].to_numpy(),
            cells["share"].to_numpy(),
        )
        # Sum the coupling terms to get the diagonal. Subtracting totals would lose weak couplings to rounding error.
        coupling = expected.T @ share
        np.fill_diagonal(coupling, 0)
        hessian = (
            np.diag(coupling.sum(axis=1) + expected.T @ (1 - share.sum(axis=1)).clip(0))
            - coupling
        )
        row, column = np.nonzero(hessian)
        block = np.full(len(row), cells["block"][0].as_py())
        return pa.table(
            {
                "block": block,
                "row": row,
                "column": column,
                "value": hessian[row, column],
            }
        )

    def solve_block(marginals: pa.Table, entries: pa.Table) -> pa.Table:
        marginals = marginals.sort_by("slot")
        scale = np.sqrt(marginals["target"].to_numpy())
        hessian = np.zeros((len(marginals), len(marginals)))
        hessian[entries["row"].to_numpy(), entries["column"].to_numpy()] = entries[
            "value"
        ].to_numpy()
        # Scaling all coupled divisions equally has no effect, so the Hessian can be singular and needs slight damping.
        system = (
            hessian / np.outer(scale, scale)
            + np.eye(len(scale)) * _ROUNDING_TOLERANCE / 10
        )
        step = np.linalg.solve(system, marginals["missing"].to_numpy() / scale) / scale
        return pa.table({"slot": marginals["slot"], "step": step})

    block = expr(f"slot DIV {block_divisions}")
    store_bucket = pmod(xxhash64("store_code"), n_store_buckets)
    hessian = (
        fitted.select(
            "store_code",
            "slot",
            "expected",
            "share",
            block.alias("block"),
            store_bucket.alias("stores"),
        )
        .groupBy("block", "stores")
        .applyInArrow(
            compute_partial_hessian, "block long, row long, column long, value double"
        )
        .groupBy("block", "row", "column")
        .agg(F.sum("value").alias("value"))
    )
    by_block = _compute_marginals(fitted).withColumn("block", block).groupBy("block")
    return by_block.cogroup(hessian.groupBy("block")).applyInArrow(
        solve_block, "slot long, step double"
    )


def _compute_conjugate_direction(proposed: DataFrame) -> tuple[Column, float]:
    """Return the Newton direction in the span of ``step`` and ``last_move``, and a bound on its range in any store."""
    grad_step, grad_prev, hess_step, hess_cross, hess_prev, *ranges = (
        proposed.selectExpr(
            "sum((netsales_cur - expected) * step)",
            "sum((netsales_cur - expected) * last_move)",
            "sum(expected * step * step)",
            "sum(expected * step * last_move)",
            "sum(expected * last_move * last_move)",
            "max(step) - min(step)",
            "max(last_move) - min(last_move)",
        ).first()
    )
    scale = np.sqrt([hess_step or 1, hess_prev or 1])
    hessian = np.array([[hess_step, hess_cross], [hess_cross, hess_prev]]) / np.outer(
        scale, scale
    )
    weights = (
        np.linalg.lstsq(hessian, [grad_step, grad_prev] / scale, rcond=1e-9)[0] / scale
    )
    return col("step") * float(weights[0]) + col("last_move") * float(
        weights[1]
    ), float(np.abs(weights) @ ranges)


def _find_step_size(
    proposed: DataFrame, direction: Column, range_bound: float
) -> float:
    """Choose a step size by line search.

    Start from a damped step that always improves the fit (Sun and Tran-Dinh, 2019), and increase it while the
    directional derivative remains positive.
    """
    damped_step = math.log1p(range_bound) / range_bound
    if range_bound < 0.1:
        return damped_step

    def compute_slope(multiplier: int) -> Column:
        scaled = col("expected") * exp(direction * damped_step * multiplier)
        mean = F.sum(scaled * direction) / F.sum(scaled)
        return (
            F.sum(col("netsales_cur") * direction) - F.sum("netsales_cur") * mean
        ).alias(f"slope{multiplier}")

    slopes = (
        proposed.groupBy("store_code")
        .agg(*map(compute_slope, _STEP_MULTIPLIERS))
        .groupBy()
        .sum()
        .first()
    )
    return damped_step * max(
        (
            multiplier
            for multiplier, slope in zip(_STEP_MULTIPLIERS, slopes)
            if slope > 0
        ),
        default=1,
    )
