"""Solver for linear systems with one unknown per DataFrame row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.sources.scratch import materialize_with_metrics, release


def solve_conjugate_gradient(
    system: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int = 1000,
) -> DataFrame:
    """Solve ``A x = target`` for a symmetric positive definite matrix ``A`` and add ``x`` as ``solution``.

    ``system`` must also hold the matrix's ``diagonal``. ``matvec`` adds the column ``product``, the matrix
    times the column ``vector``. The solver converges once no residual exceeds ``tolerance`` times its diagonal.

    This variant (Chronopoulos and Gear, 1989) computes both inner products of an iteration together.
    Each iteration is therefore one write, which also collects the three metrics needed for the next.
    """
    vector = F.col("vector")
    residual = F.col("residual")
    zero = F.lit(0.0)
    state = system.withColumns(
        {
            "solution": zero,
            "residual": F.col("target"),
            "direction": zero,
            "image": zero,
        }
    )
    step_size = previous_norm = None
    materialized: list[DataFrame] = []
    for _ in range(max_iterations):
        state, metrics = materialize_with_metrics(
            matvec(state.withColumn("vector", residual / F.col("diagonal"))),
            norm=F.sum(residual * vector),
            curvature=F.sum(F.col("product") * vector),
            worst=F.zeroifnull(F.max(F.abs(vector))),
        )
        release(*materialized)
        materialized = [state]
        if metrics["worst"] <= tolerance:
            return state.select(*system.columns, "solution")
        norm = metrics["norm"]
        beta = norm / previous_norm if step_size else 0.0
        step_size = norm / (
            metrics["curvature"] - (beta * norm / step_size if step_size else 0.0)
        )
        previous_norm = norm
        direction = vector + beta * F.col("direction")
        direction_product = F.col("product") + beta * F.col("image")
        updates = {
            "solution": F.col("solution") + step_size * direction,
            "residual": residual - step_size * direction_product,
        }
        state = state.withColumns(
            {"direction": direction, "image": direction_product, **updates}
        ).drop("product")
    raise RuntimeError(f"no solution within {tolerance} after {max_iterations} steps")
