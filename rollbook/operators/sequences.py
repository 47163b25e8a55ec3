"""Order-dependent calculations over groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.sources.scratch import materialize

# Maximum number of steps collected into one row.
RUN_LENGTH = 512


def add_row_positions(
    df: DataFrame, group_columns: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Add ``position``, a zero-based row number within each group. Group columns must not be null.

    Rows are split into equally sized range partitions. Each partition numbers its own rows, and only the
    per-partition row counts are combined to compute the offsets.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_columns, *order_columns).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    range_keys = [*group_columns, "range_no"]
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group_columns).orderBy("range_no")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy(*range_keys)
        .count()
        .select(*range_keys, preceding_count.alias("position"))
    )
    local_position = (
        F.row_number().over(Window.partitionBy(*range_keys).orderBy(*order_columns)) - 1
    )
    return (
        partitioned.join(offsets, range_keys)
        .withColumn("position", F.col("position") + local_position)
        .drop("range_no")
    )


def run_state_machine(
    steps: DataFrame,
    group_columns: Sequence[str],
    num_states: int,
    max_group_size: int,
    run_length: int = RUN_LENGTH,
) -> DataFrame:
    """Run a small state machine over each group, starting at 0, and add the ``state`` before each step.

    Each step has a ``position`` from `add_row_positions` and a ``transition`` array with the next state for each
    of the ``num_states`` states. Multiples of ``num_states`` in a transition accumulate, so
    ``state div num_states`` counts events. ``max_group_size`` is the number of steps in the largest group.

    This is a parallel prefix scan: each run of consecutive steps is independently reduced to one transition,
    a recursive scan computes the initial state of each run, and each run is then replayed from that state.
    """

    def apply_transition(state: Column, step: Column) -> Column:
        current = F.pmod(state, F.lit(num_states))
        return state - current + F.get(step["transition"], current.cast("int"))

    def append_next_state(acc: Column, step: Column) -> Column:
        return F.array_append(acc, apply_transition(F.element_at(acc, -1), step))

    extra_columns = [
        name for name in steps.columns if name not in (*group_columns, "position")
    ]
    run_index = F.expr(f"position div {run_length}").alias("run")
    runs = steps.groupBy(*group_columns, run_index).agg(
        F.sort_array(F.collect_list(F.struct("position", *extra_columns))).alias(
            "steps"
        )
    )
    if max_group_size <= run_length:
        runs = runs.withColumn("state", F.lit(0).cast("long"))
    else:
        runs = materialize(runs)
        all_states = F.sequence(F.lit(0).cast("long"), F.lit(num_states - 1))
        run_transition = F.transform(
            all_states, lambda state: F.aggregate("steps", state, apply_transition)
        )
        reduced_runs = runs.select(
            *group_columns,
            F.col("run").alias("position"),
            run_transition.alias("transition"),
        )
        initial_states = run_state_machine(
            reduced_runs,
            group_columns,
            num_states,
            -(-max_group_size // run_length),
            run_length,
        )
        runs = runs.join(
            initial_states.select(
                *group_columns, F.col("position").alias("run"), "state"
            ),
            [*group_columns, "run"],
        )

    step_states = F.slice(
        F.aggregate("steps", F.array("state"), append_next_state), 1, F.size("steps")
    )
    exploded = runs.select(
        *group_columns, F.inline(F.arrays_zip("steps", step_states.alias("state")))
    )
    return exploded.select(*group_columns, "steps.*", "state")
