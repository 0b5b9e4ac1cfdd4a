"""Queries over the neural network tuning log: best trials, pending trials and hyperparameter effects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from morada.functions.formats import format_plain
from morada.functions.numbers import finite_or_default, is_finite
from morada.functions.sql import with_columns, comma_separated, to_named_columns
from morada.models.neural import Neural
from morada.models.tuning import NETWORK_GRID, trial_table


def select_best_trials(trials_df: DataFrame) -> DataFrame:
    """Return one row per run with its lowest finite MAE, breaking ties by the lowest trial number."""
    trial_struct = (
        f"struct(mae, trial_no, transacao, {comma_separated(NETWORK_GRID)}, rmse, r2)"
    )
    trials_by_run = _deduplicate_trials(trials_df).groupBy("run_id")
    best_df = trials_by_run.agg(
        *to_named_columns(
            trials="count(*)",
            scored=f"count_if({is_finite('mae')})",
            best=f"min({trial_struct}) FILTER (WHERE {is_finite('mae')})",
        )
    )
    columns = ("trial_no", "transacao", *NETWORK_GRID, "mae", "rmse", "r2")
    return best_df.select(
        "run_id", "trials", "scored", *(f"best.{column}" for column in columns)
    )


def find_pending_trials(trials_df: DataFrame, grid: Sequence[Neural]) -> DataFrame:
    """Return the grid configurations that each run has not logged yet."""
    max_trial_no = len(grid) - 1
    logged_df = trials_df.groupBy("run_id").agg(
        *to_named_columns(
            done=f"collect_set(trial_no) FILTER (WHERE trial_no BETWEEN 0 AND {max_trial_no})"
        )
    )
    pending_df = logged_df.selectExpr(
        "run_id",
        f"explode(array_except(sequence(0L, {max_trial_no}L), done)) AS trial_no",
    )
    grid_df = broadcast(trial_table(trials_df.sparkSession, grid))
    return pending_df.join(grid_df, "trial_no").select(
        "run_id", "trial_no", *NETWORK_GRID
    )


def summarize_hyperparameter_effects(trials_df: DataFrame) -> DataFrame:
    """Count trials, divergences and wins per market and hyperparameter value, with the mean and stddev of `r2`."""
    unique_trials_df = with_columns(
        _deduplicate_trials(trials_df), won="false", r2=finite_or_default("r2")
    )
    best_trials_df = (
        select_best_trials(trials_df)
        .where("scored > 0")
        .selectExpr("transacao", *NETWORK_GRID, "mae", "true AS won")
    )
    dtypes = dict(trials_df.dtypes)
    stack_args = comma_separated(
        f"'{param}', {format_plain(param) if dtypes[param] == 'double' else f'string({param})'}"
        for param in NETWORK_GRID
    )
    unpivoted_df = unique_trials_df.unionByName(
        best_trials_df, allowMissingColumns=True
    ).selectExpr(
        "transacao",
        "mae",
        "r2",
        "won",
        f"stack({len(NETWORK_GRID)}, {stack_args}) AS (axis, setting)",
    )
    return unpivoted_df.groupBy("transacao", "axis", "setting").agg(
        *to_named_columns(
            trials="count_if(NOT won)",
            diverged=f"count_if({is_finite('mae')} IS NOT TRUE)",
            mean_r2="avg(r2)",
            sd_r2="stddev_pop(r2)",
            wins="count_if(won)",
        )
    )


def _deduplicate_trials(trials_df: DataFrame) -> DataFrame:
    return trials_df.select(
        "run_id", "trial_no", "transacao", *NETWORK_GRID, "mae", "rmse", "r2"
    ).distinct()
