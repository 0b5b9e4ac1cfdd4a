"""Jobs that evaluate logged model predictions and hyperparameter tuning trials."""

from pyspark.sql import DataFrame, SparkSession

from morada.models import evaluation, trial_log
from morada.models.neural import Neural
from morada.models.tuning import NETWORK_GRID, expand_grid
from morada.sources.tables import read_table


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R-squared for the logged hold-out predictions."""
    return evaluation.score_logged(read_table(spark, data_dir, "logged_predictions"))


def model_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each market's logged models, using only listings with a valid prediction from every model."""
    return evaluation.build_leaderboard(
        read_table(spark, data_dir, "logged_predictions")
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's error metrics by property type and number of bedrooms."""
    predictions = read_table(spark, data_dir, "logged_predictions")
    return evaluation.errors_by_segment(
        predictions, read_table(spark, data_dir, "located_listings")
    )


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best trial of each logged tuning run."""
    return trial_log.select_best_trials(read_table(spark, data_dir, "tuning_trials"))


def pending_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the neural network grid combinations that each interrupted tuning run has not yet evaluated."""
    return trial_log.find_pending_trials(
        read_table(spark, data_dir, "tuning_trials"),
        expand_grid(Neural(), NETWORK_GRID),
    )


def hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise scores, diverged trials and best-trial counts per hyperparameter value across all tuning runs."""
    return trial_log.summarize_hyperparameter_effects(
        read_table(spark, data_dir, "tuning_trials")
    )
