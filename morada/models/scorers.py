"""Configurable scoring metrics for model selection."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from morada.functions import metrics
from morada.functions.sql import to_named_columns
from morada.models.evaluation import mark_best
from morada.operators.quantiles import Quantile, exact_quantiles
from morada.session import materialize


@dataclass(frozen=True)
class Scorer:
    """A Spark SQL aggregate of `preco` and `prediction`, such as `max(abs(prediction - preco))`, and its direction.

    With a `quantile`, the expression is the loss of one row instead, and the score is that exact quantile of
    the losses. Unlike `percentile`, this holds no group's values in one task. Result columns bear the `name`.
    """

    expression: str
    higher_is_better: bool = False
    quantile: float | None = None
    name: str = "score"

    def __post_init__(self) -> None:
        if not self.name.isidentifier() or not 0 <= (self.quantile or 0) <= 1:
            raise ValueError(
                "a scorer's name is a plain identifier, and its quantile lies between 0 and 1"
            )

    def score(self, predictions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Compute the score for each group, replacing NaN with null."""
        metric_expr = f"nanvl(double({self.expression}), NULL)"
        if self.quantile is None:
            return predictions_df.groupBy(*group_cols).agg(
                *to_named_columns(**{self.name: metric_expr})
            )
        losses_df = materialize(
            predictions_df.select(*group_cols, *to_named_columns(loss=metric_expr))
        )
        return exact_quantiles(
            losses_df, group_cols, {self.name: Quantile("loss", self.quantile)}
        )

    def rank(
        self,
        fold_scores_df: DataFrame,
        group_cols: Sequence[str],
        param_cols: Sequence[str],
    ) -> DataFrame:
        """Aggregate each candidate's fold scores into `cv_<name>` (mean) and `cv_<name>_sd`, and flag `is_best` per group.

        Ties go to the lowest hyperparameter values. Candidates without a score are never selected.
        """
        mean_col = f"cv_{self.name}"
        agg_cols = to_named_columns(
            **{
                mean_col: f"avg({self.name})",
                f"{mean_col}_sd": f"stddev_pop({self.name})",
            }
        )
        loss_expr = f"nanvl({'-' if self.higher_is_better else ''}{mean_col}, NULL)"
        return mark_best(
            fold_scores_df.groupBy(*group_cols, *param_cols).agg(*agg_cols),
            group_cols,
            loss_expr,
            param_cols,
        )


SCORERS = {
    scorer.name: scorer
    for scorer in (
        Scorer(metrics.mae("preco", "prediction"), name="mae"),
        Scorer(metrics.rmse("preco", "prediction"), name="rmse"),
        Scorer(metrics.mape("preco", "prediction"), name="mape"),
        Scorer(metrics.r2("preco", "prediction"), higher_is_better=True, name="r2"),
        Scorer(
            "abs(try_divide(prediction - preco, preco))",
            quantile=0.5,
            name="median_error_share",
        ),
    )
}


def resolve_scorer(
    scorer: Scorer | str, higher_is_better: bool | None = None
) -> Scorer:
    """Return a `Scorer` from an instance, a name in `SCORERS`, or a SQL aggregate (treated as a loss by default)."""
    if isinstance(scorer, str):
        scorer = SCORERS.get(scorer) or Scorer(scorer)
    return (
        scorer
        if higher_is_better is None
        else replace(scorer, higher_is_better=higher_is_better)
    )
