"""Regression metrics as aggregate expressions. Rows where either value is null are ignored."""


def mae(actual: str, predicted: str) -> str:
    """Compute the mean absolute error."""
    return f"avg(abs({predicted} - {actual}))"


def mse(actual: str, predicted: str) -> str:
    """Compute the mean squared error."""
    return f"avg(pow({predicted} - {actual}, 2))"


def rmse(actual: str, predicted: str) -> str:
    """Compute the root mean squared error."""
    return f"sqrt({mse(actual, predicted)})"


def r2(actual: str, predicted: str) -> str:
    """Compute R-squared as 1 - SSE/SST, not as a squared correlation. It can be negative and is null for a constant target."""
    scored_actual = f"CASE WHEN {predicted} IS NOT NULL THEN {actual} END"
    return f"CASE WHEN {has_multiple_values(scored_actual)} THEN 1 - try_divide({mse(actual, predicted)}, var_pop({scored_actual})) END"


def mape(actual: str, predicted: str) -> str:
    """Compute the mean absolute percentage error, ignoring rows with a zero target."""
    return f"100 * avg(abs(try_divide({predicted} - {actual}, {actual})))"


def regression_metrics(actual: str, predicted: str) -> dict[str, str]:
    """Return the MAE, RMSE, R-squared and MAPE expressions, keyed by metric name."""
    return {
        metric.__name__: metric(actual, predicted) for metric in (mae, rmse, r2, mape)
    }


def has_multiple_values(value: str) -> str:
    """Check that a group has at least two distinct values. Variance is unreliable here: rounding can make it nonzero."""
    return f"(min({value}) < max({value}))"


def mean_and_scale(value: str) -> tuple[str, str]:
    """Return the mean and population standard deviation for standardising a column; the scale is 1 if it is constant."""
    return (
        f"if({has_multiple_values(value)}, avg({value}), min({value}))",
        f"if({has_multiple_values(value)}, stddev_pop({value}), 1D)",
    )
