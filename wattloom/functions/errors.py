"""Error metrics that compare forecasts with actual load."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, bround, expr, greatest, try_divide


def absolute_error(
    predicted_col: str = "predicted_value", actual_col: str = "value"
) -> Column:
    """Return the absolute difference between the predicted and actual columns, in MW."""
    return expr(f"abs({predicted_col} - {actual_col})")


def relative_error(
    predicted_col: str = "predicted_value", actual_col: str = "value"
) -> Column:
    """Return the absolute error divided by the signed actual load, or null if the load is zero."""
    return try_divide(absolute_error(predicted_col, actual_col), actual_col)


def mae(predicted_col: str = "predicted_value", actual_col: str = "value") -> Column:
    """Aggregate function: return the mean absolute error."""
    return avg(absolute_error(predicted_col, actual_col))


def mape(predicted_col: str = "predicted_value", actual_col: str = "value") -> Column:
    """Aggregate function: return the mean absolute percentage error, excluding hours with zero load."""
    return avg(relative_error(predicted_col, actual_col)) * 100


def rounded_mape(
    predicted_col: str = "predicted_value", actual_col: str = "value"
) -> Column:
    """Aggregate function: return the MAPE rounded half-even to two decimals, as shown in reports."""
    return bround(mape(predicted_col, actual_col), 2)


def pinball_loss(quantile_col: str, level: float, actual_col: str = "value") -> Column:
    """Return the pinball loss of a quantile forecast. Its mean is minimized by the true quantile."""
    residual = expr(f"{actual_col} - {quantile_col}")
    return greatest(residual * level, residual * (level - 1))


def gain_over_baseline(baseline_col: str, error_col: str = "mae") -> dict[str, Column]:
    """Return the ``gain`` (MW) and ``gain_pct`` columns: the reduction in error compared with the baseline."""
    return {
        "gain": expr(f"{baseline_col} - {error_col}"),
        "gain_pct": expr(
            f"try_divide(100 * ({baseline_col} - {error_col}), {baseline_col})"
        ),
    }
