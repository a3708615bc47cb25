"""Forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, try_divide


def build_error_metrics(actual: Column, forecast: Column) -> dict[str, Column]:
    """Build aggregate expressions for mean error (ME), MAE, RMSE, MPE and MAPE.

    The percentage metrics exclude periods whose actual value is 0.
    """
    error = actual - forecast
    pct_error = try_divide(100 * error, actual)
    return {
        "me": avg(error),
        "mae": avg(F.abs(error)),
        "rmse": sqrt(avg(error * error)),
        "mpe": avg(pct_error),
        "mape": avg(F.abs(pct_error)),
    }
