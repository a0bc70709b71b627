"""Regression imputation of the actual costs missing from spending totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, lit, var_pop, when

from rxtrends.functions.numbers import safe_divide, sum_or_zero
from rxtrends.session import checkpointed

# List cost is treated as collinear with items if its residual sum of squares is below this fraction
# of its total sum of squares. Rounding error is far below this threshold and real prices far above.
_COLLINEARITY_TOLERANCE = 1e-24


def _compute_moments(df: DataFrame) -> DataFrame:
    """Compute centred moments of list cost and actual cost per month and item count.

    Rows are also grouped by ``known``, which is true when the actual cost is not null.
    """
    list_cost = col("net_cost").cast("double")
    actual_cost = col("actual_cost").cast("double")
    return (
        df.dropna(subset=["net_cost", "items"])
        .groupBy("month", "items", actual_cost.isNotNull().alias("known"))
        .agg(
            count("*").alias("count"),
            avg(list_cost).alias("cost"),
            avg(actual_cost).alias("paid"),
            var_pop(list_cost).alias("variance"),
            covar_pop(list_cost, actual_cost).alias("covariance"),
        )
        .withColumn("items", col("items").cast("double"))
    )


def _training_sum(value: Column) -> Column:
    return sum_or_zero(col("count") * value, where=col("known"))


def _missing_sum(value: Column) -> Column:
    return sum_or_zero(col("count") * value, where=~col("known"))


def impute_actual_cost(df: DataFrame) -> DataFrame:
    """Fit ``actual_cost = paid_rate * net_cost + item_fee * items`` per month and impute nulls.

    ``imputed_cost`` is the predicted total for rows without an actual cost. It and both
    coefficients are null for a month whose fit has no unique solution.

    List cost and items can be nearly collinear, which makes the normal equations ill-conditioned.
    Both costs are therefore regressed on items first, and the paid rate is fitted to the
    residuals. Both steps share a single scan of the input.
    """
    moments = checkpointed(_compute_moments(df))
    list_cost = col("cost")
    actual_cost = col("paid")
    items = col("items")
    per_item_costs = moments.groupBy("month").agg(
        safe_divide(
            _training_sum(items * list_cost), _training_sum(items * items)
        ).alias("cost_per_item"),
        safe_divide(
            _training_sum(items * actual_cost), _training_sum(items * items)
        ).alias("paid_per_item"),
    )
    list_residual = list_cost - col("cost_per_item") * items
    actual_residual = actual_cost - col("paid_per_item") * items
    residual_sum_squares = _training_sum(
        col("variance") + list_residual * list_residual
    )
    paid_rate = when(
        residual_sum_squares
        > _COLLINEARITY_TOLERANCE
        * _training_sum(col("variance") + list_cost * list_cost),
        safe_divide(
            _training_sum(col("covariance") + list_residual * actual_residual),
            residual_sum_squares,
        ),
    )
    item_fee = F.max("paid_per_item") - paid_rate * F.max("cost_per_item")
    return (
        moments.join(per_item_costs, "month")
        .groupBy("month")
        .agg(
            _training_sum(lit(1)).alias("training_rows"),
            _missing_sum(lit(1)).alias("missing_rows"),
            paid_rate.alias("paid_rate"),
            item_fee.alias("item_fee"),
            (
                paid_rate * _missing_sum(list_cost) + item_fee * _missing_sum(items)
            ).alias("imputed_cost"),
        )
    )
