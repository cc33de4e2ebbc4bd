"""Monthly repurchase propensity for each customer."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, lit, log1p, when

from panelforge.config import DEFAULT_CONFIG, Config
from panelforge.operators.customers import (
    MONTH_INDEX,
    ORDER_COUNT,
    build_customer_months,
)
from panelforge.operators.lags import lag_column_name
from panelforge.sources.scratch import materialize

log = logging.getLogger(__name__)

# Regularization keeps the coefficients finite when a feature perfectly separates the classes.
REG_PARAM = 1e-3


def predict_repurchase_propensities(
    orders: DataFrame,
    customer_col: str,
    ordered_at_col: str,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the order outcome and propensity per customer and active month after the first order.

    The latest month may be incomplete, so it is the unlabelled ``test`` split; the month before it
    is ``valid``. A logistic regression is fitted on all earlier months, using the log-transformed
    lagged order counts and months since the last and first order. Identical rows are aggregated
    into weighted examples first, so training stays cheap regardless of the number of customers.
    The log loss is logged for each labelled split.
    """
    features = [lag_column_name(ORDER_COUNT, lag) for lag in config.lags]
    features += ["months_since_last_order", "months_since_first_order"]
    panel_df = build_customer_months(orders, customer_col, ordered_at_col, config)
    panel_df = materialize(
        panel_df.filter(col("months_since_first_order") > 0), "customer-months"
    )

    month, split = col(MONTH_INDEX), lit("train")
    latest_months = panel_df.select(month).distinct().orderBy(month.desc()).head(2)
    for split_name, (split_month,) in zip(("test", "valid"), latest_months):
        split = when(month == split_month, split_name).otherwise(split)
    dataset_df = panel_df.fillna(0, features).withColumns(
        {"split_name": split, "ordered": when(split != "test", col(ORDER_COUNT) > 0)}
    )
    labelled_df = (
        dataset_df.dropna(subset="ordered")
        .groupBy("split_name", "ordered", *features)
        .count()
    )
    labelled_df = materialize(labelled_df, "outcomes")

    propensity = _fit_probability_expr(
        labelled_df.filter(col("split_name") == "train"), features
    )
    likelihood = when(col("ordered"), propensity).otherwise(1 - propensity)
    log_loss = -F.sum(col("count") * F.log(greatest(likelihood, lit(1e-15)))) / F.sum(
        "count"
    )
    for split_name, value in sorted(
        labelled_df.groupBy("split_name").agg(log_loss).collect()
    ):
        log.info("%s log loss %.5f", split_name, value)
    return dataset_df.select(
        customer_col, month, "split_name", "ordered", propensity.alias("propensity")
    )


def _fit_probability_expr(train_df: DataFrame, features: list[str]) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    The expression is constant if the training data has a single class, and null if it is empty.
    """
    label = col("ordered").cast("double")
    log_features = [log1p(name) for name in features]
    classes = [row[0] for row in train_df.select(label).distinct().collect()]
    if len(classes) < 2:
        return lit(classes[0] if classes else None).cast("double")
    examples_df = train_df.withColumns(
        {"features": array_to_vector(array(*log_features)), "label": label}
    )
    model = LogisticRegression(weightCol="count", regParam=REG_PARAM).fit(examples_df)
    terms = [
        float(weight) * value
        for weight, value in zip(model.coefficients.toArray(), log_features)
    ]
    return 1 / (1 + exp(-sum(terms, model.intercept)))
