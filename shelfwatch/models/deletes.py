"""Predict the risk that an active item will be deleted soon.

Training data comes from the history: features are computed as of one horizon before the cutoff,
and labels record whether the item was deleted between then and the cutoff. A logistic regression
trained on this data then scores items as of the cutoff. Later rows never leak into the model.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    struct,
    when,
)

from shelfwatch.functions.dates import date_literal, day_of
from shelfwatch.functions.keys import is_delete
from shelfwatch.history.log import get_dated_actions, latest_action_is_delete
from shelfwatch.storage.scratch import materialize


def _aggregate_features_and_label(cutoff: date, horizon: timedelta) -> Column:
    """Aggregate an item's state and features before ``cutoff``, and its label over the horizon."""
    as_of = date_literal(cutoff)
    process_date = col("process_date")
    past_action_time = when(process_date < as_of, process_date)
    past_delete_time = when(is_delete(), past_action_time)
    action_count = count(past_action_time)
    delete_count = count(past_delete_time)

    def days_since(timestamp: Column) -> Column:
        return datediff(as_of, day_of(timestamp))

    age_days = days_since(F.min(past_action_time))
    features = array(
        log1p(action_count),
        log1p(delete_count),
        log1p(count_if(past_delete_time >= date_literal(cutoff - 2 * horizon))),
        log1p(delete_count * 365 / (age_days + horizon.days)),
        delete_count / (action_count + 1),
        log1p(age_days),
        log1p(days_since(F.max(past_action_time))),
        log1p(days_since(coalesce(F.max(past_delete_time), F.min(past_action_time)))),
    )
    in_horizon = (process_date >= as_of) & (
        process_date < date_literal(cutoff + horizon)
    )
    return struct(
        (~latest_action_is_delete(past_action_time)).alias("active"),
        features.alias("features"),
        bool_or(is_delete() & in_horizon).alias("deleted_later"),
    )


def predict_delete_risk(
    history: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict the ``risk`` of deletion within the horizon for each item active at ``cutoff``.

    ``deleted_later`` holds the outcome observed in the history, for evaluating the predictions.
    """
    horizon = timedelta(horizon_days)
    items = materialize(
        get_dated_actions(history)
        .groupBy("item_key")
        .agg(
            _aggregate_features_and_label(cutoff - horizon, horizon).alias("earlier"),
            _aggregate_features_and_label(cutoff, horizon).alias("current"),
        )
    )
    training_items, scoring_items = (
        items.select("item_key", f"{period}.*").where("active")
        for period in ("earlier", "current")
    )
    total_count, deleted_count = training_items.agg(
        count("*"), count_if("deleted_later")
    ).first()

    # Fall back to the smoothed base rate unless the training data contains both classes.
    risk = lit((deleted_count + 1) / (total_count + 2))
    if 0 < deleted_count < total_count:
        labelled = training_items.select(
            array_to_vector(col("features")).alias("features"),
            col("deleted_later").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.001, maxIter=15).fit(labelled)
        # Score with the coefficients directly: the model references the session, which cannot be
        # serialized to tasks once it has observed metrics on a write.
        logit_terms = (
            float(coef) * col("features")[i]
            for i, coef in enumerate(model.coefficients)
        )
        risk = 1 / (1 + exp(-sum(logit_terms, lit(model.intercept))))
    return scoring_items.select("item_key", "deleted_later", risk.alias("risk"))
