"""Predict the probability of a late arrival using only schedule features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skylattice.functions.dates import flight_date
from skylattice.plans.lineage import materialize
from skylattice.sources.schemas import DELAY_THRESHOLD_MINUTES

_HOUR_SQL_TEMPLATE = "if({0} BETWEEN 0 AND 2400, {0} div 100, NULL)"

# Categorical features: each value has its own coefficient; null and unseen values have no effect.
_FEATURE_EXPRESSIONS = {
    "by_carrier": "uniquecarrier",
    "by_service": "concat(uniquecarrier, ' ', flightnum)",
    "by_origin": "origin",
    "by_dest": "dest",
    "by_departure": _HOUR_SQL_TEMPLATE.format("crsdeptime"),
    "by_arrival": _HOUR_SQL_TEMPLATE.format("crsarrtime"),
    "by_time_of_day": _HOUR_SQL_TEMPLATE.format("crsdeptime") + " div 4",
    "by_month": "month(date)",
}

# Expected effect on the log odds. Sets the L2 penalty, which shrinks coefficients of rare values.
_TYPICAL_EFFECT_SIZE = 0.15


def completed_flights(flights: DataFrame) -> DataFrame:
    """Return flights with a valid ``date`` and a known outcome, adding the ``late`` label."""
    return (
        flights.filter(
            "arrdelay IS NOT NULL AND NOT cancelled <=> 1 AND NOT diverted <=> 1"
        )
        .withColumns(
            {"date": flight_date(), "late": col("arrdelay") >= DELAY_THRESHOLD_MINUTES}
        )
        .filter("date IS NOT NULL")
    )


def train(flights: DataFrame, path: str) -> None:
    """Fit a logistic regression on ``completed_flights`` and save it to the new directory ``path``.

    Flights with identical features and label are aggregated into weighted rows, so fitting scales
    with the timetable rather than the flight count. One late and one on-time pseudo-observation are
    added so that even an empty history produces a model.
    """
    pseudo_counts = flights.sparkSession.sql(
        "SELECT explode(array(true, false)) AS late, 1L AS count"
    )
    counts = _with_features(flights).groupBy(*_FEATURE_EXPRESSIONS, "late").count()
    training_data = materialize(
        counts.unionByName(pseudo_counts, allowMissingColumns=True),
        flights="sum(count)",
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / (_TYPICAL_EFFECT_SIZE**2 * training_data.metrics["flights"]),
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURE_EXPRESSIONS), outputCol="features", numFeatures=1 << 17
    )
    labelled = training_data.frame.withColumn("label", col("late").cast("double"))
    Pipeline(stages=[hasher, regression]).fit(labelled).save(path)


def score(flights: DataFrame, path: str) -> DataFrame:
    """Add the late-arrival ``probability`` to dated flights, using the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(_with_features(flights))
    return scored.select(
        *flights.columns, vector_to_array("probability")[1].alias("probability")
    )


def _with_features(flights: DataFrame) -> DataFrame:
    return flights.selectExpr(
        "*", *(f"string({sql}) AS {name}" for name, sql in _FEATURE_EXPRESSIONS.items())
    )
