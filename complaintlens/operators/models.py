"""Two predictive jobs built from DataFrame aggregates: a risk score and a volume forecast.

**Untimely-response risk.** A naive Bayes scorer with smoothed target encoding: for
each categorical feature the training rows give, per value, the count of untimely
answers and of all answers (one aggregate per feature, shuffled by the feature value
after partial aggregation); the score of a complaint is the logistic of the prior
log-odds plus, per feature, the smoothed log-odds shift of its value. Fitting is one
pass per feature; scoring is a join with each small per-value table, which Spark
broadcasts when the measured table is small enough. Unseen values contribute nothing.

**Monthly volume forecast.** A log-linear trend in complaints per calendar day,
fitted by least squares with the built-in ``regr_slope``/``regr_intercept`` aggregates
over the monthly mart, then scaled back by the number of days of each forecast month.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..storage import written_once

RISK_FEATURES = (
    "product",
    "sub_product",
    "issue",
    "company_name",
    "state_code",
    "submitted_via",
    "received_quarter",
    "received_weekday",
)
SMOOTHING = 20.0
SCORE_FROM = date(2025, 1, 1)


def _label() -> Column:
    return F.when(F.col("timely_response") == "No", 1).otherwise(0)


def fit_risk_encodings(train: DataFrame, features=RISK_FEATURES, smoothing: float = SMOOTHING):
    """The prior untimely rate, and per feature a table (value, log-odds shift).

    All feature counts come from one pass: the rows are unpivoted into (feature, value,
    label), partially aggregated per task, and shuffled once by (feature, value).
    """
    labeled = train.select(*[F.col(f).cast("string").alias(f) for f in features], _label().alias("_y"))
    n, pos = labeled.agg(F.count(F.lit(1)), F.coalesce(F.sum("_y"), F.lit(0))).first()
    p = (pos + 0.5) / (n + 1.0)
    prior = math.log(p / (1 - p))
    long = labeled.select("_y", F.inline(F.array(*[
        F.struct(F.lit(f).alias("_feature"), F.col(f).alias("_value")) for f in features
    ])))
    counts = long.groupBy("_feature", "_value").agg(F.sum("_y").alias("_pos"), F.count(F.lit(1)).alias("_n"))
    shift = F.log((F.col("_pos") + smoothing * p) / (F.col("_n") - F.col("_pos") + smoothing * (1 - p))) - F.lit(prior)
    # Read once per feature when scoring, so it is fitted and written once. Its measured
    # size lets Spark broadcast it rather than shuffle all complaints by a skewed feature.
    table = written_once(counts.select("_feature", "_value", shift.alias("_w")), "risk_encodings")
    encodings = {
        f: table.filter(F.col("_feature") == f).select(F.col("_value").alias(f"_v_{f}"), F.col("_w").alias(f"_w_{f}"))
        for f in features
    }
    return prior, encodings


def score_risk(rows: DataFrame, prior: float, encodings: dict[str, DataFrame]) -> DataFrame:
    """Adds ``score`` in [0, 1]: higher means an untimely response is likelier.

    Each per-value table has one row per distinct feature value; Spark broadcasts it
    when its measured size is small and otherwise shuffles, so no size is assumed.
    """
    scored = rows
    logit = F.lit(prior)
    for feature, table in encodings.items():
        scored = scored.join(table, F.col(feature).cast("string") == F.col(f"_v_{feature}"), "left")
        logit = logit + F.coalesce(F.col(f"_w_{feature}"), F.lit(0.0))
    return scored.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(-logit)))


def timely_response_risk_model(fact: DataFrame, score_from: date = SCORE_FROM) -> DataFrame:
    """Scores complaints received from ``score_from`` on, trained on earlier complaints.

    Only rows with a known timeliness take part. Outcome and timeliness columns are
    never used as features.
    """
    known = fact.filter(F.col("has_timely_response_status") == 1)
    train = known.filter(F.col("date_received") < F.lit(score_from))
    target = known.filter(F.year("date_received") == score_from.year)
    prior, encodings = fit_risk_encodings(train)
    scored = score_risk(target.select("complaint_id", "date_received", *RISK_FEATURES), prior, encodings)
    return scored.select("complaint_id", "date_received", "company_name", "product", "score")


FORECAST_FROM = date(2025, 1, 1)


def monthly_volume_forecast(monthly: DataFrame, forecast_from: date = FORECAST_FROM) -> DataFrame:
    """Forecast complaint volume for the months from ``forecast_from`` (within that year).

    The two trend parameters are fitted by one aggregate over the monthly history and
    applied to the forecast months as literals.
    """
    days = F.dayofmonth(F.last_day("month_start")).cast("double")
    t = (F.year("month_start") * 12 + F.month("month_start")).cast("double")
    history = monthly.filter(F.col("month_start") < F.lit(forecast_from)).filter(F.col("complaint_volume") > 0)
    slope, intercept = history.agg(
        F.regr_slope(F.log(F.col("complaint_volume") / days), t),
        F.regr_intercept(F.log(F.col("complaint_volume") / days), t),
    ).first()
    target = monthly.filter(F.year("month_start") == forecast_from.year).select("month_start")
    if slope is None or intercept is None:
        return target.select("month_start", F.lit(None).cast("double").alias("forecast_volume"))
    forecast = F.exp(F.lit(intercept) + F.lit(slope) * t) * days
    return target.select("month_start", F.greatest(forecast, F.lit(0.0)).alias("forecast_volume"))
