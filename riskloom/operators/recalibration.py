"""Monotonic recalibration of scores to observed default rates."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame

from riskloom.functions.bands import get_band_field
from riskloom.functions.sql import aggregate, extend
from riskloom.runtime import persisted
from riskloom.schema import LABEL, SCORE

CALIBRATED = f"calibrated_{SCORE}"


def recalibrate(scores: DataFrame, cases: DataFrame) -> DataFrame:
    """Add ``calibrated_pd_1`` and its ``risk_band``, both null if there are no labelled cases.

    Fits an isotonic regression of label on score, interpolated linearly between observed scores and
    constant outside their range. Equal scores are aggregated before fitting. MLlib then pools each
    score range in a separate task, and only the remaining steps leave the executors.
    """
    default_rates = aggregate(
        cases, [SCORE], {"rate": f"avg({LABEL})", "cases": "double(count(*))"}
    )
    with persisted(default_rates):
        if default_rates.isEmpty():
            calibrated = extend(scores, {CALIBRATED: "CAST(NULL AS double)"})
        else:
            estimator = IsotonicRegression(
                featuresCol=SCORE,
                labelCol="rate",
                weightCol="cases",
                predictionCol=CALIBRATED,
            )
            calibrated = estimator.fit(default_rates).transform(scores)
    return extend(calibrated, {"risk_band": get_band_field(f"round({CALIBRATED}, 9)")})
