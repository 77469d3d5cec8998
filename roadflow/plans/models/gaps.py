"""Impute speeds that the feed marks as missing, which would otherwise be treated as free flow."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    minute,
    try_divide,
    when,
)

from roadflow.folders import save, create_scratch_folder
from roadflow.functions.times import HOUR, floor_ntz, seconds_between
from roadflow.functions.traffic import has_segment
from roadflow.operators.dedup import dedup_by_key
from roadflow.operators.series import with_neighbours
from roadflow.plans.models.linear import fit_least_squares
from roadflow.plans.models.profile import SpeedProfile, plausible, slot_speeds
from roadflow.rules import NO_MEASUREMENT
from roadflow.schemas import ARRIVAL_ORDER, MEASUREMENT_KEY
from roadflow.sources.dataset import Dataset

# Maximum time gap at which a known speed is still informative, and the decay constant for its weight.
_MAX_NEIGHBOUR_GAP = timedelta(minutes=40)
_DECAY_SECONDS = 600


def _imputation_features() -> dict[str, Column]:
    """Build features from the nearest known speeds' deviations from the expected speed, with time decay."""
    weights, weighted_deviations = [], []
    for side in ("before", "after"):
        gap_seconds = F.abs(seconds_between(f"{side}.last_update", "last_update"))
        weight = coalesce(exp(-gap_seconds / _DECAY_SECONDS), lit(0.0))
        weights.append(weight)
        weighted_deviations.append(
            weight * (plausible(col(f"{side}.speed")) - col("expected_speed"))
        )
    mean_deviation = coalesce(
        try_divide(
            weighted_deviations[0] + weighted_deviations[1], weights[0] + weights[1]
        ),
        lit(0.0),
    )
    has_both_neighbours = col("before").isNotNull() & col("after").isNotNull()
    return {
        "interpolated": when(has_both_neighbours, mean_deviation).otherwise(0.0),
        "extrapolated": when(has_both_neighbours, 0.0).otherwise(mean_deviation),
        "near": mean_deviation * greatest(*weights),
    }


def impute_speeds(
    readings: DataFrame, holdout_condition: Column | None = None
) -> DataFrame:
    """Impute a speed for each measurement that has no speed in any of its readings.

    The estimate adjusts the segment's expected speed using the nearest known speeds before and after,
    with weights fitted by predicting known speeds from their neighbours. Observations that match
    `holdout_condition` are also imputed, and include `actual_speed` so the error can be measured.
    """
    folder = create_scratch_folder(readings.sparkSession, "speed_fill")
    speed = col("speed")
    valid_readings = readings.filter(has_segment() & (speed >= NO_MEASUREMENT))
    is_known = (
        speed >= 0 if holdout_condition is None else (speed >= 0) & ~holdout_condition
    )
    series = dedup_by_key(
        valid_readings, MEASUREMENT_KEY, [speed < 0, *ARRIVAL_ORDER]
    ).select(*MEASUREMENT_KEY, "speed", is_known.alias("known"))
    series_with_neighbours = with_neighbours(
        series,
        ["last_update", "speed"],
        _MAX_NEIGHBOUR_GAP,
        _MAX_NEIGHBOUR_GAP,
        col("known"),
    )
    series = save(
        series_with_neighbours.withColumn("hour", floor_ntz("last_update", HOUR)),
        folder,
    )

    # Join expected speeds on both segment and hour to reduce skew from high-volume segments.
    profile = SpeedProfile.learn(slot_speeds(series.filter("known")), folder)
    hourly_profile = profile.describe(
        series.select("segment_id", "hour").distinct(), "hour"
    )
    enriched = series.join(hourly_profile, ["segment_id", "hour"])

    has_no_neighbours = col("before").isNull() & col("after").isNull()
    deviation = plausible(speed) - col("expected_speed")
    model = fit_least_squares(
        enriched.filter(col("known") & ~has_no_neighbours),
        _imputation_features(),
        deviation,
    )
    adjusted_speed = greatest(
        col("expected_speed") + model.score(_imputation_features()), lit(0.0)
    )
    return enriched.filter(~col("known")).select(
        *MEASUREMENT_KEY,
        when(speed >= 0, speed).alias("actual_speed"),
        when(has_no_neighbours, col("usual_speed"))
        .otherwise(adjusted_speed)
        .alias("estimated_speed"),
    )


def missing_speed_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing historical speeds, holding out minutes 20 to 29 of each hour for evaluation."""
    holdout_condition = minute("last_update").between(20, 29)
    return impute_speeds(Dataset(spark, data_dir).readings(), holdout_condition)
