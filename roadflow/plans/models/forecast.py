"""Forecast each segment's mean speed and jam risk 15 minutes ahead.

An *example* is the time slot that follows an observed slot. Its features come from earlier slots and from a
speed profile of the training period, never from the target slot, which may not have been observed yet. A
model folder stores that profile and the fitted weights, so later runs can score without retraining.
"""

from collections.abc import Callable
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    log1p,
    struct,
    when,
)

from roadflow.folders import Folder, save, create_scratch_folder
from roadflow.functions.times import QUARTER_HOUR, ntz_literal_or_now
from roadflow.functions.traffic import is_heavy
from roadflow.operators.dedup import observations
from roadflow.plans.models.linear import LinearModel, fit_least_squares, fit_logistic
from roadflow.plans.models.profile import SpeedProfile, plausible, slot_speeds
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.session import bounded_tasks
from roadflow.sinks.tables import replace_table
from roadflow.sources.dataset import Dataset

_TRAINING_CUTOFF = datetime(2024, 3, 14)
_LAG_SPEED_COLUMNS = ("mean_speed", "min_speed", "max_speed", "last_speed")
_WEIGHTS_FILE = "weights.json"


def _build_examples(slots: DataFrame) -> DataFrame:
    """Build a next-slot example from each slot, stored as `previous`. Target columns are null if unobserved."""
    segment_window = Window.partitionBy("segment_id").orderBy("slot_start")
    next_start = col("slot_start") + lit(QUARTER_HOUR)
    slot_values = struct(
        *(name for name in slots.columns if name not in ("segment_id", "slot_start"))
    )
    has_next_slot = lead("slot_start").over(segment_window) == next_start
    has_previous_slot = lag(next_start).over(segment_window) == col("slot_start")
    return slots.select(
        "segment_id",
        next_start.alias("next_start"),
        struct(*_LAG_SPEED_COLUMNS).alias("previous"),
        when(has_previous_slot, lag("mean_speed").over(segment_window)).alias(
            "second_previous_speed"
        ),
        when(has_next_slot, lead(slot_values).over(segment_window)).alias("own"),
    ).select(
        "segment_id",
        col("next_start").alias("slot_start"),
        "previous",
        "second_previous_speed",
        "own.*",
    )


def _speed_features() -> dict[str, Column]:
    second_previous_speed = coalesce("second_previous_speed", "previous.mean_speed")
    return {
        **{
            f"previous_{name}": plausible(col(f"previous.{name}"))
            for name in _LAG_SPEED_COLUMNS
        },
        "second_previous_speed": plausible(second_previous_speed),
        **{name: col(name) for name in ("base_speed", "expected_speed", "usual_speed")},
    }


def _risk_features() -> dict[str, Column]:
    """Return log-transformed speed features, since small speed changes matter most in slow traffic."""
    return {name: log1p(speed) for name, speed in _speed_features().items()}


def _train_and_save(
    slots: DataFrame,
    before: datetime,
    path: str,
    fit_fn: Callable[[DataFrame], LinearModel],
) -> None:
    folder = Folder(slots.sparkSession, path)
    training_slots = slots.filter(
        col("slot_start") <= ntz_literal_or_now(before - QUARTER_HOUR)
    )
    profile = SpeedProfile.learn(training_slots, folder)
    examples = _build_examples(profile.describe_learned(training_slots)).filter(
        col("mean_speed").isNotNull()
    )
    (folder / _WEIGHTS_FILE).write_json(asdict(fit_fn(examples)))


def _load_scoring_inputs(
    slots: DataFrame, since: datetime, path: str
) -> tuple[DataFrame, LinearModel]:
    folder = Folder(slots.sparkSession, path)
    recent_slots = slots.filter(
        col("slot_start") >= ntz_literal_or_now(since - 2 * QUARTER_HOUR)
    )
    examples = _build_examples(recent_slots).filter(
        col("slot_start") >= ntz_literal_or_now(since)
    )
    model = LinearModel(**(folder / _WEIGHTS_FILE).read_json())
    return SpeedProfile.load(folder).describe(examples, "slot_start"), model


def train_speed_model(slots: DataFrame, before: datetime, path: str) -> None:
    """Train a model of the speed change between consecutive slots and save it to a new folder."""
    speed_change = col("mean_speed") - plausible(col("previous.mean_speed"))
    _train_and_save(
        slots,
        before,
        path,
        lambda df: fit_least_squares(df, _speed_features(), speed_change),
    )


def forecast_speeds(slots: DataFrame, since: datetime, path: str) -> DataFrame:
    """Predict speeds for slots starting at or after `since`, using a saved model."""
    examples, model = _load_scoring_inputs(slots, since, path)
    previous_speed = col("previous.mean_speed")
    predicted_speed = plausible(previous_speed) + model.score(_speed_features())
    return examples.select(
        "segment_id",
        "slot_start",
        col("mean_speed").alias("actual_speed"),
        previous_speed.alias("previous_speed"),
        greatest(predicted_speed, lit(0.0)).alias("predicted_speed"),
    )


def train_jam_model(
    slots: DataFrame, before: datetime, path: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Train and save a classifier that predicts the onset of heavy traffic in the next slot."""

    def fit_classifier(examples: DataFrame) -> LinearModel:
        not_yet_jammed = examples.filter(~is_heavy(rules, "previous.min_speed"))
        return fit_logistic(
            not_yet_jammed, _risk_features(), is_heavy(rules, "min_speed")
        )

    _train_and_save(slots, before, path, fit_classifier)


def score_jam_risk(
    slots: DataFrame, since: datetime, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score jam risk with a saved model for slots at or after `since` whose previous slot had no jam."""
    examples, model = _load_scoring_inputs(slots, since, path)
    return examples.filter(~is_heavy(rules, "previous.min_speed")).select(
        "segment_id",
        "slot_start",
        is_heavy(rules, "min_speed").alias("jammed"),
        model.probability(_risk_features()).alias("risk"),
    )


def train_outlook(
    readings: DataFrame, before: datetime, models: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Train the speed and jam models on measurements prior to `before` and save them to a new folder."""
    with bounded_tasks(readings):
        slots = save(
            slot_speeds(observations(readings)),
            create_scratch_folder(readings.sparkSession, "slots"),
        )
        train_speed_model(slots, before, f"{models}/speed")
        train_jam_model(slots, before, f"{models}/jam", rules)


def write_outlook(
    readings: DataFrame,
    slot_start: datetime,
    models: str,
    database: str,
    table: str,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Write each segment's predicted speed and jam risk for one 15-minute slot, using saved models.

    Only the preceding 30 minutes are read. The risk is null for segments that are already jammed.
    """
    event_time = col("last_update")
    is_recent = (event_time >= ntz_literal_or_now(slot_start - 2 * QUARTER_HOUR)) & (
        event_time < ntz_literal_or_now(slot_start)
    )
    slots = slot_speeds(observations(readings.filter(is_recent)))
    speeds = forecast_speeds(slots, slot_start, f"{models}/speed").drop("actual_speed")
    risks = score_jam_risk(slots, slot_start, f"{models}/jam", rules).drop("jammed")
    replace_table(
        speeds.join(risks, ["segment_id", "slot_start"], "left"), database, table
    )


def _backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime,
    train_fn: Callable,
    score_fn: Callable,
) -> DataFrame:
    """Train on slots before `cutoff`, then score the remaining slots whose outcome is known."""
    readings = Dataset(spark, data_dir).readings()
    folder = create_scratch_folder(spark, "backtest")
    with bounded_tasks(readings):
        slots = save(slot_speeds(observations(readings)), folder)
        train_fn(slots, cutoff, (folder / "model").path)
        return save(score_fn(slots, cutoff, (folder / "model").path).dropna(), folder)


def speed_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = _TRAINING_CUTOFF
) -> DataFrame:
    """Forecast speeds for slots at or after `cutoff`, using a model trained on earlier slots."""
    return _backtest(spark, data_dir, cutoff, train_speed_model, forecast_speeds)


def jam_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = _TRAINING_CUTOFF
) -> DataFrame:
    """Score jam risk for slots at or after `cutoff`, using a model trained on earlier slots."""
    return _backtest(spark, data_dir, cutoff, train_jam_model, score_jam_risk)
