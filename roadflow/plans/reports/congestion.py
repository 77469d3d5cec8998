"""Congestion reports: location, timing and duration of heavy traffic, and related conditions."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    desc,
    hour,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    row_number,
    trim,
    when,
)

from roadflow.folders import save, create_scratch_folder
from roadflow.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    ntz_literal_or_now,
    ntz_to_date,
    ntz_to_micros,
    to_utc,
    timestamp_literal,
    to_micros,
    micros_between,
    seconds_between,
)
from roadflow.functions.traffic import TRAFFIC_CLASSES, is_heavy, traffic_class
from roadflow.operators.dedup import get_latest_per_segment, observations
from roadflow.operators.screening import filter_valid_readings
from roadflow.operators.series import (
    CONTINUITY,
    find_runs,
    with_neighbours,
    with_trailing_totals,
)
from roadflow.operators.skew import PartialAggregate, with_group_totals
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.schemas import COORDINATES, MEASUREMENT_KEY
from roadflow.sources.dataset import Dataset


def get_latest_readings_as_of(
    readings: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each segment's latest reading published by `as_of`, evaluating validity and age at that time."""
    clock = to_utc(as_of)
    published_readings = readings.filter(
        col("publish_time") <= timestamp_literal(as_of)
    )
    return get_latest_per_segment(
        filter_valid_readings(published_readings, clock, rules)
    ).select(
        *MEASUREMENT_KEY,
        "speed",
        traffic_class(rules).alias("traffic"),
        "street",
        "direction",
        *COORDINATES,
        seconds_between("last_update", ntz_literal_or_now(clock)).alias("age_seconds"),
    )


def rank_congested_segments(
    observations_df: DataFrame,
    register: DataFrame,
    top_n: int = 20,
    min_observations: int = 6,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each date's `top_n` segments by share of heavy traffic, enriched from the register."""
    rank_window = Window.partitionBy("update_date").orderBy(
        desc("heavy_share"), desc("observations"), "segment_id"
    )
    ranked = (
        observations_df.groupBy(
            ntz_to_date("last_update").alias("update_date"), "segment_id"
        )
        .agg(
            F.count("*").alias("observations"),
            (count_if(is_heavy(rules)) / F.count("*")).alias("heavy_share"),
        )
        .filter((col("observations") >= min_observations) & (col("heavy_share") > 0))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    return ranked.join(register, "segment_id", "left").select(
        "update_date",
        "place",
        "segment_id",
        "street",
        "direction",
        "observations",
        "heavy_share",
    )


def find_congestion_episodes(
    observations_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find continuous runs of heavy traffic. `cleared_at` is null if the sensor stopped reporting first."""
    runs = find_runs(
        observations_df.withColumn("heavy", is_heavy(rules)),
        same=["heavy"],
        max_gap=CONTINUITY,
        measures={
            "min_speed": PartialAggregate(F.min("speed"), F.min),
            "speed_sum": PartialAggregate(F.sum("speed"), F.sum),
        },
        keep=col("heavy"),
    )
    has_cleared = micros_between("run_end", "next_start") <= to_micros(CONTINUITY)
    return runs.select(
        "segment_id",
        col("run_start").alias("episode_start"),
        col("run_end").alias("last_heavy"),
        when(has_cleared, col("next_start")).alias("cleared_at"),
        col("run_length").alias("observations"),
        "min_speed",
        (col("speed_sum") / col("run_length")).alias("mean_speed"),
    )


def compute_class_durations(
    observations_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the seconds each segment spent in each traffic class per date.

    An observation's class applies until the next observation, capped at `CONTINUITY`.
    """
    with_next = with_neighbours(observations_df, ["last_update"], ahead=CONTINUITY)
    micros_to_next = micros_between("last_update", "after.last_update")
    intervals = with_next.select(
        "segment_id",
        ntz_to_date("last_update").alias("date"),
        traffic_class(rules).alias("traffic"),
        coalesce(micros_to_next, lit(to_micros(CONTINUITY))).alias("held"),
        (to_micros(DAY) - pmod(ntz_to_micros("last_update"), to_micros(DAY))).alias(
            "until_midnight"
        ),
    )
    durations_by_day = array(
        least("held", "until_midnight"), col("held") - col("until_midnight")
    )

    def sum_class_seconds(class_name: str) -> Column:
        total_micros = F.sum(
            when(col("traffic") == class_name, col("part")).otherwise(0)
        )
        return (total_micros / MICROS_PER_SECOND).alias(f"{class_name}_seconds")

    return (
        intervals.select("*", posexplode(durations_by_day).alias("days_on", "part"))
        .filter(col("part") > 0)
        .groupBy("segment_id", date_add("date", "days_on").alias("traffic_date"))
        .agg(*map(sum_class_seconds, TRAFFIC_CLASSES))
    )


def compute_transition_rates(
    observations_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute traffic class transition counts and probabilities by hour of day."""
    from_class_window = Window.partitionBy("hour_of_day", "from_traffic")
    return (
        with_neighbours(observations_df, ["speed"], ahead=CONTINUITY)
        .filter(col("after").isNotNull())
        .groupBy(
            hour("last_update").alias("hour_of_day"),
            traffic_class(rules).alias("from_traffic"),
            traffic_class(rules, "after.speed").alias("to_traffic"),
        )
        .agg(F.count("*").alias("transitions"))
        .withColumn(
            "probability",
            col("transitions") / F.sum("transitions").over(from_class_window),
        )
    )


def find_slowdowns(
    observations_df: DataFrame,
    lookback: timedelta = timedelta(minutes=30),
    min_observations: int = 3,
    speed_ratio: float = 0.5,
) -> DataFrame:
    """Find observations below `speed_ratio` times the segment's mean speed over the preceding `lookback`."""
    trailing_count = col("trailing_count")
    trailing_sum = col("trailing_sum")
    return (
        with_trailing_totals(observations_df, "speed", lookback)
        .filter(
            (trailing_count >= min_observations)
            & (col("speed") * trailing_count < speed_ratio * trailing_sum)
        )
        .select(
            *MEASUREMENT_KEY,
            "speed",
            trailing_count.alias("recent_count"),
            (trailing_sum / trailing_count).alias("recent_mean"),
        )
    )


def compare_speeds_by_notice(observations_df: DataFrame) -> DataFrame:
    """Compare the mean speed for each road notice with the same segments' baseline without a notice."""
    notice = coalesce(lower(trim("comments")), lit("")).alias("notice")
    segment_stats = observations_df.groupBy("segment_id", notice).agg(
        F.count("*").alias("count"), F.sum("speed").alias("speed_sum")
    )
    segment_stats = save(
        segment_stats, create_scratch_folder(observations_df.sparkSession, "notices")
    )
    count = col("count")
    has_no_notice = col("notice") == ""
    baseline = PartialAggregate(
        F.max(when(has_no_notice, col("speed_sum") / count)), F.max
    )
    return (
        with_group_totals(
            segment_stats, ["segment_id"], ["notice"], {"baseline": baseline}
        )
        .filter(~has_no_notice & col("baseline").isNotNull())
        .groupBy("notice")
        .agg(
            F.sum(count).alias("observations"),
            F.count("*").alias("segments"),
            (F.sum("speed_sum") / F.sum(count)).alias("mean_speed"),
            (F.sum(count * col("baseline")) / F.sum(count)).alias("usual_speed"),
        )
    )


def traffic_map_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 3, 15, 17, 30)
) -> DataFrame:
    """Return a point-in-time congestion map from the readings published by `as_of`."""
    return get_latest_readings_as_of(Dataset(spark, data_dir).readings(), as_of)


def worst_segments_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 20 most congested segments per day."""
    dataset = Dataset(spark, data_dir)
    return rank_congested_segments(observations(dataset.readings()), dataset.register())


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each congestion episode started, its severity and when it cleared."""
    return find_congestion_episodes(observations(Dataset(spark, data_dir).readings()))


def time_in_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment's daily time in each traffic class, regardless of reporting frequency."""
    return compute_class_durations(observations(Dataset(spark, data_dir).readings()))


def class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the transition probabilities between traffic classes for each hour of the day."""
    return compute_transition_rates(observations(Dataset(spark, data_dir).readings()))


def sudden_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the measurements below half of the segment's trailing 30-minute mean speed."""
    return find_slowdowns(observations(Dataset(spark, data_dir).readings()))


def comment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean speed for each road notice alongside the baseline speed."""
    return compare_speeds_by_notice(
        observations(Dataset(spark, data_dir).readings(), "comments")
    )
