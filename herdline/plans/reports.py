"""Jobs that profile sensor files and label timelines, and extra per-second features.

Each job takes the session and the folder holding the input tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdline.operators import alignment as align_ops
from herdline.operators import dataset as ds_ops
from herdline.operators import features as feat_ops
from herdline.operators import field as field_ops
from herdline.operators import quality as q_ops
from herdline.operators import timeline as tl_ops
from herdline.operators.joins import checked_broadcast
from herdline.plans import common
from herdline.sources import class_names, field_readings, imu_readings

SENSOR_FILE = ["tag_id", "date_code"]
SENSOR_KEY = ["tag_id", "date_code", "ts_sec"]
RECORDING = ["cow_id", "date_code"]


def recording_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, valid readings, time range, seconds, rate and magnetometer presence per sensor file."""
    return q_ops.recording_summary(imu_readings(spark, data_dir), common.readings(spark, data_dir))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor lines written out of time order within their file."""
    return q_ops.late_readings(common.readings(spark, data_dir))


def sampling_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many seconds of each file have each count of valid readings."""
    per_second = feat_ops.samples_per_second(common.readings(spark, data_dir), SENSOR_KEY)
    return q_ops.sampling_rate_profile(per_second)


def recording_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of three or more seconds without valid readings inside each sensor file."""
    per_second = feat_ops.samples_per_second(common.readings(spark, data_dir), SENSOR_KEY)
    return q_ops.recording_gaps(per_second)


def out_of_day_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings outside the calendar day named by their file's date code."""
    return q_ops.out_of_day_readings(common.readings(spark, data_dir))


def most_active_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten seconds of each sensor file with the widest spread of acceleration magnitude."""
    features = feat_ops.second_features(common.readings(spark, data_dir), SENSOR_KEY, include_mag=False)
    return q_ops.most_active_seconds(features)


def collar_orientation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gravity direction of each sensor file and its angle to the herd's."""
    return q_ops.collar_orientation(common.readings(spark, data_dir))


def feature_drift_by_recording(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of each sensor file's average motion against the labelled training data."""
    features = feat_ops.second_features(common.readings(spark, data_dir), SENSOR_KEY, include_mag=False)
    return q_ops.feature_drift(features, common.dataset(spark, data_dir))


def approx_accel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of acceleration magnitude per sensor file."""
    return q_ops.approx_quantiles(common.readings(spark, data_dir))


def approx_distinct_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct recorded seconds per collar tag."""
    return q_ops.approx_distinct_seconds(common.readings(spark, data_dir))


def rolling_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """3 s and 5 s trailing context of per-second motion features."""
    features = feat_ops.second_features(common.readings(spark, data_dir), SENSOR_KEY, include_mag=False)
    return feat_ops.rolling_context(features, SENSOR_FILE)


def jerk_energy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second energy and mean jerk of the acceleration magnitude."""
    return feat_ops.jerk_energy_features(common.readings(spark, data_dir), SENSOR_KEY)


def percentile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second 25th and 75th percentiles and IQR of the acceleration magnitude."""
    return feat_ops.percentile_features(common.readings(spark, data_dir), SENSOR_KEY)


def smoothed_label_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean label timeline smoothed by a 5-second majority vote per recording."""
    return tl_ops.majority_smoothing(common.labels(spark, data_dir), RECORDING, "behavior", "smoothed_behavior")


def behavior_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive labelled seconds with one behaviour."""
    return tl_ops.bouts(common.labels(spark, data_dir), RECORDING, "behavior").select(
        *RECORDING, "bout_start", "bout_end", "behavior", "n_seconds"
    )


def behavior_bout_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per behaviour, how many bouts the label timelines hold and how long they last."""
    return tl_ops.bout_duration_profile(tl_ops.bouts(common.labels(spark, data_dir), RECORDING, "behavior"))


def daily_time_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled seconds per cow, day and behaviour, with their share of the day."""
    return tl_ops.daily_time_budget(common.labels(spark, data_dir))


def hourly_behavior_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled seconds per cow, UTC hour and behaviour."""
    return tl_ops.hourly_counts(common.labels(spark, data_dir), ["cow_id"], "behavior")


def behavior_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitions between behaviours from one labelled second to the next."""
    return tl_ops.transition_counts(common.labels(spark, data_dir), RECORDING)


def named_label_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean label timeline with display names, 'unknown' where the map has none."""
    names = checked_broadcast(class_names(spark, data_dir))
    labels = common.labels(spark, data_dir).select(*RECORDING, "ts_sec", "behavior")
    named = tl_ops.name_classes(labels, names, "behavior", "behavior_name")
    return named.select(*RECORDING, "ts_sec", "behavior", "behavior_name")


def sensor_label_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paired recording, the label file's time span against the sensor file's."""
    catalog = common.broadcast_catalog(spark, data_dir)
    by_rec = ds_ops.readings_by_recording(common.readings(spark, data_dir), catalog)
    sensor_seconds = by_rec.select(*RECORDING, "ts_sec").distinct()
    return ds_ops.sensor_label_alignment(sensor_seconds, common.labels(spark, data_dir), catalog)


def recording_alignment_offset(spark: SparkSession, data_dir: str, max_shift_sec: int = 300) -> DataFrame:
    """Per paired recording, the constant label clock shift that joins the most seconds."""
    catalog = common.broadcast_catalog(spark, data_dir)
    recs = catalog.select(*RECORDING).distinct()
    by_rec = ds_ops.readings_by_recording(common.readings(spark, data_dir), catalog)
    sensor_seconds = by_rec.select(*RECORDING, "ts_sec").distinct()
    label_seconds = common.labels(spark, data_dir).join(recs, RECORDING, "left_semi").select(*RECORDING, "ts_sec")
    return align_ops.recording_alignment_offset(sensor_seconds, label_seconds, recs, max_shift=max_shift_sec)


def field_readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each uploaded line once, with first arrival time and delivery count."""
    return field_ops.field_lines(field_readings(spark, data_dir))


def field_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file, delays from recording to arrival and redeliveries."""
    return field_ops.arrival_lateness(field_ops.field_lines(field_readings(spark, data_dir)))


def late_arrivals_beyond_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field lines a one-hour event-time watermark would have dropped."""
    return field_ops.late_beyond_watermark(field_ops.field_lines(field_readings(spark, data_dir)))


def quarantine_bad_field_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded field lines that cannot be scored, with the reason."""
    return field_ops.quarantine_field_lines(field_ops.deduplicated_lines(field_readings(spark, data_dir)))


def field_file_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamps, sampling, gaps, collar orientation and domain shift of every uploaded file."""
    lines = field_ops.field_lines(field_readings(spark, data_dir))
    return q_ops.upload_precheck(lines, common.readings(spark, data_dir), common.dataset(spark, data_dir))
