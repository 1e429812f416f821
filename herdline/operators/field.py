"""Field uploads: de-duplicated lines, arrival delays, watermark lateness, quarantine.

Collars upload batches of lines; some batches arrive hours late and some are
delivered twice. ``(file_path, line_no)`` identifies a line, and every
delivery of a line carries the same text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdline.functions import floor_seconds, parse_number
from herdline.operators.features import second_features
from herdline.operators.readings import clean_readings, quarantine_lines

FIELD_CELLS = ["timestamp", "accel_x_mps2", "accel_y_mps2", "accel_z_mps2", "mag_x_uT", "mag_y_uT", "mag_z_uT"]


def field_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_path, line_no): cell texts, first arrival and delivery count."""
    return lines.groupBy("file_path", "line_no").agg(
        *[F.min_by(c, "received_at").alias(c) for c in FIELD_CELLS],
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def arrival_lateness(dedup: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per uploaded file: lines, redeliveries, and delay from recording to first arrival."""
    ts = parse_number("timestamp")
    delay = (F.unix_micros(F.col("first_received_at")) / F.lit(1e6)) - ts
    per_line = dedup.select("file_path", "deliveries", F.when(ts.isNotNull(), delay).alias("_delay"))
    return per_line.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum("deliveries") - F.count(F.lit(1))).alias("redelivered"),
        F.max("_delay").alias("max_delay_s"),
        F.avg("_delay").alias("mean_delay_s"),
        F.count_if(F.col("_delay") > late_after_s).alias("late_lines"),
    )


def deduplicated_lines(lines: DataFrame) -> DataFrame:
    """Field lines once each, with the cell texts and ``received_at`` of the first delivery."""
    dedup = field_lines(lines)
    return dedup.select("file_path", "line_no", *FIELD_CELLS, F.col("first_received_at").alias("received_at"))


def quarantine_field_lines(dedup: DataFrame) -> DataFrame:
    """De-duplicated field lines that cannot be scored, with reason and offending cell."""
    return quarantine_lines(dedup, ["line_no"]).select("file_path", "line_no", "reason", "raw_value")


def late_beyond_watermark(dedup: DataFrame, delay_s: int = 3600, block_lines: int = 65_536) -> DataFrame:
    """Lines arriving after a ``delay_s`` event-time watermark passed their second.

    Lines with a valid timestamp are taken in arrival order (``first_received_at``,
    then ``file_path``, then ``line_no``); a line's watermark is the largest
    second among strictly earlier lines minus ``delay_s``.

    The order is global, so the running maximum has three levels, all of them cut
    by the values themselves: blocks of ``block_lines`` line numbers of one file
    and arrival time, the blocks of an hour of arrivals, and the hours.
    """
    ts = floor_seconds(parse_number("timestamp"))
    block = ["first_received_at", "file_path", "_block"]
    valid = dedup.select("first_received_at", "file_path", "line_no", ts.alias("ts_sec")).where(F.col("ts_sec").isNotNull())
    valid = valid.withColumn("_block", F.floor(F.col("line_no") / block_lines))

    def earlier(partition: list[str], order: list[str]):
        return Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    hour = F.floor(F.unix_micros("first_received_at") / 3_600_000_000).alias("_hour")
    blocks = valid.groupBy(*block).agg(F.max("ts_sec").alias("_max")).select("*", hour)
    hours = blocks.groupBy("_hour").agg(F.max("_max").alias("_hour_max"))
    # One row for each hour of arrivals.
    hours = hours.select("_hour", F.max("_hour_max").over(earlier([], ["_hour"])).alias("_before_hour"))
    blocks = blocks.withColumn("_in_hour", F.max("_max").over(earlier(["_hour"], block))).join(hours, "_hour")
    blocks = blocks.select(*block, F.greatest("_in_hour", "_before_hour").alias("_carry"))

    local = valid.withColumn("_local", F.max("ts_sec").over(earlier(block, ["line_no"])))
    watermark = (F.greatest("_local", "_carry") - F.lit(delay_s)).alias("watermark_sec")
    scored = local.join(blocks, block).select("file_path", "line_no", "first_received_at", "ts_sec", watermark)
    return scored.where(F.col("ts_sec") < F.col("watermark_sec"))


def field_second_features(lines: DataFrame, include_mag: bool = True) -> DataFrame:
    """Per (file_path, ts_sec) features of uploaded lines, each line counted once.

    All deliveries of a line carry the same text, hence the same second, so
    one hash exchange on (file_path, ts_sec) serves both the removal of
    repeated deliveries and the per-second aggregate.
    """
    valid = clean_readings(lines, id_col="line_no")
    once = valid.repartition("file_path", "ts_sec").dropDuplicates(["file_path", "ts_sec", "line_no"])
    return second_features(once, ["file_path", "ts_sec"], include_mag)
