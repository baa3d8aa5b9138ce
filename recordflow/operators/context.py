"""What vehicles reported last, before an alert or by each minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPEED = r"\A[0-9]{1,9}(\.[0-9]{1,9})?\z"

#: A plain decimal. Sums of such values are exact, so their order doesn't matter.
READING = r"\A-?[0-9]{1,9}(\.[0-9]{1,9})?\z"


def with_last_speed(alerts: DataFrame, speeds: DataFrame) -> DataFrame:
    """Each alert with the newest speed of its row key that isn't later than it.

    Both sides are payload cells with their time ``ts``. Values that aren't plain
    numbers are no speeds; of speeds of one time, the greatest position wins.
    Records delivered twice count once. Without a speed, both its columns are null.

    Rows are compared within one hour of one key, and only the last speed of
    each hour is carried on to later ones, so a busy vehicle's rows spread over
    many tasks.
    """
    alerts = alerts.dropDuplicates(["src_partition", "src_offset"]).select(
        "row_key", "ts", F.struct("src_partition", "src_offset", F.col("cell_value").alias("alert")).alias("event")
    )
    speeds = speeds.where(F.col("cell_value").rlike(SPEED)).select(
        "row_key", "ts",
        F.struct("ts", "src_partition", "src_offset", F.col("cell_value").cast("double").alias("speed")).alias("reading"),
    )
    both = alerts.unionByName(speeds, allowMissingColumns=True).withColumn("hour", F.date_trunc("hour", "ts"))
    earlier = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(F.col("row_key").alias("_key"), F.col("hour").alias("_hour")).agg(
        F.max("reading").alias("last")
    ).select("_key", "_hour", F.max("last").over(earlier).alias("before"))
    upto = Window.partitionBy("row_key", "hour").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        both.withColumn("within", F.max("reading").over(upto)).where(F.col("event").isNotNull())
        .join(carried, (F.col("row_key") == F.col("_key")) & (F.col("hour") == F.col("_hour")))
        .withColumn("found", F.coalesce("within", "before"))
    )
    return found.select(
        "event.src_partition", "event.src_offset", "row_key", "event.alert", F.col("ts").alias("alert_ts"),
        "found.speed", F.col("found.ts").alias("speed_ts"),
    )


def minute_states(cells: DataFrame, qualifiers: list[str]) -> DataFrame:
    """One row per row key and UTC minute with a reading, with the last known value of each qualifier.

    ``cells`` are payload cells with their time ``ts``. Values that aren't plain decimals are no
    readings, nor are cells without a time. A column is null until its first reading, and then keeps
    the newest one; of readings of one time, the greatest position counts.

    Tasks reduce the readings of a minute before the shuffle, so only a vehicle's minutes meet in one task.
    """
    micros = F.unix_micros("ts")
    minute = F.timestamp_micros(micros - F.pmod(micros, F.lit(60_000_000)))
    reading = F.struct("ts", "src_partition", "src_offset", F.col("cell_value").cast("double").alias("value"))
    newest = [F.max(F.when(F.col("qualifier") == name, reading)).alias(name) for name in qualifiers]
    readings = cells.where(F.col("qualifier").isin(qualifiers) & F.col("cell_value").rlike(READING) & F.col("ts").isNotNull())
    minutes = readings.groupBy("row_key", minute.alias("minute")).agg(*newest)
    so_far = Window.partitionBy("row_key").orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return minutes.select(
        "row_key", "minute", *[F.last(f"{name}.value", ignorenulls=True).over(so_far).alias(name) for name in qualifiers]
    )
