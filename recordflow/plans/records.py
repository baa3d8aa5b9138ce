"""Jobs over the topic record table ``topic_records``.

``topic_records`` holds records as a streaming connector delivers them:
``key``/``value`` bytes, ``topic``, ``partition``, ``offset``,
``timestamp`` and ``timestampType``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.codec import decode_utf8, int_bytes
from recordflow.operators import profiles
from recordflow.operators.cells import undeclared_family_cells as undeclared
from recordflow.operators.context import minute_states, with_last_speed
from recordflow.operators.delivery import late_records, lateness_profile, retry_report
from recordflow.operators.outcomes import REASON, divert
from recordflow.operators.places import coordinate, nearest_places
from recordflow.operators.records import (
    decode_records,
    message_cells as message_cells_op,
    payload_cells as payload_cells_op,
    record_pairs as record_pairs_op,
    record_rejects,
    record_values as record_values_op,
    rekey_messages,
    render_messages,
    wrap_messages,
)
from recordflow.operators.sequence import sequence_keys as sequence_keys_op
from recordflow.session import read_table, scratch_dir
from recordflow.sources.text import csv_records

TELEMETRY_TOPIC = "vehicle-telemetry"
ALERTS_TOPIC = "vehicle-alerts"
VEHICLE_TABLE = "vehicle_cells"
ALERT_TABLE = "alert_cells"


def decoded_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_records(read_table(spark, tables_dir, "topic_records"))


def record_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with key and payload decoded as UTF-8 and named positions."""
    return decoded_records(spark, tables_dir)


def record_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record reduced to its decoded key and payload."""
    return record_pairs_op(decoded_records(spark, tables_dir))


def record_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's decoded payload only."""
    return record_values_op(decoded_records(spark, tables_dir))


def message_wrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record as a message: ``first`` the key, ``second`` the payload."""
    return wrap_messages(decoded_records(spark, tables_dir)).select(
        "first", "second", "topic", "src_partition", "src_offset"
    )


def message_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's text form as a message."""
    return render_messages(decoded_records(spark, tables_dir))


def message_rekey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages re-keyed by payload field 0, second part the old message's
    rendering. Records without field 0 are diverted to a reject table."""
    msgs = wrap_messages(decoded_records(spark, tables_dir)).select(
        "first", "second", "topic", "src_partition", "src_offset"
    )
    good, _ = divert(rekey_messages(msgs, on_error="reject"), scratch_dir(spark, "message_rekey"))
    return good.select("first", "second", "topic", "src_partition", "src_offset")


def message_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``driverInfo:kafka`` cell value per record by the message layout;
    rejected records are diverted with their reason."""
    tagged = message_cells_op(decoded_records(spark, tables_dir), on_error="reject")
    good, _ = divert(tagged, scratch_dir(spark, "message_cells"))
    return good.select("topic", "src_partition", "src_offset", "family", "qualifier", "cell_value")


def payload_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells by the documented payload layout; short and null payloads are
    diverted with their reason."""
    tagged = payload_cells_op(decoded_records(spark, tables_dir), on_error="reject")
    good, _ = divert(tagged, scratch_dir(spark, "payload_cells"))
    return good.select("topic", "src_partition", "src_offset", "row_key", "family", "qualifier", "cell_value")


def record_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records the message-layout ingest rejects, written to their own table."""
    path = scratch_dir(spark, "record_rejects")
    record_rejects(decoded_records(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cell_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell byte encodings of every record's partition, offset and key."""
    raw = read_table(spark, tables_dir, "topic_records")
    return raw.select(
        "topic", "partition", "offset",
        int_bytes("partition", 4).alias("partition_bytes"),
        int_bytes("offset", 4).alias("offset_bytes"),
        decode_utf8("key").cast("binary").alias("key_bytes"),
    )


def sequence_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense numbers 1..N over all records in (topic, partition, offset) order."""
    raw = read_table(spark, tables_dir, "topic_records").select("topic", "partition", "offset")
    return sequence_keys_op(raw, ["topic", "partition"], "offset").select("topic", "partition", "offset", "seq")


def key_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and time range per topic and decoded key."""
    return profiles.key_message_counts(decoded_records(spark, tables_dir))


def partition_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct offsets and ranges per topic partition."""
    return profiles.partition_offset_ranges(read_table(spark, tables_dir, "topic_records"))


def payload_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per topic and payload field count."""
    return profiles.payload_field_profile(decoded_records(spark, tables_dir))


def distinct_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys per topic."""
    return profiles.distinct_keys_approx(decoded_records(spark, tables_dir))


def telemetry_payload_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload-layout cells of the telemetry topic, records of four fields or more."""
    decoded = decoded_records(spark, tables_dir).where(F.col("topic") == TELEMETRY_TOPIC)
    tagged = payload_cells_op(decoded, on_error="reject")
    return tagged.where(F.col(REASON).isNull()).drop(REASON)


def undeclared_family_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry payload cells naming a family ``vehicle_cells`` does not declare."""
    cells = telemetry_payload_cells(spark, tables_dir)
    families = read_table(spark, tables_dir, "cell_families")
    return undeclared(cells, families, VEHICLE_TABLE).select("src_partition", "src_offset", "row_key", "family")


def late_record_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: rows, rows whose time lies behind a record already
    delivered at a lower offset, and the greatest such lag in seconds."""
    raw = read_table(spark, tables_dir, "topic_records").select("topic", "partition", "offset", "timestamp")
    return lateness_profile(late_records(raw))


def producer_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and decoded key with any repeat: rows, distinct positions,
    redeliveries of one position, and payloads sent again at a later offset."""
    report = retry_report(decoded_records(spark, tables_dir))
    return report.where((F.col("n_redelivered") > 0) | (F.col("n_repeated") > 0))


def alert_speed_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle alert with the last speed that the vehicle reported before it."""
    cells = payload_cells_op(decoded_records(spark, tables_dir), on_error="reject", keep=("ts",))
    cells = cells.where(F.col(REASON).isNull())
    speeds = cells.where((F.col("topic") == TELEMETRY_TOPIC) & (F.col("family") == "driverInfo") & (F.col("qualifier") == "speed"))
    return with_last_speed(cells.where(F.col("topic") == ALERTS_TOPIC), speeds)


def vehicle_state_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's last known speed, engine speed, fuel and position, minute by minute."""
    telemetry = decoded_records(spark, tables_dir).where(F.col("topic") == TELEMETRY_TOPIC)
    cells = payload_cells_op(telemetry, on_error="reject", keep=("ts",))
    cells = cells.where(F.col(REASON).isNull() & (F.col("family") == "driverInfo"))
    return minute_states(cells, ["speed", "rpm", "fuel_pct", "lat", "lon"])


def last_positions(cells: DataFrame) -> DataFrame:
    """Each vehicle's last reported ``lat`` and ``lon``, each from its newest usable cell.

    Values that aren't plain coordinates are skipped, as if they hadn't been sent.
    Vehicles that lack one of the two are left out.
    """
    degrees = F.when(F.col("qualifier") == "lat", coordinate("cell_value", 90)).when(
        F.col("qualifier") == "lon", coordinate("cell_value", 180)
    )
    sent = cells.where(F.col("family") == "driverInfo").withColumn("degrees", degrees).where("degrees IS NOT NULL")
    newest = [
        F.max(F.when(F.col("qualifier") == name, F.struct("ts", "src_partition", "src_offset", "degrees"))).alias(name)
        for name in ("lat", "lon")
    ]
    last = sent.groupBy("row_key").agg(*newest).where("lat IS NOT NULL AND lon IS NOT NULL")
    return last.select("row_key", F.col("lat.degrees").alias("lat"), F.col("lon.degrees").alias("lon"))


def nearest_camera(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CCTV facility nearest to each vehicle's last reported position."""
    telemetry = decoded_records(spark, tables_dir).where(F.col("topic") == TELEMETRY_TOPIC)
    cells = payload_cells_op(telemetry, on_error="reject", keep=("ts",)).where(F.col(REASON).isNull())
    lines = csv_records(read_table(spark, tables_dir, "facility_csv_lines"), keep=("line_id",))
    cameras = lines.select("line_id", coordinate("_c10", 90).alias("lat"), coordinate("_c11", 180).alias("lon"))
    return nearest_places(last_positions(cells), cameras, "line_id")
