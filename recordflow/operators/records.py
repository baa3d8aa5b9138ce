"""Topic records: decoding, messages and cells.

A record carries a key and a payload. The payload is documented as
``row_key,family,qualifier,value``. Two ways of turning records into cells
exist:

* the *message* layout, which is what the original ingest code computes:
  the record becomes the message ``(first=key, second=payload)``, is re-keyed
  to ``(first=payload field 0, second=rendering of the old message)``, and
  the cell value is comma field 3 of that rendering. The rendering adds a
  comma of its own, so field 3 is payload field 2, shifted one to the left
  by every comma in the key;
* the *payload* layout, as documented: fields 0 to 3 of the payload are
  row key, family, qualifier and value.

Rejection reasons, first match wins:

* ``null_payload`` - the payload is null;
* ``no_fields`` - the payload is only commas (the re-key finds no field 0);
* ``too_few_fields`` - fewer than four fields where four are needed;
* ``undeclared_family`` - a payload-layout family the table does not declare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.codec import decode_utf8, render_message
from recordflow.functions.text import field_at, is_only, split_fields
from recordflow.operators.outcomes import REASON, apply_on_error, first_reason

POSITION = ["topic", "src_partition", "src_offset"]
"""Columns that say where a record came from."""

MESSAGE_FAMILY = "driverInfo"
MESSAGE_QUALIFIER = "kafka"


def decode_records(raw: DataFrame) -> DataFrame:
    """Decode key and payload bytes as UTF-8 and name the position columns.

    Returns ``key, value, topic, src_partition, src_offset, ts``. Malformed
    byte sequences become U+FFFD, null stays null, white space is kept.
    """
    return raw.select(
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        F.col("topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("ts"),
    )


def record_pairs(decoded: DataFrame) -> DataFrame:
    """Keep key and payload only."""
    return decoded.select("key", "value")


def record_values(decoded: DataFrame) -> DataFrame:
    """Keep the payload only."""
    return decoded.select("value")


def wrap_messages(decoded: DataFrame) -> DataFrame:
    """Key becomes ``first``, payload becomes ``second``; positions are kept."""
    keep = [c for c in decoded.columns if c not in ("key", "value")]
    return decoded.select(F.col("key").alias("first"), F.col("value").alias("second"), *keep)


def render_messages(decoded: DataFrame) -> DataFrame:
    """The text form of each record as a message, with its position."""
    return decoded.select(*POSITION, render_message("key", "value").alias("rendered"))


def _rekey_reason(payload):
    return first_reason(
        (payload.isNull(), "null_payload"),
        (is_only(payload, ","), "no_fields"),
    )


def rekey_messages(messages: DataFrame, on_error: str = "fail") -> DataFrame:
    """Re-key messages: ``first`` becomes payload field 0 and ``second`` the
    rendering of the whole old message.

    Null and all-comma payloads have no field 0 (``null_payload``,
    ``no_fields``).
    """
    keep = [c for c in messages.columns if c not in ("first", "second")]
    payload = F.col("second")
    out = messages.select(
        field_at(split_fields(payload), 0).alias("first"),
        render_message("first", "second").alias("second"),
        *keep,
        _rekey_reason(payload).alias(REASON),
    )
    return apply_on_error(out, on_error, "message")


def message_cells(decoded: DataFrame, on_error: str = "fail") -> DataFrame:
    """One ``driverInfo:kafka`` cell value per record, by the message layout.

    The value is comma field 3 of ``KafkaMessage(first=key, second=payload)``
    (trailing empty fields dropped, white space kept). Returns the position
    columns, ``family``, ``qualifier`` and ``cell_value``.
    """
    # The rendering always ends in ")", so it has no trailing empty fields:
    # its fields are the plain comma split, field 3 lies between the third
    # and fourth comma, and it has four fields when it has three commas.
    rendered = render_message("key", "value")
    n_commas = F.length(rendered) - F.length(F.replace(rendered, F.lit(","), F.lit("")))
    reason = first_reason(
        (F.col("value").isNull(), "null_payload"),
        (is_only("value", ","), "no_fields"),
        (n_commas < 3, "too_few_fields"),
    )
    field3 = F.substring_index(F.substring_index(rendered, ",", 4), ",", -1)
    out = decoded.select(
        *POSITION,
        F.lit(MESSAGE_FAMILY).alias("family"),
        F.lit(MESSAGE_QUALIFIER).alias("qualifier"),
        F.when(n_commas >= 3, field3).alias("cell_value"),
        reason.alias(REASON),
    )
    return apply_on_error(out, on_error, "record")


def payload_cells(
    decoded: DataFrame,
    declared_families: list[str] | None = None,
    on_error: str = "fail",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Cells by the documented payload layout.

    Fields 0 to 3 of the payload are ``row_key``, ``family``, ``qualifier``
    and ``cell_value``; later fields are ignored. When ``declared_families``
    is given, other families (compared exactly) are ``undeclared_family``.
    ``keep`` names further input columns to carry along.
    """
    fields = split_fields("value")
    checks = [
        (F.col("value").isNull(), "null_payload"),
        (F.size(fields) < 4, "too_few_fields"),
    ]
    if declared_families is not None:
        checks.append((~field_at(fields, 1).isin(list(declared_families)), "undeclared_family"))
    out = decoded.select(
        *POSITION,
        *keep,
        field_at(fields, 0).alias("row_key"),
        field_at(fields, 1).alias("family"),
        field_at(fields, 2).alias("qualifier"),
        field_at(fields, 3).alias("cell_value"),
        first_reason(*checks).alias(REASON),
    )
    return apply_on_error(out, on_error, "record")


def record_rejects(decoded: DataFrame) -> DataFrame:
    """The records the message-layout ingest rejects, with their reason."""
    return message_cells(decoded, on_error="reject").where(F.col(REASON).isNotNull()).select(*POSITION, REASON)
