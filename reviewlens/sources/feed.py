"""The semi-structured review feed: JSON records as they arrive, parsed to typed rows.

A feed row is ``(feed_seq, data, received_at, source)`` where ``data`` is one JSON text.
Parsing is native (``try_parse_json`` to a VARIANT, then typed field reads), so it runs in
the JVM at scan speed. A record is usable when ``data`` parses to a JSON object; anything
else (invalid or truncated JSON, the empty string, ``null``, arrays, scalars) is set aside
in a quarantine table with the reason, so no input row is silently lost.

Field rules, case-sensitive on the field name:

* ``review_id``, ``text``, ``business_id``, ``mode``: the value when it is a JSON string,
  else NULL (numbers are not turned into strings);
* ``label``: an integer when the value is a JSON integer, or a JSON string holding a decimal
  integer (``"3"``), else NULL;
* ``posted_at``: a JSON string parsed as an ISO-8601 instant, else NULL.

Escaped (``\\u2019``) and literal Unicode decode alike; extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("data", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

PARSED_COLUMNS = (
    "feed_seq", "review_id", "label", "text", "business_id", "posted_at", "mode", "received_at", "source",
)
QUARANTINE_COLUMNS = ("feed_seq", "data", "received_at", "source", "reason")
RECORD_COLUMNS = ("review_id", "feed_seq", "label", "text", "business_id", "posted_at", "mode")

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"
WIDE_INTEGER = r"^DECIMAL\([0-9]+,0\)\z"  # the type of a JSON integer beyond 64 bits
# A full date, time and offset; the conversion alone would also take parts of them.
INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
END_OF_RECORD = "end-of-record"


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _field_type(v: Column, name: str) -> Column:
    """The JSON type of a field (``STRING``, ``BIGINT``, ``VOID`` for null, ...), NULL if absent."""
    return F.schema_of_variant(_field(v, name))


def _string_field(v: Column, name: str) -> Column:
    return F.when(_field_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def _label(v: Column) -> Column:
    kind = _field_type(v, "label")
    text = F.try_variant_get(v, "$.label", "string")
    as_int = F.try_variant_get(v, "$.label", "int")
    from_text = F.when(text.rlike(DECIMAL_INTEGER), text.try_cast("int"))
    return F.when(kind.isin(*INTEGER_TYPES), as_int).when(kind == "STRING", from_text)


def _label_out_of_range(v: Column) -> Column:
    """The label reads as an integer (JSON integer or decimal-integer string) outside 0..4,
    however large, or is a string that holds no integer."""
    kind = _field_type(v, "label")
    text = F.try_variant_get(v, "$.label", "string")
    wide = T.DecimalType(38, 0)
    integer = kind.isin(*INTEGER_TYPES) | kind.rlike(WIDE_INTEGER)
    number = F.when(integer, F.try_variant_get(v, "$.label", "decimal(38,0)")).when(
        (kind == "STRING") & text.rlike(DECIMAL_INTEGER), text.try_cast(wide)
    )
    integer_like = integer | ((kind == "STRING") & text.rlike(DECIMAL_INTEGER))
    return F.when(integer_like, number.isNull() | ~number.between(0, 4)).otherwise(kind == "STRING")


def payload_digest(data: Column) -> Column:
    """SHA-256 of a payload's exact text: equal payloads have equal digests and different
    ones collide with probability about 2^-128, so dedup state and shuffles can keep the
    32-byte digest instead of the whole payload."""
    return F.sha2(data, 256)


def with_json(feed: DataFrame) -> DataFrame:
    """Add ``_v`` (the parsed VARIANT, NULL for invalid JSON) and ``_is_object``.

    The parser ignores what follows a complete value. So the payload is parsed as the first
    element of a list, and counts only if the marker behind it comes second and last.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("data"), F.lit(f',"{END_OF_RECORD}"]')))
    alone = (F.try_variant_get(listed, "$[1]", "string") == END_OF_RECORD) & F.variant_get(listed, "$[2]", "variant").isNull()
    v = F.when(alone, F.variant_get(listed, "$[0]", "variant"))
    return feed.withColumn("_v", v).withColumn(
        "_is_object", F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT<"), F.lit(False))
    )


def typed_fields(v: Column) -> list[Column]:
    """The typed record fields read from a parsed object."""
    posted = _string_field(v, "posted_at")
    return [
        _string_field(v, "review_id").alias("review_id"),
        _label(v).alias("label"),
        _string_field(v, "text").alias("text"),
        _string_field(v, "business_id").alias("business_id"),
        F.when(posted.rlike(INSTANT), F.try_to_timestamp(posted)).alias("posted_at"),
        _string_field(v, "mode").alias("mode"),
    ]


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed records, one per feed row whose ``data`` is a JSON object (``{}`` included)."""
    parsed = with_json(feed).where("_is_object")
    return parsed.select("feed_seq", *typed_fields(F.col("_v")), "received_at", "source").select(*PARSED_COLUMNS)


def quarantine_feed(feed: DataFrame) -> DataFrame:
    """Feed rows whose ``data`` is not a JSON object, unchanged, with ``reason``:
    ``invalid_json`` (does not parse) or ``not_object`` (parses to something else)."""
    parsed = with_json(feed).where(~F.col("_is_object"))
    reason = F.when(F.col("_v").isNull(), F.lit("invalid_json")).otherwise(F.lit("not_object"))
    return parsed.select("feed_seq", "data", "received_at", "source", reason.alias("reason"))


FEED_ISSUES = (
    "invalid_json",
    "not_object",
    "label_missing",
    "label_as_text",
    "label_out_of_range",
    "text_missing",
    "review_id_missing",
    "mode_other",
    "redelivered",
)


def validate_feed(feed: DataFrame) -> DataFrame:
    """Counts of feed problems by kind, ``(issue, n)``, all nine issues always present.

    Row-level issues are conditional counts in one pass; ``redelivered`` (object rows minus
    distinct payloads) needs the distinct payloads, computed by a partially-aggregated
    count per payload digest and then summed, so no payload set is gathered anywhere.
    """
    j = with_json(feed)
    v = F.col("_v")
    obj = F.col("_is_object")
    label_kind = _field_type(v, "label")
    mode = _string_field(v, "mode")
    flags = j.select(
        v.isNull().alias("invalid_json"),
        (v.isNotNull() & ~obj).alias("not_object"),
        (obj & (label_kind.isNull() | (label_kind == "VOID"))).alias("label_missing"),
        (obj & (label_kind == "STRING")).alias("label_as_text"),
        (obj & _label_out_of_range(v)).alias("label_out_of_range"),
        (obj & _string_field(v, "text").isNull()).alias("text_missing"),
        (obj & _string_field(v, "review_id").isNull()).alias("review_id_missing"),
        (obj & (mode.isNull() | ~mode.isin("train", "test"))).alias("mode_other"),
        F.when(obj, payload_digest(F.col("data"))).alias("_payload"),
    )
    per_payload = flags.groupBy("_payload").agg(
        *[F.count_if(F.col(i)).alias(i) for i in FEED_ISSUES[:8]],
        F.count(F.lit(1)).alias("_rows"),
    )
    totals = per_payload.agg(
        *[F.coalesce(F.sum(i), F.lit(0)).alias(i) for i in FEED_ISSUES[:8]],
        F.coalesce(F.sum(F.when(F.col("_payload").isNotNull(), F.col("_rows") - 1)), F.lit(0)).alias("redelivered"),
    )
    rows = F.inline(F.array(*[F.struct(F.lit(i).alias("issue"), F.col(i).cast("long").alias("n")) for i in FEED_ISSUES]))
    return totals.select(rows)
