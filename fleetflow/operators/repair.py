"""Repair of rejected messages whose fault is only one of form.

Producers misspell field names, quote numbers, or send times with fractions or in
milliseconds. What such a message says is clear, so it can be put into the
producers' regular form and judged anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fleetflow.functions.time import MAX_EPOCH_SECONDS
from fleetflow.operators import silver
from fleetflow.schemas import GPS_PING, RIDE_EVENT
from fleetflow.sources.codec import is_strict_object

_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _plain_name(name: Column) -> Column:
    return F.lower(F.replace(name, F.lit("_"), F.lit("")))


def _field(name: str) -> Column:
    """The value under a name, or under the only name that differs from it in case and underscores."""
    keys = F.map_keys("_fields")
    similar = F.filter(keys, lambda k: _plain_name(k) == name.replace("_", ""))
    found = F.when(F.array_contains(keys, name), F.lit(name)).when(F.size(similar) == 1, F.get(similar, F.lit(0)))
    return F.try_element_at("_fields", found)


def _text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _number(value: Column) -> Column:
    """A number, or text that is one, as text; null for anything else."""
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    return F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)") | ((kind == "STRING") & text.rlike(_NUMBER)), text)


def _seconds(number: Column) -> Column:
    """Whole epoch seconds; values beyond the calendar are milliseconds."""
    whole = F.floor(number.try_cast("decimal(38,9)")).cast("decimal(38,0)")
    return F.when(whole > MAX_EPOCH_SECONDS, F.floor(whole / 1000)).otherwise(whole).try_cast("bigint")


def repaired(records: DataFrame, schema: StructType) -> DataFrame:
    """The records whose payload is one strict JSON object, with its repaired fields in column ``payload``."""
    objects = records.filter(is_strict_object(F.col("value")))
    fields = objects.withColumn("_fields", F.from_json(F.col("value").cast("string"), "map<string, variant>"))
    values = []
    for field in schema.fields:
        value = _field(field.name)
        if field.name == "timestamp":
            value = _seconds(_number(value))
        else:
            value = _text(value) if field.dataType == StringType() else _number(value).try_cast(field.dataType)
        values.append(value.alias(field.name))
    return fields.withColumn("payload", F.struct(*values)).drop("_fields")


def repairable(records: DataFrame, kind: str) -> DataFrame:
    """Rejected records that pass once repaired: where they came from, the message to send, and what silver will hold.

    ``records`` are rejected records of the ``gps`` or ``rides`` topic. Columns:
    ``topic, partition, offset, payload`` (JSON as the producers write it), ``id,
    zone, timestamp``.
    """
    gps = kind == "gps"
    fixed = repaired(records, GPS_PING if gps else RIDE_EVENT)
    columns = ["topic", "partition", "offset", F.to_json("payload").alias("message"), "payload.*"]
    clean, valid = (silver.clean_gps, silver.valid_gps) if gps else (silver.clean_rides, silver.valid_rides)
    name, zone = ("driver_id", "zone") if gps else ("ride_id", "pickup_zone")
    return clean(fixed.select(*columns)).filter(valid()).select(
        "topic", "partition", "offset", F.col("message").alias("payload"), F.col(name).alias("id"), F.col(zone).alias("zone"), "timestamp"
    )
