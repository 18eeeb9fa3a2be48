"""Decoding topic payloads and encoding published messages.

A payload is one UTF-8 JSON object. Fields are read by exact,
case-sensitive name against a fixed schema; a value whose JSON type does not
fit its field (a quoted number, a fraction or an out-of-range integer for
``timestamp``) reads as null while the other fields stay; unknown fields are
ignored. Anything that is not one strict JSON object reads as all fields
null. Spark's own JSON reader does most of this once single quotes and
NaN/Infinity literals are switched off. It also takes an object that other text
follows, and the JSON text of a value that isn't a string as a string; only
payloads and values that may be such a case are looked at a second time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetflow import schemas

# Strict RFC 8259 reading: no single quotes, no NaN/Infinity tokens. The rest
# of Spark's defaults (no comments, no unquoted names, no leading zeros,
# no control characters in strings) are already strict.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def payload_schema(schema: StructType, fields: Sequence[str] | None = None) -> StructType:
    """The payload schema narrowed to ``fields``, so the parser builds only those."""
    if fields is None:
        return schema
    wanted = set(fields)
    return StructType([f for f in schema.fields if f.name in wanted])


# Text that could be the JSON form of a number, an array, an object or a boolean.
_LIKE_JSON = r"^([-0-9\[{]|true$|false$)"
_LIKE_JSON_STARTS = [ord(c) for c in "-0123456789[{tf"]


def _one_object(text: Column) -> Column:
    """False when the text doesn't start with an object or has more behind it; it may still be malformed."""
    space = F.lit(" \t\r\n")
    ends_first = F.instr(text, "}") == F.length(F.rtrim(text, space))
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.startswith(F.ltrim(text, space), F.lit("{")) & (ends_first | F.coalesce(alone, F.lit(False)))


def parse_payload(value: Column, schema: StructType) -> Column:
    """Struct column of the payload fields; a null struct for what isn't one object."""
    text = value.cast("string")
    return F.when(_one_object(text), F.from_json(text, schema, STRICT_JSON))


def payload_field(value: Column, payload: Column, field: StructField) -> Column:
    """A field of a parsed payload; text only if it was sent as a string."""
    found = payload[field.name]
    if field.dataType != StringType():
        return found
    sent = F.schema_of_variant(F.try_variant_get(F.try_parse_json(value.cast("string")), f"$.{field.name}", "variant"))
    other_start = F.coalesce(~F.ascii(found).isin(_LIKE_JSON_STARTS), F.lit(True))
    return F.when(other_start, found).when(~found.rlike(_LIKE_JSON), found).when(sent == "STRING", found)


def decode(
    records: DataFrame,
    schema: StructType,
    fields: Sequence[str] | None = None,
    keep: Sequence[str] | Mapping[str, str] = (),
) -> DataFrame:
    """Flatten each record's payload into columns next to chosen record columns.

    ``keep`` names record columns to carry along, or maps output names to
    record column names; the record ``timestamp`` must be renamed that way
    (``{"record_ts": "timestamp"}``) since the payload has a field of that name.
    """
    sch = payload_schema(schema, fields)
    pairs = keep.items() if isinstance(keep, Mapping) else [(k, k) for k in keep]
    carried = [F.col(src).alias(out) for out, src in pairs]
    payload = parse_payload(F.col("value"), sch).alias("_payload")
    found = F.struct(*[payload_field(F.col("_value"), F.col("_payload"), f).alias(f.name) for f in sch.fields])
    # A filter on the fields stays above the generator, so each payload is parsed once and not once per condition.
    return records.select(*carried, payload, F.col("value").alias("_value")).select(
        *[out for out, _ in pairs], F.inline(F.array(found))
    )


def is_strict_object(value: Column) -> Column:
    """True when the payload bytes are one strict JSON object (RFC 8259)."""
    text = value.cast("string")
    kind = F.schema_of_variant(F.try_parse_json(text))
    return F.coalesce(_one_object(text) & F.startswith(kind, F.lit("OBJECT")), F.lit(False))


def encode_keyed_json(df: DataFrame, key: str) -> DataFrame:
    """``key, value`` message columns: the key column as text and the whole row
    as a JSON object in column order, null fields left out."""
    return df.select(
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"),
    )



def decode_gps(records: DataFrame, fields: Sequence[str] | None = None,
               keep: Sequence[str] | Mapping[str, str] = ()) -> DataFrame:
    """GPS ping payloads as columns ``driver_id, zone, lat, lon, timestamp``."""
    return decode(records, schemas.GPS_PING, fields, keep)


def decode_rides(records: DataFrame, fields: Sequence[str] | None = None,
                 keep: Sequence[str] | Mapping[str, str] = ()) -> DataFrame:
    """Ride event payloads as columns ``ride_id, pickup_zone, dropoff_zone, status, timestamp``."""
    return decode(records, schemas.RIDE_EVENT, fields, keep)
