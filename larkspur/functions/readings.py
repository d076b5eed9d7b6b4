"""Decoding sensor reading payloads, and the expressions built on a reading.

A reading payload is one JSON object ``{"device_id": str, "temperature": num,
"humidity": num, "timestamp": num}``; firmware may reorder fields or add some.
Each payload is parsed twice, each time in a single pass: with its fields as
VARIANTs, whose JSON types decide acceptance (a number ``19.4`` is kept while
the text ``"19.4"`` rejects the message), and with typed fields, which give the
values quickly and exactly.  NaN is accepted as a number.

A message is accepted when it is one JSON object with a string ``device_id``
and a numeric ``timestamp``; ``temperature`` and ``humidity`` may be absent or
null (they become null) but any other non-number rejects it.  The first failing
rule gives the reject reason, in this order:

* ``invalid_json``  - not one JSON object ('' included)
* ``bad_device_id`` - device_id absent, null or not a string
* ``bad_timestamp`` - timestamp absent, null or not a number
* ``bad_value``     - temperature or humidity present, non-null and not a number
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.functions.numbers import plain_decimal_text

READINGS_TOPIC = "sensors/temperature"
STATUS_TOPIC = "sensors/status"
KEY_PREFIX = "sensor:"

INVALID_JSON = "invalid_json"
BAD_DEVICE_ID = "bad_device_id"
BAD_TIMESTAMP = "bad_timestamp"
BAD_VALUE = "bad_value"

_CORRUPT = "_corrupt_payload"
# Fields of a reading and of a device's status report, with the types of their values.
READING_FIELDS = {"device_id": "string", "temperature": "double", "humidity": "double", "timestamp": "double"}
STATUS_FIELDS = {"device_id": "string", "status": "string", "battery": "double", "timestamp": "double"}
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# A flat object whose members all have a value that a reading may have, in printable ASCII.
_TEXT = r'"[ !#-\[\]-~]*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,17}+)?+"
_MEMBER = (rf'(?:"device_id": ?{_TEXT}|"timestamp": ?{_NUMBER}|"(?:temperature|humidity)": ?(?:{_NUMBER}|null)'
           rf'|(?!"(?:device_id|timestamp|temperature|humidity)"){_TEXT}: ?(?:{_TEXT}|{_NUMBER}|true|false|null))')
_PLAIN_OBJECT = rf"\A\{{{_MEMBER}(?:, ?{_MEMBER}){{0,15}}+\}}\z"

# What sensors send for a failed measurement, and the timestamps that are in milliseconds.
FAULT_VALUE = -999.0
MILLISECONDS_FROM = 1e11
TIMESTAMPS_BELOW = 1e14
_JSON_SPACE = " \t\n\r"


def parse_payload(payload: Column, fields: Iterable[str] = READING_FIELDS) -> Column:
    """Struct of ``p``, the payload's fields as VARIANTs, and ``end``, 1 if it is one value.

    The parser stops after the first value of a text, so the payload is parsed as a
    field with another after it: anything beyond one value breaks that.
    """
    schema = f"struct<p struct<{', '.join(f'{f} variant' for f in fields)}>, end int, {_CORRUPT} string>"
    return F.from_json(F.concat(F.lit('{"p":'), payload, F.lit(',"end":1}')), schema,
                       {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"})


def is_plain_reading(payload: Column) -> Column:
    """Whether the text alone shows that ``payload`` is accepted, which is far cheaper than parsing it.

    Null or false says nothing: the payload may be acceptable in another form.
    """
    # No string of a plain object holds a quote, so these two can only be names of members.
    return payload.contains('"device_id":') & payload.contains('"timestamp":') & payload.rlike(_PLAIN_OBJECT)


def _json_type(field: Column) -> Column:
    """JSON type name of a VARIANT field: STRING, DOUBLE, DECIMAL(4,2), VOID (null)...

    Null when the field is absent from the object.
    """
    return F.schema_of_variant(field)


def _is_number(field: Column) -> Column:
    return F.coalesce(_json_type(field).rlike(_NUMERIC_TYPES), F.lit(False))


def _is_absent_or_null(field: Column) -> Column:
    return field.isNull() | F.is_variant_null(field)


def parse_both(payload: Column, fields: Mapping[str, str] = READING_FIELDS) -> Column:
    """Struct ``(types, values)``: the payload parsed as VARIANTs and as typed fields.

    Each parse is one pass: VARIANTs tell every field's JSON type, typed fields give
    fast and exact values of accepted messages.
    """
    # Here it is the only element of a list: text that adds fields after the payload
    # in one of the two forms breaks the other.
    schema = f"struct<p array<struct<{', '.join(f'{f} {kind}' for f, kind in fields.items())}>>, end int>"
    values = F.from_json(F.concat(F.lit('{"p":['), payload, F.lit('],"end":1}')), schema,
                         {"allowSingleQuotes": "false"})
    return F.struct(parse_payload(payload, fields).alias("types"), values.alias("values"))


def with_parses(messages: DataFrame, name: str, parses: Column) -> DataFrame:
    """``messages`` with a column of parsed payloads that later filters and columns read.

    As the element of a list, it is computed once a row; a plain column would be put
    into every expression that names it, and each would parse the payload anew.
    """
    return messages.select("*", F.explode(F.array(parses)).alias(name))


def _names_infinity(payload: Column) -> Column:
    """Whether ``Infinity`` or ``INF`` stands outside a string, which Spark reads though it is no JSON."""
    outside = F.regexp_replace(payload, r'"(?:[^"\\]++|\\.)*+"', "")
    return F.when(payload.contains("Infinity") | payload.contains("INF"), outside.rlike("Infinity|INF")).otherwise(False)


def _is_one_object(payload: Column, types: Column, values: Column) -> Column:
    body = F.btrim(payload, F.lit(_JSON_SPACE))
    return F.coalesce(
        types["p"].isNotNull()
        & (types["end"] == 1)
        # An object with a repeated key is no VARIANT, but valid for the typed parse.
        & (types[_CORRUPT].isNull() | (values["end"] == 1))
        & (F.size(values["p"]) == 1)
        & body.startswith("{")
        & body.endswith("}")
        & ~_names_infinity(payload), F.lit(False))


def decode_parsed(payload: Column, types: Column, values: Column) -> dict[str, Column]:
    """Typed fields and reject reason from the two parses of ``payload``.

    Keys: ``device_id`` (string), ``reading_ts``, ``temperature``, ``humidity``
    (doubles) and ``reason`` (null for an accepted message).  Values are only
    meaningful when ``reason`` is null.
    """
    dev, temp, hum, ts = (types["p"][f] for f in READING_FIELDS)
    bad_value = (~_is_absent_or_null(temp) & ~_is_number(temp)) | (
        ~_is_absent_or_null(hum) & ~_is_number(hum)
    ) | types[_CORRUPT].isNotNull()  # an object with a repeated key, which looks absent
    reason = (
        F.when(~_is_one_object(payload, types, values), F.lit(INVALID_JSON))
        .when(F.coalesce(_json_type(dev) != "STRING", F.lit(True)), F.lit(BAD_DEVICE_ID))
        .when(~_is_number(ts), F.lit(BAD_TIMESTAMP))
        .when(bad_value, F.lit(BAD_VALUE))
    )
    reading = F.get(values["p"], F.lit(0))
    return {
        "device_id": reading["device_id"],
        "reading_ts": reading["timestamp"],
        "temperature": reading["temperature"],
        "humidity": reading["humidity"],
        "reason": reason,
    }


def decode_columns(payload: Column) -> dict[str, Column]:
    """``decode_parsed`` on a payload Column (for use inside a single projection)."""
    both = parse_both(payload)
    return decode_parsed(payload, both["types"], both["values"])


def device_status(payload: Column, types: Column, values: Column) -> Column:
    """Struct ``(device_id, status)`` of a status payload from its two parses, whatever its other fields.

    Null unless the payload is one JSON object with a string device_id and status.
    """
    usable = _is_one_object(payload, types, values) & (_json_type(types["p"]["device_id"]) == "STRING") & (
        _json_type(types["p"]["status"]) == "STRING")
    return F.when(usable, F.get(values["p"], F.lit(0)))


def status_report(payload: Column) -> Column:
    """Struct ``(device_id, status, battery, timestamp)`` of a device's status payload.

    Null unless the payload is one JSON object with a string device_id and status, a
    numeric timestamp, and battery absent, null or a number.
    """
    both = parse_both(payload, STATUS_FIELDS)
    types, values = both["types"], both["values"]
    device, status, battery, ts = (types["p"][f] for f in STATUS_FIELDS)
    usable = (_is_one_object(payload, types, values) & (_json_type(device) == "STRING")
              & (_json_type(status) == "STRING") & _is_number(ts)
              & (_is_absent_or_null(battery) | _is_number(battery)) & types[_CORRUPT].isNull())
    return F.when(usable, F.get(values["p"], F.lit(0)))


def whole_second_text(ts: Column) -> Column:
    """The timestamp truncated toward zero, in plain digits (1.9 -> 1, -1.9 -> -1)."""
    as_long = ts.try_cast("bigint")  # truncates toward zero; null beyond the bigint range
    huge = F.regexp_replace(plain_decimal_text(ts), r"\.0$", "")  # doubles that large are whole
    return (
        F.when(F.isnan(ts) | (F.abs(ts) == F.lit(float("inf"))), ts.cast("string"))
        .otherwise(F.coalesce(as_long.cast("string"), huge))
    )


def reading_key(device_id: Column, ts: Column) -> Column:
    """Store key ``sensor:<device_id as sent>:<whole second>``."""
    return F.concat(F.lit(KEY_PREFIX), device_id, F.lit(":"), whole_second_text(ts))


def reading_log_line(key: Column, temperature: Column, humidity: Column) -> Column:
    """``Stored: <key> -> temp=<T>C, hum=<H>%`` with T, H as plain decimals."""
    return F.concat(
        F.lit("Stored: "), key,
        F.lit(" -> temp="), plain_decimal_text(temperature),
        F.lit("C, hum="), plain_decimal_text(humidity), F.lit("%"),
    )


def reading_json(device_id: Column, temperature: Column, humidity: Column,
                 ts: Column) -> Column:
    """JSON object text with exactly the four reading fields; null as JSON null.

    NaN and infinite values are written as null: JSON has no literal for them and
    Spark would otherwise quote their names as strings.
    """
    def num(c: Column) -> Column:
        return F.when(F.abs(c) < F.lit(float("inf")), c)

    return F.to_json(
        F.struct(
            device_id.alias("device_id"),
            num(temperature).alias("temperature"),
            num(humidity).alias("humidity"),
            num(ts).alias("timestamp"),
        ),
        {"ignoreNullFields": "false"},
    )


def repaired_columns(payload: Column) -> dict[str, Column]:
    """Typed fields of a reading after mending known firmware faults, and what is wrong with the rest.

    Numbers may stand in quotes, device ids may have outer spaces and upper case, and
    timestamps may be in milliseconds.  Values that no sensor measures (not finite, the
    fault value -999, no number) become null.  ``reason`` is null for a usable reading,
    and ``repaired`` tells whether anything was mended or blanked.
    """
    both = parse_both(payload, dict.fromkeys(READING_FIELDS, "string"))
    types, raw = both["types"], F.get(both["values"]["p"], F.lit(0))

    def number(field: str) -> Column:
        quoted = (_json_type(types["p"][field]) == "STRING") & raw[field].rlike(_JSON_NUMBER)
        return F.when(_is_number(types["p"][field]) | quoted, raw[field].try_cast("double"))

    def value(field: str) -> Column:
        x = number(field)
        return F.when((F.abs(x) < float("inf")) & (x != FAULT_VALUE), x)

    device = F.when(_json_type(types["p"]["device_id"]) == "STRING", F.translate(
        F.btrim(raw["device_id"], F.lit(" ")), string.ascii_uppercase, string.ascii_lowercase))
    sent = number("timestamp")
    reading_ts = F.when(sent >= MILLISECONDS_FROM, sent / 1000).otherwise(sent)
    reason = (F.when(~_is_one_object(payload, types, both["values"]), F.lit(INVALID_JSON))
              .when(F.coalesce(device, F.lit("")) == "", F.lit(BAD_DEVICE_ID))
              .when(~F.coalesce((sent >= 0) & (sent < TIMESTAMPS_BELOW), F.lit(False)), F.lit(BAD_TIMESTAMP)))
    as_sent = ((raw["device_id"] == device) & _is_number(types["p"]["timestamp"]) & (sent < MILLISECONDS_FROM)
               & types[_CORRUPT].isNull())
    for field in ("temperature", "humidity"):
        as_sent &= _is_absent_or_null(types["p"][field]) | (_is_number(types["p"][field]) & value(field).isNotNull())
    return {"device_id": device, "reading_ts": reading_ts, "temperature": value("temperature"),
            "humidity": value("humidity"), "reason": reason, "repaired": ~as_sent}
