"""Strictly parse the scraper's JSON payloads, preserving the original formatting of numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from homesift import columns as C

PAYLOAD_SCHEMA = """
    id string, createdAt string, url string,
    data struct<
        offerType: string, type: string, priceTotal: string, livingArea: string,
        city: string, district: string, description: string,
        gpsCoord: struct<lat: string, lon: string>
    >
"""

# Maps each listing column to its field path in the payload.
PAYLOAD_PATHS = {
    C.ID: "id",
    C.CREATED: "createdAt",
    C.OFFER: "data.offerType",
    C.TYPE: "data.type",
    C.PRICE: "data.priceTotal",
    C.AREA: "data.livingArea",
    C.CITY: "data.city",
    C.DISTRICT: "data.district",
    C.LAT: "data.gpsCoord.lat",
    C.LON: "data.gpsCoord.lon",
    C.URL: "url",
    C.DESCRIPTION: "data.description",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# _NEXT_NUMBER captures everything up to the next number outside a string literal, then the number itself.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})(?=[ \t\r\n]*+[,}}\]])'


def is_json_object(payload: Column) -> Column:
    """Check whether the payload is exactly one complete JSON object. Never returns null.

    Spark stops parsing after the first value and ignores trailing content. To detect such content, the
    payload is wrapped in an array with its own hash as a sentinel, which must parse as the second element.
    """
    sentinel = F.xxhash64(payload).cast("string")
    elements = F.from_json(
        F.concat(F.lit("["), payload, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return (
        payload.rlike(r"\A[ \t\r\n]*+\{") & (F.get(elements, 1) == sentinel)
    ).eqNullSafe(True)


def parse_payload(payload: Column) -> Column:
    """Parse a well-formed payload into a struct with ``PAYLOAD_SCHEMA``.

    Numbers are quoted first, since Spark would otherwise turn 1.50 into '1.5'.
    """
    return F.from_json(
        F.regexp_replace(payload, _NEXT_NUMBER, '$1"$2"'),
        PAYLOAD_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )


def data_field_types(payload: Column) -> Column:
    """Return the ``field_name`` and JSON type (``value_kind``) of each field directly under ``data`` in a
    well-formed payload, or null if ``data`` is not an object."""
    fields = F.try_variant_get(
        F.try_parse_json(payload), "$.data", "map<string,variant>"
    )
    return F.transform(
        F.map_entries(fields),
        lambda field: F.struct(
            field["key"].alias("field_name"),
            _json_type(field["value"]).alias("value_kind"),
        ),
    )


def _json_type(value: Column) -> Column:
    spark_type = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    is_json_type_name = spark_type.isin("string", "boolean", "object", "array")
    return (
        F.when(is_json_type_name, spark_type)
        .when(spark_type == "void", "null")
        .otherwise("number")
    )
