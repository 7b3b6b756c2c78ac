"""Weather responses -> validated, flattened observations.

A response is usable when its HTTP status is 200 and its body is a JSON object whose required
fields are present, non-null and of the right JSON type (``visibility`` is optional).  The body
is decoded once per row against :data:`stratus.schemas.PAYLOAD`; every later step reads fields of
that one parsed struct.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus import schemas
from stratus.functions import format_offset_time, run_stamp, to_fahrenheit

PAYLOAD_COL = "payload"
REASON_COL = "reject_reason"

HTTP_STATUS = "http_status"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"


def payload(path: str | None = None) -> Column:
    """A field of the parsed payload by dotted path, e.g. ``payload("main.temp")``."""
    return F.col(PAYLOAD_COL) if not path else F.col(f"{PAYLOAD_COL}.{path}")


def first_condition(field: str) -> Column:
    """``weather[0].<field>``; the rest of the array is ignored.  Null for an empty array."""
    return F.get(payload("weather"), 0)[field]


def _is(value: Column, *types: str) -> Column:
    """Whether a variant holds a value of one of the JSON types; false for null."""
    return F.coalesce(F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0).isin(*types), F.lit(False))


def _present(value: Column) -> Column:
    return value.isNotNull() & ~_is(value, "VOID")


def _text(value: Column) -> Column:
    return F.when(_is(value, "STRING"), F.try_variant_get(value, "$", "string"))


def _computed_once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a column that is computed once per row, however often later steps read it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def parse_payload(responses: DataFrame, body_col: str = "body") -> DataFrame:
    """Add the decoded body as struct column ``payload``.

    The parse sits in a generator (explode of a one-element array) so the optimizer cannot copy
    the ``from_json`` call into each later filter or projection: the plan holds exactly one
    parse per row.  So do the checks of JSON types, which would else be repeated for every field
    read.  The body is parsed as the only member of an outer object: text after the end of the
    document, which the parser would otherwise ignore, then breaks the syntax or adds a member.  Text fields and the entries of ``weather`` are read with their JSON type, as the
    parser would turn numbers into text; of ``weather`` only the first entry counts and is kept.
    The payload's corrupt-record field is set wherever the body is malformed.
    """
    document = T.StructType([T.StructField("it", schemas.PAYLOAD), T.StructField(schemas.CORRUPT_FIELD, T.StringType())])
    wrapped = F.concat(F.lit('{"it":'), F.col(body_col), F.lit("}"))
    parsed = F.from_json(wrapped, document, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT_FIELD,
        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    alone = F.coalesce(F.size(F.json_object_keys(wrapped)) == 1, F.lit(False))
    one = _computed_once(responses, F.struct(parsed.alias("p"), alone.alias("alone")), "_parsed")
    field = lambda path: F.col(f"_parsed.{path}")
    body, sys, first = field("p.it"), field("p.it.sys"), F.get(field("p.it.weather"), 0)
    texts = {"name": field("p.it.name"), "country": field("p.it.sys.country"),
             "main": F.try_variant_get(first, "$.main", "variant"), "description": F.try_variant_get(first, "$.description", "variant")}
    mistyped = reduce(lambda a, b: a | b, [_present(v) & ~_is(v, "STRING") for v in texts.values()], _present(first) & ~_is(first, "OBJECT"))
    broken = field(f"p.{schemas.CORRUPT_FIELD}").isNotNull() | ~field("alone") | mistyped
    condition = F.struct(_text(texts["main"]).alias("main"), _text(texts["description"]).alias("description"))
    return _computed_once(one, F.when(body.isNotNull(), F.struct(
        _text(texts["name"]).alias("name"), *[body[f].alias(f) for f in ("timezone", "dt", "visibility")],
        F.when(sys.isNotNull(), F.struct(_text(texts["country"]).alias("country"), sys["sunrise"].alias("sunrise"), sys["sunset"].alias("sunset"))).alias("sys"),
        F.when(F.size(body["weather"]) > 0, F.array(condition)).alias("weather"),
        *[body[f].alias(f) for f in ("main", "wind", "clouds")],
        F.when(broken, F.lit(MALFORMED)).alias(schemas.CORRUPT_FIELD))), PAYLOAD_COL).drop("_parsed")


#: Payload fields that an observation needs; ``weather`` stands for its first entry.
REQUIRED = (
    "name", "timezone", "dt", "sys.country", "sys.sunrise", "sys.sunset",
    "main.temp", "main.feels_like", "main.temp_min", "main.temp_max", "main.pressure",
    "main.humidity", "wind.speed", "clouds.all", "weather.main", "weather.description",
)


def reject_reason(required: Sequence[str] = REQUIRED) -> Column:
    """Why a parsed response yields no observation, or null when it is valid.

    The first that applies: ``http_status`` (status null or not 200); ``malformed`` (no body,
    not JSON, not an object, or a listed field of the wrong JSON type); ``missing_field`` (a
    ``required`` field absent or null; those of ``weather`` also if the array is empty).
    """
    value = lambda path: first_condition(path.removeprefix("weather.")) if path.startswith("weather.") else payload(path)
    missing = reduce(lambda a, b: a | b, [value(path).isNull() for path in required], F.lit(False))
    return F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit(HTTP_STATUS)) \
        .when(F.col("body").isNull() | payload().isNull()
              | payload(schemas.CORRUPT_FIELD).isNotNull(), F.lit(MALFORMED)) \
        .when(missing, F.lit(MISSING_FIELD))


def classify(responses: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """Parse bodies and tag each row with ``reject_reason`` (null for a usable response)."""
    return parse_payload(responses).withColumn(REASON_COL, reject_reason(required))


def split_invalid(responses: DataFrame, required: Sequence[str] = REQUIRED) -> tuple[DataFrame, DataFrame]:
    """(valid parsed responses, rejected responses with ``reject_reason``).

    ``required`` names the payload fields a valid response must have, such as ``main.temp``.
    """
    tagged = classify(responses, required)
    valid = tagged.filter(F.col(REASON_COL).isNull()).drop(REASON_COL)
    rejected = tagged.filter(F.col(REASON_COL).isNotNull()).drop(PAYLOAD_COL)
    return valid, rejected


def valid_responses(responses: DataFrame) -> DataFrame:
    """Usable responses with their parsed ``payload``; copies kept."""
    return split_invalid(responses)[0]


def observation_columns() -> dict[str, Column]:
    """The flat observation values of a parsed, valid response (without the run stamp)."""
    return {
        "city": payload("name"),
        "country": payload("sys.country"),
        "weather": first_condition("main"),
        "description": first_condition("description"),
        "temperature_f": to_fahrenheit(payload("main.temp")),
        "feels_like_f": to_fahrenheit(payload("main.feels_like")),
        "min_temp_f": to_fahrenheit(payload("main.temp_min")),
        "max_temp_f": to_fahrenheit(payload("main.temp_max")),
        "pressure": payload("main.pressure"),
        "humidity": payload("main.humidity"),
        "wind_speed": payload("wind.speed"),
        "cloudiness": payload("clouds.all"),
        "visibility": payload("visibility"),
        "recorded_at": format_offset_time(payload("dt"), payload("timezone")),
        "sunrise": format_offset_time(payload("sys.sunrise"), payload("timezone")),
        "sunset": format_offset_time(payload("sys.sunset"), payload("timezone")),
    }


def flatten_observation(valid: DataFrame, stamp: Column | None = None) -> DataFrame:
    """The 18 flat observation columns, in order; ``run_stamp`` defaults to requested_at in UTC."""
    cols = observation_columns()
    stamp = run_stamp("requested_at") if stamp is None else stamp
    return valid.select(F.col("response_id"), stamp.alias("run_stamp"),
                        *[c.alias(n) for n, c in cols.items()])


def distinct_observations(valid: DataFrame, values: dict[str, Column],
                          extra_aggs: list[Column] | None = None,
                          day_bucket: str | None = None) -> DataFrame:
    """One row per observation (location_id, dt) of valid responses.

    ``values`` are taken from the response with the greatest response_id of that observation
    (``max_by`` over a struct, an aggregate with a map-side partial step, so repeated fetches
    of one observation collapse before the shuffle and a location holding a large share of
    all fetches is pre-aggregated on every mapper).  ``extra_aggs`` add aggregates over all of
    the observation's responses.  With ``day_bucket`` the result also carries the UTC day
    number of ``dt`` under that name, for the bucketed sequence operators: after this
    de-duplication a (location, day) holds at most 86,400 observations, one per second.
    """
    picked = F.struct(*[c.alias(n) for n, c in values.items()]) if values else F.struct(F.lit(1).alias("_"))
    keys = [F.col("location_id"), payload("dt").alias("dt")]
    if day_bucket:
        keys.append(F.floor(payload("dt") / F.lit(86400)).alias(day_bucket))
    grouped = valid.groupBy(*keys).agg(F.max_by(picked, "response_id").alias("_v"), *(extra_aggs or []))
    keep = [c for c in grouped.columns if c != "_v"]
    return grouped.select(*keep, *[F.col(f"_v.{n}").alias(n) for n in values])
