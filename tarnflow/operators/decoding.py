"""Deserialization of topic messages into typed records, for batch and streaming queries.

A message is valid if it is UTF-8 JSON containing an array of objects or a single object. Unquoted
``NaN`` is accepted, because Python producers write it for missing values. A field of the wrong type
becomes null without affecting the other fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from tarnflow.functions.arrays import evaluate_once
from tarnflow.functions.measures import finite
from tarnflow.functions.parsing import parse_message_time
from tarnflow.schemas import RECORD_SCHEMA, SAMPLE_SCHEMA

# Columns that identify a record's position in the topic.
POSITION = ("partition_no", "msg_offset", "record_no")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_JSON_WHITESPACE = " \t\r\n"

# Matches a non-string JSON value that Spark has coerced into a string field.
_NON_STRING_PATTERN = (
    r'(?m)^(?:["\[{]|(?:true|false|NaN|-?(?:0|[1-9]\d*)(?:[.eE].*)?)$)'
)
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def _json_name(column: str) -> str:
    return column.upper() if column in SAMPLE_SCHEMA.names else column


_TEXT_FIELDS = [
    _json_name(field.name) for field in RECORD_SCHEMA if field.dataType == StringType()
]


def _records_schema(text_type: DataType) -> ArrayType:
    """Return the schema of a message's records, with timestamps read as strings."""
    type_overrides = {StringType(): text_type, TimestampType(): StringType()}
    fields = [
        StructField(
            _json_name(field.name), type_overrides.get(field.dataType, field.dataType)
        )
        for field in RECORD_SCHEMA
    ]
    return ArrayType(StructType(fields))


def _decode_text(value: Column) -> Column:
    """Decode a message to a string, or null if it is invalid UTF-8 or has an unquoted infinity.

    Spark's JSON parser accepts ``INF`` and ``Infinity`` along with ``NaN``. The regex runs only on
    the few messages that contain one of those two substrings.
    """
    text = value.cast("string")
    may_have_infinity = text.contains("INF") | text.contains("Infinity")
    has_infinity = may_have_infinity & F.regexp_replace(
        text, _JSON_STRING_PATTERN, ""
    ).contains("I")
    return F.when(~has_infinity, F.try_validate_utf8(text))


def _parse_with_sentinel(
    text: Column, sentinel: Column, element_type: DataType
) -> Column:
    """Parse ``[text, sentinel]`` as a JSON array.

    Spark stops parsing after the first JSON value and ignores trailing content. The text is
    exactly one value only if the sentinel is parsed as the second and last element.
    """
    document = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return F.from_json(document, ArrayType(element_type), _STRICT_JSON_OPTIONS)


def _is_json(value: Column) -> Column:
    sentinel = F.xxhash64(value).cast("string")
    parsed = _parse_with_sentinel(_decode_text(value), sentinel, StringType())
    return F.slice(parsed, 2, 2).eqNullSafe(F.array(sentinel))


def _parse_records(value: Column) -> Column:
    """Return a message's records as an array, or null if it yields none."""
    text = _decode_text(value)
    is_object = F.ltrim(value.cast("string"), F.lit(_JSON_WHITESPACE)).startswith("{")
    array_text = F.when(is_object, F.concat(F.lit("["), text, F.lit("]"))).otherwise(
        text
    )
    sentinel_id = F.xxhash64(value)
    sentinel = F.concat(F.lit('[{"batch_id":'), sentinel_id.cast("string"), F.lit("}]"))

    # Parsing string fields as variants distinguishes 5 from "5", since only a string casts to
    # binary. It takes twice as long, so it is used only when a string looks like another type.
    strict_records = (
        F.get(
            _parse_with_sentinel(array_text, sentinel, _records_schema(VariantType())),
            0,
        )
        .try_cast(_records_schema(BinaryType()))
        .cast(_records_schema(StringType()))
    )

    def has_ambiguous_string(record: Column) -> Column:
        return F.concat_ws("\n", *(record[name] for name in _TEXT_FIELDS)).rlike(
            _NON_STRING_PATTERN
        )

    def validate_records(parsed: Column) -> Column:
        records = F.get(parsed, 0)
        is_valid = (
            (F.size(parsed) == 2)
            & (F.get(F.get(parsed, 1), 0)["batch_id"] == sentinel_id)
            & F.when(is_object, F.size(records) == 1).otherwise(F.size(records) > 0)
            & F.forall(records, lambda record: record.isNotNull())
        )
        typed = F.when(
            F.exists(records, has_ambiguous_string), strict_records
        ).otherwise(records)
        return F.when(is_valid, typed)

    return evaluate_once(
        _parse_with_sentinel(array_text, sentinel, _records_schema(StringType())),
        validate_records,
    )


def _cast_field(field: StructField) -> Column:
    value = F.col("record")[_json_name(field.name)]
    if isinstance(field.dataType, TimestampType):
        value = parse_message_time(value)
    elif isinstance(field.dataType, DoubleType):
        value = finite(value)
    return value.alias(field.name)


def decode_records(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per record in the valid messages: ``passthrough_cols`` and its twelve fields.

    Any message column can be passed through, as can ``record_no``, the record's 1-based position.
    """
    exploded = messages.select(
        "*",
        F.posexplode(_parse_records(F.col("msg_value"))).alias(
            "record_index", "record"
        ),
    )
    numbered = exploded.withColumn("record_no", F.col("record_index") + 1)
    return numbered.select(*passthrough_cols, *map(_cast_field, RECORD_SCHEMA))


def bad_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that yield no records, adding ``byte_count`` and ``reason`` columns.

    The reason is ``empty``, ``not_json``, or ``no_records`` for JSON of any other shape.
    """
    value = F.col("msg_value")
    byte_count = F.coalesce(F.octet_length(value), F.lit(0)).cast("bigint")
    reason = (
        F.when(byte_count == 0, "empty")
        .when(_is_json(value), "no_records")
        .otherwise("not_json")
    )
    return messages.filter(_parse_records(value).isNull()).withColumns(
        {"byte_count": byte_count, "reason": reason}
    )
