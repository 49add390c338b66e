"""Checks and decoders for JSON text held in string columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

# Bare non-numeric number tokens (NaN, Infinity) in value position, after what leads up to them.
_NON_NUMERIC_TOKEN = r"([:\[,]\s*)-?(?:NaN|Infinity)(?=\s*[,}\]])"


def _is_one_value(text: Column) -> Column:
    """The text is one JSON value, white space around it aside: it fits as the only item and as the only member."""
    item = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    members = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.coalesce((item == 1) & (F.size(members) == 1), F.lit(False))


def is_json_value(text: Column) -> Column:
    """True iff the text is exactly one valid JSON value (standard JSON, no NaN)."""
    return _is_one_value(text)


def _without_non_numeric(text: Column) -> Column:
    """The text with bare NaN / Infinity tokens read as null, for parsers that reject them."""
    tokens = text.contains("NaN") | text.contains("Infinity")
    return F.when(tokens, F.regexp_replace(text, _NON_NUMERIC_TOKEN, "$1null")).otherwise(text)


def is_json_object(text: Column, allow_non_numeric: bool = True) -> Column:
    """True iff the text is exactly one complete JSON object.

    White space may stand around it, but nothing else. With ``allow_non_numeric`` the bare
    tokens NaN and Infinity count as numbers, as producers of listing
    messages write them. Repeated keys are allowed (the last value wins).
    """
    probe = _without_non_numeric(text) if allow_non_numeric else text
    return F.coalesce(F.json_object_keys(probe).isNotNull(), F.lit(False)) & _is_one_value(probe)


def _member_starts_with(text: Column, name: str, pattern: str) -> Column:
    return text.rlike(f'"{name}"\\s*:\\s*{pattern}')


def with_decoded(df: DataFrame, text: Column, schema: StructType, out: str,
                 strings_take_any_value: bool = True, non_numeric_fields: tuple[str, ...] = ("price",),
                 checked: bool = False) -> DataFrame:
    """Adds ``out``: the JSON object in ``text`` decoded into a struct of ``schema``.

    Anything but one complete JSON object gives all-null fields. A field that
    is absent, null or of another JSON type is null. The JSON reader already
    refuses mistyped integers, booleans and numbers, except a quoted "NaN" or
    "Infinity", which it reads as a double: such a value is kept only when
    written as a bare token in one of ``non_numeric_fields``. With ``strings_take_any_value`` a string field
    takes the JSON text of a non-string value, else only a JSON string.

    With ``checked`` every text is known to pass ``is_json_object``.

    The text is parsed once into its own column before the fields are picked,
    so the parse is not repeated for every field.
    """
    staged = df.withColumn("_json_text", text)
    staged = staged.withColumns({
        "_json_raw": F.from_json(F.col("_json_text"), schema, {"mode": "PERMISSIVE"}),
        "_json_ok": F.lit(True) if checked else is_json_object(F.col("_json_text")),
    })
    raw, body = F.col("_json_raw"), F.col("_json_text")
    fields = []
    for f in schema.fields:
        value = raw[f.name]
        if isinstance(f.dataType, StringType) and not strings_take_any_value:
            value = F.when(value.isNull() | _member_starts_with(body, f.name, '"'), value)
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            special = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
            bare = _member_starts_with(body, f.name, "-?(?:NaN|Infinity)") if f.name in non_numeric_fields else F.lit(False)
            value = F.when(value.isNull() | ~special | bare, value)
        fields.append(value.alias(f.name))
    nulls = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    decoded = F.when(F.col("_json_ok"), F.struct(*fields)).otherwise(nulls)
    return staged.withColumn(out, decoded).drop("_json_text", "_json_raw", "_json_ok")


def utf8(binary: Column) -> Column:
    """Message bytes as text, null staying null; bytes that are not UTF-8 become replacement characters."""
    return F.make_valid_utf8(binary.cast("string"))
