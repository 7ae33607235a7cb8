"""Strict JSON decoding and encoding as column expressions.

Decoding follows a declared schema field by field, with the rules of a typed JSON
binder:

* the payload must be one JSON object and nothing else, otherwise the record is *malformed*;
* a missing field or a JSON ``null`` gives ``null``;
* numbers may be sent as JSON strings (``"12.5"``) when ``quoted_numbers`` is on;
* a value that cannot be read as the declared type is a *bad type*, and so is a number,
  flag, list or object where text is declared, or text where a flag is;
* fields not in the schema are dropped.

The payload is parsed once per record with ``from_json`` against the declared field
names, every field read as text (a JSON string gives its contents, any other value
its JSON text), plus a corrupt-record column.  For that the payload is wrapped as the only
element of a list, in an object with a last field of its own: text behind the payload breaks the list
or makes it longer. Only text that closes the list itself needs a second parse.  Each text is then checked and cast to the declared type with built-in
expressions, so decoding stays in the JVM and in generated code.  Text that might have
been another kind of value is looked up once more with its kind; few records need that.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_TEXT = r"^-?[0-9]+$"
_DECIMAL_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"
_NOT_TEXT_STARTS = tuple("-0123456789[{")
_OTHER_VALUE = rf"^[\[{{]|{_DECIMAL_TEXT}"
_LIST_CLOSED = r"\]\s*,"

PARSED_COL = "__payload_parsed"
_CORRUPT = "__corrupt"
_VALUE, _END = "value", "end"


def text_schema(schema: T.StructType) -> T.StructType:
    """Schema of a wrapped payload: the declared fields with every leaf read as text, the
    last field and the corrupt-record column."""
    def as_text(dtype: T.DataType) -> T.DataType:
        if isinstance(dtype, T.StructType):
            return T.StructType([T.StructField(f.name, as_text(f.dataType)) for f in dtype.fields])
        return T.StringType()
    return T.StructType([T.StructField(_VALUE, T.ArrayType(as_text(schema))), T.StructField(_END, T.BooleanType()),
                         T.StructField(_CORRUPT, T.StringType())])


def with_parsed_payload(df: DataFrame, schema: T.StructType, payload: str = "payload",
                        name: str = PARSED_COL) -> DataFrame:
    """Add the payload parsed against ``schema`` (leaves as text) as its own column.

    Keeping the parse in its own column means it runs once per record; place it below
    an aggregation (such as the removal of copies) so that filters on decoded fields
    are not pushed under it and inlined.
    """
    wrapped = F.concat(F.lit(f'{{"{_VALUE}":['), F.col(payload), F.lit(f'],"{_END}":true}}'))
    parsed = F.from_json(wrapped, text_schema(schema), {
        "columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return df.withColumn(name, parsed)


def _fields_of(parsed: Column) -> Column:
    return F.get(parsed[_VALUE], F.lit(0))


def is_object(payload: Column, parsed: Column) -> Column:
    """True when the payload is one JSON object and nothing else (null payloads are not)."""
    closes_list = payload.contains("]") & payload.rlike(_LIST_CLOSED)
    alone = F.when(closes_list, F.try_parse_json(F.concat(F.lit('{"":'), payload, F.lit("}"))).isNotNull()).otherwise(F.lit(True))
    return (payload.isNotNull() & parsed.isNotNull() & parsed[_CORRUPT].isNull()
            & (F.coalesce(F.size(parsed[_VALUE]), F.lit(0)) == 1) & _fields_of(parsed).isNotNull() & parsed[_END].isNotNull() & alone)


@dataclass(frozen=True)
class DecodedField:
    """A decoded field: its typed value and whether a present value had the wrong type."""

    value: Column
    bad_type: Column


def decode_text(text: Column, dtype: T.DataType, quoted_numbers: bool = True) -> DecodedField:
    """Typed value of one field's JSON text (see the module rules)."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        target = "bigint" if isinstance(dtype, T.LongType) else "int"
        value = F.when(F.regexp_like(text, F.lit(_INTEGER_TEXT)), text.try_cast(target))
    elif isinstance(dtype, T.DoubleType):
        value = F.when(F.regexp_like(text, F.lit(_DECIMAL_TEXT)), text.try_cast("double"))
    elif isinstance(dtype, T.BooleanType):
        value = F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    elif isinstance(dtype, T.StringType):
        value = text
    else:
        raise TypeError(f"unsupported field type {dtype!r}")
    return DecodedField(value=value, bad_type=text.isNotNull() & value.isNull())


def wrong_kind(payload: Column, name: str, text: Column, dtype: T.DataType) -> Column:
    """True when the payload has another kind of value where text is declared, or text
    where a flag is; ``text`` is the field as read."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(payload), f"$.{name}", "variant"))
    if isinstance(dtype, T.StringType):
        doubtful = text.isin("true", "false") | (F.substring(text, 1, 1).isin(*_NOT_TEXT_STARTS) & text.rlike(_OTHER_VALUE))
        return F.coalesce(F.when(doubtful, kind != "STRING"), F.lit(False))
    if isinstance(dtype, T.BooleanType):
        doubtful = payload.rlike(rf'"{name}"\s*:\s*"')
        return F.coalesce(F.when(doubtful, kind == "STRING"), F.lit(False))
    return F.lit(False)


@dataclass(frozen=True)
class Decoded:
    """Result of decoding a payload against a schema."""

    fields: dict[str, Column]
    is_object: Column
    any_bad_type: Column


def decode_parsed(schema: T.StructType, payload: str = "payload", parsed: str = PARSED_COL,
                  quoted_numbers: bool = True) -> Decoded:
    """Typed fields of a payload parsed by ``with_parsed_payload``."""
    p = F.col(parsed)
    obj = is_object(F.col(payload), p)
    fields: dict[str, Column] = {}
    bad: Column = F.lit(False)
    for field in schema.fields:
        if isinstance(field.dataType, T.StructType):
            continue
        text = _fields_of(p)[field.name]
        decoded = decode_text(text, field.dataType, quoted_numbers)
        wrong = wrong_kind(F.col(payload), field.name, text, field.dataType)
        fields[field.name] = F.when(obj & ~wrong, decoded.value)
        bad = bad | decoded.bad_type | wrong
    return Decoded(fields=fields, is_object=obj, any_bad_type=obj & bad)


def parsed_text(path: str, parsed: str = PARSED_COL) -> Column:
    """A (possibly nested, dotted) field of the parsed payload as text."""
    col = _fields_of(F.col(parsed))
    for part in path.split("."):
        col = col[part]
    return col


def to_json_omit_nulls(value: Column) -> Column:
    """JSON text of a struct; null fields (and null nested structs) are omitted."""
    return F.to_json(value, {"ignoreNullFields": "true"})
