"""JSON documents as Spark ``VARIANT`` values: strict parsing, value kinds and binding to a schema.

Everything is built from Spark's variant expressions, so parsing and navigation run in the JVM
inside whole-stage code generation, once per document.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
)

# Field metadata that names the JSON key to read, where it differs from the column's name.
JSON_KEY = "json_key"

# Root arrays above this size are split into records before they are parsed: a variant, the form parsed
# values have, holds at most 128 MiB.
LARGE_TEXT_BYTES = 64 * 1024 * 1024

# Date-time text accepted for TIMESTAMP_NTZ fields: yyyy-mm-ddThh:mm:ss.
DATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


# Everything up to and including the next number with a fraction of zeros only, such as 7.0: marks,
# whole strings and other numbers are passed over.
ZERO_FRACTION = (
    r'\G((?:[^"\d]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|\d++(?!\.0++(?![\deE]))(?:\.\d++)?+)*+\d++\.0++)'
)

# A number as JSON writes it, if a variant would write it another way: with a fraction or an exponent,
# of 18 digits or more, or -0.
_END = r"(?![\w.+\-])"
_REWRITTEN = (
    r"-?+(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?+\d++)?+|[eE][+-]?+\d++)" + _END + r"|-?+[1-9]\d{17,}+" + _END + "|-0" + _END
)
# Everything up to and including the next such number; marks, whole strings and other numbers are passed over.
_NEXT_REWRITTEN = (
    r'\G((?:[^"\d\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?!' + _REWRITTEN + r")[\d\-][\w.+\-]*+)*+)(" + _REWRITTEN + ")"
)
# Starts the strings that stand for such numbers. It is a code point that text never uses.
NUMBER_MARK = "\ufdd0"
# Types that take any object and any array, and only these. They tell a value's kind without copying what it holds.
AN_OBJECT = "struct<>"
AN_ARRAY = "array<struct<>>"
STRICT_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _with_number_texts(text: Column) -> Column:
    """JSON text whose numbers are marked strings wherever a variant would write them differently."""
    may = text.rlike(r"[0-9](?:[.eE]|[0-9]{17})") | (text.contains("-0") & text.rlike(r"[\[:,\s]-0"))
    return F.when(may, F.regexp_replace(text, _NEXT_REWRITTEN, f'$1"{NUMBER_MARK}$2"')).otherwise(text)


def as_written(text: Column) -> Column:
    """Text taken from values parsed with ``exact_numbers``, with the numbers as the document has them."""
    # The text is mentioned once, as each mention may work it out again.
    return F.replace(F.regexp_replace(text, f'"{NUMBER_MARK}([^"]*)"', "$1"), F.lit(NUMBER_MARK), F.lit(""))


def parse_value(text: Column | str) -> Column:
    """JSON text as a variant that tells 7.0 from 7; NULL if it does not parse.

    A variant holds 7.0 as a decimal without its fraction, which is then an integer. With an exponent
    the same number is held as a double.
    """
    return F.try_parse_json(_with_fractions(_col(text)))


def _with_fractions(text: Column) -> Column:
    return F.when(text.contains(".0"), F.regexp_replace(text, ZERO_FRACTION, "$1e0")).otherwise(text)


def _wrapped_size(text: Column, suffix: str) -> Column:
    return _length(F.try_parse_json(F.concat(F.lit("["), text, F.lit(suffix))))


def _length(v: Column) -> Column:
    """The number of elements of a JSON array value, counted without copying them."""
    return F.array_size(F.try_variant_get(v, "$", AN_ARRAY))


def is_strict_json(text: Column | str) -> Column:
    """True when the text is exactly one JSON value (RFC 8259), white space around it allowed.

    Spark's parser stops after the first value and ignores what follows, so the text is parsed
    twice inside a bracket, once as ``[text]`` and once as ``[text,null]``. A single value gives
    arrays of one and two elements. Trailing text, several values or an early closing bracket
    change one of the two sizes; empty text gives an empty array. Duplicate keys, NaN, unquoted
    keys and trailing commas fail to parse. NULL text is not JSON. Texts too large to parse at once
    are judged by their records (see ``strict_json_records``).
    """
    t = _col(text)
    small = (_wrapped_size(t, "]") == 1) & (_wrapped_size(t, ",null]") == 2)
    ok = F.when(F.octet_length(t) <= LARGE_TEXT_BYTES, small).otherwise(_large_records(t).isNotNull())
    return F.coalesce(ok, F.lit(False))


def strict_json_root(text: Column | str, exact_numbers: bool = False) -> Column:
    """The parsed root value of strict JSON text, else NULL."""
    t = _col(text)
    prepared = _with_number_texts(t) if exact_numbers else _with_fractions(t)

    # The checks are those of is_strict_json; as a lambda's argument, the parsed text serves them and
    # the result. One of them reads the text as it is, so a marked number can't make it valid.
    def only_value(parsed: Column) -> Column:
        return F.when((_length(parsed) == 1) & (_wrapped_size(t, ",null]") == 2), F.try_variant_get(parsed, "$[0]", "variant"))

    parsed = F.try_parse_json(F.concat(F.lit("["), prepared, F.lit("]")))
    return F.element_at(F.transform(F.array(parsed), only_value), 1)


def _large_records(text: Column, exact_numbers: bool = False) -> Column:
    """The elements of a large root array, or the one other root value; else NULL.

    The array as a whole may not fit a variant, so each element becomes one. It is judged like a small
    one, as the only value between brackets. An object that parses but doesn't fit a variant, alone or
    as an element, raises an error rather than counting as malformed.
    """
    prepared = _with_number_texts(text) if exact_numbers else _with_fractions(text)
    rows = lambda t, end: F.from_json(F.concat(F.lit("["), t, F.lit(end)), "array<array<variant>>", STRICT_OPTIONS)

    def only_array(parsed: Column) -> Column:
        return F.when((F.size(parsed) == 1) & (F.size(rows(text, ",null]")) == 2), F.get(parsed, 0))

    elements = F.element_at(F.transform(F.array(rows(prepared, "]")), only_array), 1)
    keys = F.json_object_keys(text)
    well_formed = F.try_parse_json(text).isNull() & (F.size(keys) == F.size(F.array_distinct(keys)))
    root = F.coalesce(strict_json_root(text, exact_numbers), F.when(well_formed, F.parse_json(text)))
    single = F.element_at(F.transform(F.array(root), lambda v: F.when(v.isNotNull(), F.array(v))), 1)
    return F.when(text.rlike(r"\A\s*\["), elements).otherwise(single)


def strict_json_records(text: Column | str, exact_numbers: bool = False) -> Column:
    """The records of strict JSON text: a root array's elements, or the one root value; else NULL.

    With ``exact_numbers``, numbers that a variant would write differently (1.50, 1e5, very long ones)
    are kept as text. That suits jobs that turn values into text: ``json_text`` and ``as_written`` give
    the number as the document has it.
    """
    t = _col(text)
    # The root is the argument of a lambda, so that the text is parsed once for all that is asked of it.
    records = lambda root: F.when(root.isNotNull(), F.coalesce(as_array(root), F.array(root)))
    small = F.element_at(F.transform(F.array(strict_json_root(t, exact_numbers)), records), 1)
    return F.when(F.octet_length(t) <= LARGE_TEXT_BYTES, small).otherwise(_large_records(t, exact_numbers))


def as_array(v: Column) -> Column:
    """The elements of a JSON array value, or NULL for any other value."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_object(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", AN_OBJECT).isNotNull(), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", AN_ARRAY).isNotNull(), F.lit(False))


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def scalar_type(v: Column) -> Column:
    """Spark's type name of a scalar variant ('BIGINT', 'STRING', 'DECIMAL(2,1)', ...).

    Only for values known not to be objects or arrays, whose type text would be long.
    """
    return F.schema_of_variant(v)


def is_integer(v: Column) -> Column:
    """A JSON number without fraction or exponent (any size)."""
    kind = scalar_type(v)
    return F.coalesce(
        (~is_object(v)) & (~is_array(v)) & (kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$")),
        F.lit(False),
    )


def is_string(v: Column) -> Column:
    return F.coalesce((~is_object(v)) & (~is_array(v)) & (scalar_type(v) == "STRING"), F.lit(False))


def is_number(v: Column) -> Column:
    kind = scalar_type(v)
    return F.coalesce(
        (~is_object(v)) & (~is_array(v)) & (kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")),
        F.lit(False),
    )


def is_boolean(v: Column) -> Column:
    return F.coalesce((~is_object(v)) & (~is_array(v)) & (scalar_type(v) == "BOOLEAN"), F.lit(False))


def json_text(v: Column) -> Column:
    """A value as text: strings as they are, JSON null as NULL, anything else as its JSON text."""
    text = F.try_variant_get(v, "$", "string")
    # Doubles from ten million on would get an exponent that the document need not have.
    plain = F.try_variant_get(v, "$", "decimal(17,1)")
    whole = text.rlike(r"^-?[0-9.]+E[0-9]+\z") & (scalar_type(v) == "DOUBLE") & (F.try_variant_get(v, "$", "double") == plain)
    return F.when(whole, plain.cast("string")).otherwise(as_written(text))


# bind and fits are generated as one SQL expression and parsed by a single F.expr call: building
# them from Column objects costs one driver-to-JVM round trip per node, thousands for a deep model.


def _q(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _at_sql(root: str, path: str) -> str:
    return root if path == "$" else f"try_variant_get({root}, {_q(path)}, 'variant')"


def _get_sql(root: str, path: str, type_name: str) -> str:
    return f"try_variant_get({root}, {_q(path)}, {_q(type_name)})"


def _object_sql(x: str) -> str:
    return f"coalesce(try_variant_get({x}, '$', '{AN_OBJECT}') IS NOT NULL, false)"


def _array_sql(x: str) -> str:
    return f"coalesce(try_variant_get({x}, '$', '{AN_ARRAY}') IS NOT NULL, false)"


# Each mention of a value looks it up again, so the tests of scalars mention it as seldom as they can. The type
# names of objects and arrays start with OBJECT and ARRAY and pass none of them.


def _integer_sql(x: str) -> str:
    kind = f"schema_of_variant({x})"
    return f"coalesce({kind} IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT') OR (startswith({kind}, 'DECIMAL(') AND endswith({kind}, ',0)')), false)"


def _number_sql(x: str, *others: str) -> str:
    kind, names = f"schema_of_variant({x})", ("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT", *others)
    return f"coalesce({kind} IN {names} OR startswith({kind}, 'DECIMAL'), false)"


def _kind_sql(x: str, name: str) -> str:
    return f"coalesce(schema_of_variant({x}) = '{name}', false)"


def _date_time_sql(root: str, path: str, x: str) -> str:
    text = _get_sql(root, path, "string")
    real = f"try_to_timestamp({text}, 'yyyy-MM-dd\\'T\\'HH:mm:ss') IS NOT NULL"
    return f"({_kind_sql(x, 'STRING')} AND {text} RLIKE {_q(DATE_TIME_PATTERN)} AND {real})"


def _child(path: str, name: str) -> str:
    return f"{path}[{_q(name)}]" if "'" in name else f"{path}['{name}']"


def _bind_sql(root: str, dtype: DataType, path: str, depth: int, any_as_text: bool = False) -> str:
    here = _at_sql(root, path)
    if isinstance(dtype, StructType):
        fields = ", ".join(f"{_bind_sql(root, f.dataType, _child(path, f.metadata.get(JSON_KEY, f.name)), depth, any_as_text)} AS `{f.name}`" for f in dtype.fields)
        return f"CASE WHEN {_object_sql(here)} THEN struct({fields}) END"
    if isinstance(dtype, ArrayType):
        var = f"e{depth}"
        return f"transform(try_variant_get({here}, '$', 'array<variant>'), {var} -> {_bind_sql(var, dtype.elementType, '$', depth + 1, any_as_text)})"
    if isinstance(dtype, MapType):
        return f"CASE WHEN {_object_sql(here)} THEN {_get_sql(root, path, 'map<string,' + dtype.valueType.simpleString() + '>')} END"
    if isinstance(dtype, IntegralType):
        return f"CASE WHEN {_integer_sql(here)} THEN {_get_sql(root, path, dtype.simpleString())} END"
    if isinstance(dtype, (DoubleType, FloatType)):
        return f"CASE WHEN {_number_sql(here)} THEN {_get_sql(root, path, dtype.simpleString())} END"
    if isinstance(dtype, BooleanType):
        return f"CASE WHEN {_kind_sql(here, 'BOOLEAN')} THEN {_get_sql(root, path, 'boolean')} END"
    if isinstance(dtype, StringType) and any_as_text:
        return _get_sql(root, path, "string")
    if isinstance(dtype, StringType):
        return f"CASE WHEN {_number_sql(here, 'STRING')} THEN {_get_sql(root, path, 'string')} END"
    if isinstance(dtype, TimestampNTZType):
        text = _get_sql(root, path, "string")
        return (
            f"CASE WHEN {_date_time_sql(root, path, here)} "
            f"THEN cast(try_to_timestamp({text}, 'yyyy-MM-dd\\'T\\'HH:mm:ss') AS timestamp_ntz) END"
        )
    return _get_sql(root, path, dtype.simpleString())


def _fits_sql(root: str, dtype: DataType, path: str, depth: int) -> str:
    here = _at_sql(root, path)
    if isinstance(dtype, StructType):
        inner = " AND ".join(_fits_sql(root, f.dataType, _child(path, f.name), depth) for f in dtype.fields) or "true"
        ok = f"({_object_sql(here)} AND {inner})"
    elif isinstance(dtype, ArrayType):
        var = f"e{depth}"
        ok = f"({_array_sql(here)} AND forall(try_variant_get({here}, '$', 'array<variant>'), {var} -> {_fits_sql(var, dtype.elementType, '$', depth + 1)}))"
    elif isinstance(dtype, IntegralType):
        ok = f"({_integer_sql(here)} AND {_get_sql(root, path, 'bigint')} IS NOT NULL)"
    elif isinstance(dtype, (DoubleType, FloatType)):
        ok = _number_sql(here)
    elif isinstance(dtype, BooleanType):
        ok = _kind_sql(here, "BOOLEAN")
    elif isinstance(dtype, StringType):
        ok = _kind_sql(here, "STRING")
    elif isinstance(dtype, TimestampNTZType):
        ok = _date_time_sql(root, path, here)
    else:
        ok = f"({_get_sql(root, path, dtype.simpleString())} IS NOT NULL)"
    return f"coalesce({here} IS NULL OR is_variant_null({here}) OR {ok}, false)"


def bind(v: Column | str, dtype: DataType, any_as_text: bool = False) -> Column:
    """Read a variant column as ``dtype``, giving NULL wherever the value has the wrong kind.

    Objects bind to structs field by field (missing keys read NULL, other keys are ignored);
    arrays bind element by element, so one element of the wrong kind is a NULL element, not a
    NULL array. Integers take only JSON integers in range (a digit string is not one); strings
    take strings, and numbers as their JSON text; doubles take any JSON number;
    date-times take ``yyyy-mm-ddThh:mm:ss`` text. Every node reads its value by its full path
    from the column (or from the array element), so the expression grows linearly with the schema.
    With ``any_as_text``, strings take any value: objects, arrays and booleans as their JSON text.
    """
    return F.expr(_bind_sql(_column_sql(v), dtype, "$", 0, any_as_text))


def fits(v: Column | str, dtype: DataType) -> Column:
    """True when a variant column's value fits ``dtype`` exactly; JSON null and absent values fit.

    Text fields take only strings, integer fields only JSON integers within 64 bits, date-time
    fields only ``yyyy-mm-ddThh:mm:ss`` text, arrays and objects only their kind (element by
    element and field by field). Keys the type does not declare are ignored.
    """
    return F.expr(_fits_sql(_column_sql(v), dtype, "$", 0))


def _column_sql(v: Column | str) -> str:
    if isinstance(v, str):
        return "`" + v.replace("`", "``") + "`"
    raise TypeError("bind and fits take the variant column by name")
