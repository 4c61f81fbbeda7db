"""Strict JSON Lines decoding, expressed with ``from_json`` so it runs in the JVM.

Spark's JSON reader is lenient in two ways that matter for audit counts: it
stops after the first complete value, so trailing text is ignored, and it
accepts single quotes and ``NaN`` unless told not to.  A line is accepted here
only if two wrappings of it both parse:

* ``[`` line ``]`` as an array of objects, which must hold exactly one object.
  Trailing junk is rejected unless it starts with ``]``.
* ``{"v":`` line ``}`` as an object, which rejects trailing junk unless it
  starts with ``}``.

No text can start with both characters, so together they accept exactly the
lines that hold one strict JSON object.  The second parse is only needed when a
``]`` occurs in the line, and ``CASE WHEN`` skips it otherwise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The event keys the tables are built from; every other key is ignored.
EVENT_FIELDS = ["eventid", "session", "timestamp", "src_ip", "duration", "username", "password", "input"]

# Characters trimmed from both ends before a line is judged: space, tab, CR, LF.
LINE_PADDING = " \t\r\n"

STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# All fields are read as text: a JSON string gives its text, any other value its JSON text.
EVENT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in EVENT_FIELDS])


def trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(LINE_PADDING))


def strict_event_array(line: Column, more: tuple[str, ...] = ()) -> Column:
    """The line's event as a one-element array, or NULL if the line is not one strict JSON object.

    Expanding this array with ``inline`` (or ``inline_outer``) decodes each
    line once: a generator is a barrier the optimizer does not push filters
    through, so later filters on event fields cannot copy the decode into
    each of their conjuncts.  ``more`` names fields to read besides the usual eight.
    """
    schema = T.StructType([*EVENT_SCHEMA.fields, *(T.StructField(name, T.StringType()) for name in more)])
    as_array = F.from_json(F.concat(F.lit("["), line, F.lit("]")), T.ArrayType(schema), STRICT_JSON_OPTIONS)
    as_member = F.from_json(
        F.concat(F.lit('{"v":'), line, F.lit("}")),
        T.StructType([T.StructField("v", T.StructType([]))]),
        STRICT_JSON_OPTIONS,
    )
    closes_cleanly = F.when(F.instr(line, "]") == 0, F.lit(True)).otherwise(as_member["v"].isNotNull())
    return F.when(closes_cleanly & (F.size(as_array) == 1) & F.element_at(as_array, 1).isNotNull(), as_array)


def strict_event_struct(line: Column) -> Column:
    """The event's eight fields as a struct, or NULL if the line is not one strict JSON object."""
    as_array = F.from_json(F.concat(F.lit("["), line, F.lit("]")), T.ArrayType(EVENT_SCHEMA), STRICT_JSON_OPTIONS)
    as_member = F.from_json(
        F.concat(F.lit('{"v":'), line, F.lit("}")),
        T.StructType([T.StructField("v", T.StructType([]))]),
        STRICT_JSON_OPTIONS,
    )
    single = F.when(F.size(as_array) == 1, F.element_at(as_array, 1))
    closes_cleanly = F.when(F.instr(line, "]") == 0, F.lit(True)).otherwise(as_member["v"].isNotNull())
    return F.when(closes_cleanly, single)


def skip_reason(line: Column) -> Column:
    """Why a line that is not a strict JSON object was skipped: blank, not_object or malformed."""
    body = trimmed(line)
    as_array = F.from_json(F.concat(F.lit("["), line, F.lit("]")), T.ArrayType(T.StringType()), STRICT_JSON_OPTIONS)
    as_member = F.from_json(
        F.concat(F.lit('{"v":'), line, F.lit("}")),
        T.StructType([T.StructField("v", T.StringType())]),
        STRICT_JSON_OPTIONS,
    )
    one_value = (F.size(as_array) == 1) & (as_member["v"].isNotNull() | (body == F.lit("null")))
    return (
        F.when(body == F.lit(""), F.lit("blank"))
        .when(one_value, F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )
