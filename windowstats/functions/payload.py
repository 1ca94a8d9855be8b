"""Column expressions that decode, parse and type-check JSON message payloads.

Everything here is a built-in Spark expression, so parsing runs inside the
JVM under whole-stage code generation; no Python runs per row.

Strict JSON with Spark's variant parser
---------------------------------------
``try_parse_json`` stops after the first complete value and ignores what
follows.  To demand exactly one document, the text is wrapped as
``[<text>,END]`` where END is a string holding two NUL characters (written
with escapes).  A payload's own escaped NULs are changed to another control
character first, so no payload can write END or the stand-ins below.  The
document is valid only when that array parses, has exactly two elements and
ends with END: trailing text either breaks the parse or pushes END out of
the second slot.

The wire format also admits the bare tokens ``NaN``, ``Infinity`` and
``-Infinity`` as numbers, which the variant parser rejects.  Outside JSON
strings (decided by an even number of quotes after the token) each one is
rewritten to a stand-in object ``{"\\u0000":"<token>"}`` before parsing.
Being an object, a stand-in is never a string, integer or timestamp, so it
fails every field check the bare token would fail; only a reading's value
and the kind of a top-level document look through it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two NUL characters as a JSON string: the end marker of the wrapped document.
END_MARK_JSON = '"\\u0000\\u0000"'
END_MARK = "\u0000\u0000"

# Lookahead that holds when the rest of the text has balanced double quotes,
# i.e. the current position is outside any JSON string.
_OUTSIDE_STRING = (
    r'(?=(?:[^"\\]++|\\.)*+(?:"(?:[^"\\]++|\\.)*+"(?:[^"\\]++|\\.)*+)*+\z)'
)
# Bare non-finite number tokens that the wire format accepts.
_SPECIAL_NUMBER = r"(?s)(NaN|-?Infinity)" + _OUTSIDE_STRING
# The stand-in object written in place of a bare token; $1 is the token.
_SPECIAL_NUMBER_STAND_IN = '{"\\\\u0000":"$1"}'
# JSON text of the stand-in objects, as Spark renders a parsed variant.
SPECIAL_NUMBER_STAND_INS = {
    '{"\\u0000":"NaN"}': float("nan"),
    '{"\\u0000":"Infinity"}': float("inf"),
    '{"\\u0000":"-Infinity"}': float("-inf"),
}

# A JSON string that reads as an integer: optional sign and ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A JSON string that reads as a decimal number, exponent allowed.
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# A JSON string naming a non-finite number, any case.
NAN_TEXT = r"(?i)^[+-]?nan\z"
INF_TEXT = r"(?i)^([+-]?)inf(?:inity)?\z"


def decode_utf8(payload: Column) -> Column:
    """The payload as text, or null when it is not well-formed UTF-8."""
    text = payload.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def mark_special_numbers(text: Column) -> Column:
    """Rewrite bare NaN / Infinity / -Infinity tokens to parseable stand-ins."""
    has_token = text.contains("NaN") | text.contains("Infinity")
    return F.when(
        has_token, F.regexp_replace(text, _SPECIAL_NUMBER, _SPECIAL_NUMBER_STAND_IN)
    ).otherwise(text)


def wrap_document(text: Column) -> Column:
    """Parse ``[<text>,END]`` as a variant; null when that is not JSON."""
    own = F.replace(text, F.lit("\\u0000"), F.lit("\\u0001"))
    marked = mark_special_numbers(own)
    return F.try_parse_json(F.concat(F.lit("["), marked, F.lit("," + END_MARK_JSON + "]")))


def document_ok(wrapped: Column) -> Column:
    """True when the wrapped text held exactly one JSON document."""
    return (
        wrapped.isNotNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(END_MARK))
        & F.variant_get(wrapped, "$[2]", "variant").isNull()
    )


def document_root(wrapped: Column) -> Column:
    """The top-level value of a wrapped document, as a variant."""
    return F.variant_get(wrapped, "$[0]", "variant")


def first_char(text: Column) -> Column:
    """The first character after leading JSON whitespace."""
    return F.regexp_extract(text, r"^[ \t\r\n]*+(.)", 1)


def top_kind(first: Column) -> Column:
    """Kind of the top-level value of a valid document, from ``first_char`` of its text."""
    return (
        F.when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .when(first == "n", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def field(root: Column, key: str) -> Column:
    """A top-level member as a variant: SQL null if absent, variant null if JSON null."""
    return F.variant_get(root, f"$.{key}", "variant")


def variant_kind(schema: Column) -> Column:
    """Coarse JSON kind (number, string, boolean, null, object or array) of a
    variant, from its ``schema_of_variant`` text."""
    return (
        F.when(schema.isin("BIGINT", "DOUBLE") | schema.startswith("DECIMAL"), F.lit("number"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
    )


def coerce_long(value: Column, kind: Column) -> Column:
    """Lenient 64-bit integer: integers as is, other numbers cut toward zero,
    booleans 1/0, strings of sign and digits; null otherwise or on overflow."""
    text = F.try_variant_get(value, "$", "string")
    convertible = kind.isin("number", "boolean") | (
        (kind == "string") & text.rlike(INTEGER_TEXT)
    )
    return F.when(convertible, F.try_variant_get(value, "$", "bigint"))


def coerce_double(value: Column, kind: Column) -> Column:
    """Lenient double: numbers, booleans 1/0, decimal / nan / inf strings,
    and the stand-ins for bare non-finite tokens; null otherwise."""
    text = F.try_variant_get(value, "$", "string")
    inf_sign = F.regexp_extract(text, INF_TEXT, 1)
    stand_in = F.to_json(value)
    special = None
    for json_text, number in SPECIAL_NUMBER_STAND_INS.items():
        special = (F.when if special is None else special.when)(
            stand_in == json_text, F.lit(number)
        )
    return (
        # Numbers go through their decimal text: Java's parser rounds correctly.
        F.when(kind == "number", text.cast("double"))
        .when(kind == "boolean", F.try_variant_get(value, "$", "double"))
        .when((kind == "string") & text.rlike(DECIMAL_TEXT), text.cast("double"))
        .when((kind == "string") & text.rlike(NAN_TEXT), F.lit(float("nan")))
        .when(
            (kind == "string") & text.rlike(INF_TEXT),
            F.when(inf_sign == "-", F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
        )
        .when(kind == "object", special)
    )
