"""JSON documents and canonical JSON text, on Spark's VARIANT type.

*Canonical JSON* is the text the hashes are computed from: object keys sorted
by UTF-16 code unit at every level, array order kept, no white space, strings
escaped only for quote, backslash and control characters (``\\b \\f \\n \\r
\\t``, others as lower-case ``\\u00xx``), every other character written as is.
Numbers are 64-bit floats in the shortest spelling that reads back as the same
value. Spark writes a VARIANT object with its keys already in that order, but
spells the remaining control-character escapes in upper case and keeps a number's
fraction, exponent and extra digits; :func:`js_escapes` and :func:`number_text`
correct that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters whose escape Spark spells with upper-case hex digits.
_UPPER_ESCAPES = ("0B", "0E", "0F", "1A", "1B", "1C", "1D", "1E", "1F")
# An escape is real only when preceded by an even number of backslashes.
_UNESCAPED = r"(?<!\\)((?:\\\\)*)"
# JSON text in pieces: a string, what stands between values, or a number.
_TOKENS = r'"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-?[0-9][0-9.eE+-]*+'
# Only such digits can be a number that Spark spells differently.
_LONG_NUMBER = r"[0-9]\.0|[0-9]E|[0-9.]{16}"


def js_escapes(json_text: Column) -> Column:
    """Lower-case the hex digits of ``\\u00XX`` escapes, as canonical text has them."""
    fixed = json_text
    for code in _UPPER_ESCAPES:
        fixed = F.regexp_replace(fixed, _UNESCAPED + r"\\u00" + code, "$1\\\\u00" + code.lower())
    return F.when(json_text.rlike(r"\\u00[01][A-F]"), fixed).otherwise(json_text)


def _fewest_digits(size: Column) -> Column:
    """The shortest text that reads back as the float ``size``: ``1.0E23``, not ``9.999999999999999E22``."""

    def rounded(places: Column) -> Column:
        text = F.call_function("format_string", F.concat(F.lit("%."), places.cast("string"), F.lit("e")), size)
        return F.regexp_replace(text, r"e\+?(-?)0*(?=[0-9])", "E$1")

    text = size.cast("string")
    # Spark's own text has a digit too many only if it has very many, or is among the smallest floats.
    doubtful = (F.length(F.regexp_replace(text, r"E.*|\.", "")) >= 16) | (size < 1e-300)
    spellings = F.transform(F.sequence(F.lit(0), F.lit(16)), rounded)
    return F.when(doubtful, F.coalesce(F.get(F.filter(spellings, lambda t: t.cast("double") == size), F.lit(0)), text)).otherwise(text)


def number_text(number: Column) -> Column:
    """A JSON number's canonical spelling: ``1e2`` gives ``100``, ``0.00000015`` gives ``1.5e-7``."""
    value = number.cast("double")
    size = F.abs(value)

    def spelled(shortest: Column) -> Column:
        # Each decimal type has room for the 17 digits a float can need on its side of 1.
        digits = F.when(size >= 1, shortest.try_cast("decimal(38,16)").cast("string")).otherwise(
            shortest.try_cast("decimal(38,24)").cast("string")
        )
        exponent = F.regexp_replace(F.regexp_replace(shortest, r"(\.0)?E", "e"), "e(?!-)", "e+")
        return F.when((size < 1e-6) | (size >= 1e21), exponent).otherwise(F.regexp_replace(digits, r"\.?0+$", ""))

    text = F.get(F.transform(F.array(_fewest_digits(size)), spelled), F.lit(0))
    return F.when(size == 0, "0").otherwise(F.concat(F.when(value < 0, "-").otherwise(""), text))


def _respelled(json_text: Column) -> Column:
    tokens = F.regexp_extract_all(json_text, F.lit(_TOKENS), F.lit(0))
    respelled = F.transform(tokens, lambda t: F.when(t.rlike("^-?[0-9]"), number_text(t)).otherwise(t))
    numbers = F.when(json_text.rlike(_LONG_NUMBER), F.array_join(respelled, "")).otherwise(json_text)
    return js_escapes(numbers)


def canonical_text(json_text: Column) -> Column:
    """Canonical JSON text of what ``to_json`` wrote."""
    # As an array's only element the text is written once, however often it is looked at.
    return F.get(F.transform(F.array(json_text), _respelled), F.lit(0))


def canonical_json(variant: Column) -> Column:
    """Canonical JSON text of a VARIANT value."""
    return canonical_text(F.to_json(variant))


def has_nul_escape(json_text: Column) -> Column:
    """True when JSON text encodes a U+0000 anywhere (in a key or a string)."""
    return F.contains(json_text, F.lit(r"\u0000")) & json_text.rlike(_UNESCAPED + r"\\u0000")


def replace_nul(json_text: Column) -> Column:
    """Replace every encoded U+0000 by U+FFFD and re-canonicalize.

    Keys may change, so the object is parsed again to restore key order; rows
    without a NUL skip that work.
    """
    replaced = F.regexp_replace(json_text, _UNESCAPED + r"\\u0000", "$1\ufffd")
    return F.when(
        has_nul_escape(json_text), canonical_json(F.parse_json(replaced))
    ).otherwise(json_text)


def strip_bom(text: Column) -> Column:
    """Drop one leading byte-order mark, as a UTF-8 decoder does."""
    return F.when(text.startswith("\ufeff"), F.substring(text, 2, 2147483647)).otherwise(text)


def parse_document(text: Column) -> Column:
    """Parse text that must be exactly one JSON value (white space around it allowed).

    Spark's parser stops after the first value and ignores what follows, so
    trailing text is detected with two wrappings of the same text:
    ``[text]`` must hold exactly one element and ``{"r":text}`` must parse.
    Any trailing text other than white space breaks one of the two. Returns
    the value as VARIANT, or NULL for invalid JSON. Repeated object keys keep
    the last value.
    """
    as_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"r":'), text, F.lit("}")))
    one_value = (
        as_array.isNotNull()
        & F.try_variant_get(as_array, "$[0]", "variant").isNotNull()
        & F.try_variant_get(as_array, "$[1]", "variant").isNull()
    )
    return F.when(one_value & as_member.isNotNull(), F.try_variant_get(as_member, "$.r", "variant"))


def parse_array(text: Column) -> Column:
    """Elements of text that must be exactly one JSON array; NULL for anything else.

    Each element is a VARIANT of its own, so the size limit of a VARIANT holds for
    one element and not for the document. The text is read as the first of two
    arrays, the second of which holds the text's own digest: text after its end
    would end the outer array early, break it or add a member, and the digest would
    then not be second and last.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    closing = F.concat(F.lit(',["'), F.md5(text), F.lit('"]]'))
    both = F.from_json(F.concat(F.lit("["), text, closing), "array<array<variant>>", strict)
    digest = F.try_variant_get(F.get(F.get(both, F.lit(1)), F.lit(0)), "$", "string")
    whole = (F.size(both) == 2) & (digest == F.md5(text))
    null = F.parse_json(F.lit("null"))
    return F.when(whole, F.transform(F.get(both, F.lit(0)), lambda element: F.coalesce(element, null)))


def is_missing(value: Column) -> Column:
    """Absent key or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def json_kind(value: Column) -> Column:
    """'object', 'array', 'string', 'number', 'boolean', 'null' or NULL when absent."""
    t = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(value), "null")
        .when(F.try_variant_get(value, "$", "map<string,variant>").isNotNull(), "object")
        .when(F.try_variant_get(value, "$", "array<variant>").isNotNull(), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def field(value: Column, name: str) -> Column:
    """Member ``name`` of a JSON object as VARIANT (NULL when absent)."""
    return F.try_variant_get(value, f"$['{name}']", "variant")


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")
