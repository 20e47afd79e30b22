"""Strict validation of JSON text against a declared shape, on Spark's VARIANT type.

Spark's JSON reader is lenient: it ignores unknown keys, turns any value into text
for a string column and returns partly filled rows for bad input.  The tweet table
and the message topic need the opposite, so text is parsed once and every key and value
kind is checked against a *spec*:

* ``"string"``: JSON string; ``"text"``: string or number (numbers become their text);
* ``"bigint"``: integer within 64 bits; ``"number"``: any JSON number;
* ``"boolean"``; a ``dict`` for an object with exactly those keys allowed;
* ``("array", spec)`` for an array whose elements follow ``spec``.

JSON ``null`` and a missing key are always acceptable here; required fields are
checked separately by the callers.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

NUMBER_KINDS = ("BIGINT", "DOUBLE")


def parse(text: Column) -> Column:
    """Parse text that is one JSON value to a VARIANT; null for empty, truncated or otherwise invalid text.

    The parser ignores what follows the first value.  So the text is parsed as the first of
    two elements of an array; the second is the text's own hash, which no text can hold in
    the right place to pass for more than one value.  A key that occurs twice in an object
    makes the text invalid.
    """
    hash_ = F.md5(text)
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), hash_, F.lit('"]'))), "$", "array<variant>")
    # As the argument of a function, the parsed pair is computed once for its three uses.
    value = F.transform(F.array(pair), lambda both: F.when((F.size(both) == 2) & (F.get(both, 1).try_cast("string") == hash_), F.get(both, 0)))
    return F.get(value, 0)


#: All that stands before a number outside of strings, and the number.
_NUMBER = r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*)'


def quote_numbers(text: Column) -> Column:
    """JSON text whose numbers have become strings, digit by digit as they were written."""
    return F.regexp_replace(text, _NUMBER, '$1"$2"')


def kind(node: Column) -> Column:
    """The JSON kind of a VARIANT node (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID`` ...)."""
    return F.schema_of_variant(node)


def child(node: Column, key: str) -> Column:
    """The value under ``key`` of an object node, as a VARIANT (null when absent)."""
    return F.try_variant_get(node, f"$.{key}", "variant")


def as_object(node: Column) -> Column:
    return node.try_cast("map<string,variant>")


def as_array(node: Column) -> Column:
    return F.try_variant_get(node, "$", "array<variant>")


def is_object(node: Column) -> Column:
    return as_object(node).isNotNull()


def _present(node: Column) -> Column:
    return node.isNotNull() & (kind(node) != F.lit("VOID"))


def _any(conditions: list[Column]) -> Column:
    result = F.lit(False)
    for cond in conditions:
        result = result | F.coalesce(cond, F.lit(False))
    return result


def unknown_key(node: Column, spec) -> Column:
    """True when an object at any depth holds a key outside ``spec``."""
    if isinstance(spec, dict):
        keys = F.map_keys(as_object(node))
        allowed = F.array(*[F.lit(k) for k in spec])
        own = F.size(F.array_except(keys, allowed)) > 0
        nested = [unknown_key(child(node, k), sub) for k, sub in spec.items() if not isinstance(sub, str)]
        return _any([own] + nested)
    if isinstance(spec, tuple):
        element = spec[1]
        if isinstance(element, str):
            return F.lit(False)
        return F.coalesce(F.exists(as_array(node), lambda e: unknown_key(e, element)), F.lit(False))
    return F.lit(False)


def _scalar_ok(k: Column, spec: str) -> Column:
    if spec == "string":
        return k == F.lit("STRING")
    if spec == "text":
        return k.isin("STRING", *NUMBER_KINDS) | k.startswith("DECIMAL")
    if spec == "bigint":
        return k == F.lit("BIGINT")
    if spec == "number":
        return k.isin(*NUMBER_KINDS) | k.startswith("DECIMAL")
    if spec == "boolean":
        return k == F.lit("BOOLEAN")
    raise ValueError(f"unknown spec {spec!r}")


def wrong_shape(node: Column, spec) -> Column:
    """True when a present value at any depth has a kind other than ``spec`` says."""
    present = _present(node)
    if isinstance(spec, dict):
        own = present & ~is_object(node)
        nested = [wrong_shape(child(node, k), sub) for k, sub in spec.items()]
        return _any([own] + nested)
    if isinstance(spec, tuple):
        arr = as_array(node)
        own = present & arr.isNull()
        elements = F.exists(arr, lambda e: wrong_shape(e, spec[1]))
        return _any([own, elements])
    return present & ~_scalar_ok(kind(node), spec)


#: How ``schema_of_variant`` names the values that fit a spec, as patterns.
_KIND_PATTERNS = {
    "string": "STRING", "text": r"(STRING|BIGINT|DOUBLE|DECIMAL\([0-9,]+\))", "bigint": "BIGINT",
    "number": r"(BIGINT|DOUBLE|DECIMAL\([0-9,]+\))", "boolean": "BOOLEAN",
}


def shape_pattern(spec, **kinds: str) -> str:
    """A pattern for what ``schema_of_variant`` says of a value that fits ``spec``, also for SQL text.

    ``kinds`` narrows what fits, as in ``text="STRING"`` for texts without numbers.

    Elements of an array that fit in different ways, such as a number and a string for
    texts, have no common kind, so a value without a match may fit nevertheless.
    """
    if isinstance(spec, tuple):
        return f"ARRAY<({shape_pattern(spec[1], **kinds)}|VOID)>"
    if isinstance(spec, str):
        return kinds.get(spec, _KIND_PATTERNS[spec])
    fields = [f"{key}: ({shape_pattern(sub, **kinds)}|VOID)" for key, sub in spec.items()]
    return f"OBJECT<(({'|'.join(fields)})(, |(?=>)))*>"


def value_of(node: Column, path: str, spark_type: str) -> Column:
    return F.try_variant_get(node, path, spark_type)
