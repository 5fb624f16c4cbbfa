"""JSON helpers over Spark's VARIANT type.

Bodies are parsed once with ``try_parse_json``, which is strict where the
platform needs it (no single quotes, bare NaN, duplicate keys or truncated
text) and never fails a job. Field reads, JSON-type tests and key listings
then run on the binary variant, JVM-side, with no Python in the loop.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# Variant type names that are JSON numbers, besides decimals of any precision; integers count.
_NUMBER_TYPES = ["BIGINT", "DOUBLE", "INT", "SMALLINT", "TINYINT", "FLOAT"]


def _path(field: str) -> str:
    if _IDENT.match(field):
        return f"$.{field}"
    return "$['" + field.replace("\\", "\\\\").replace("'", "\\'") + "']"


def _sealed(text: Column) -> Column:
    """The text parsed as the first element of an array that ends with an object holding a hash of the text."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',{"_seal":'), F.xxhash64(text).cast("string"), F.lit("}]")))


def _unseal(parsed: Column, elements: Column, seal: Column, text: Column) -> Column:
    """``parsed`` if the text is one strict JSON object and nothing else; ``elements`` are the parsed objects, ``seal`` the last one's."""
    one = (F.size(elements) == 2) & F.get(elements, F.lit(0)).isNotNull()
    intact = seal == F.xxhash64(text)
    return F.when(one & intact & F.try_validate_utf8(text).isNotNull(), parsed)


def _seal(elements: Column) -> Column:
    return F.get(elements, F.lit(1)).getField("_seal")


def _first(parsed: Column, kind: str) -> Column:
    return F.get(parsed.try_cast(f"array<{kind}>"), F.lit(0))


def strict_object(text: Column) -> Column:
    """The text as a VARIANT when it is one strict JSON object, else null.

    ``try_parse_json`` stops after the first value and ignores what follows. The
    text is therefore parsed as the first element of an array, with a hash of
    itself as the second: only for a single complete object does the hash come
    directly after it and end the array. Invalid UTF-8 is rejected too. For whole
    tables, :func:`with_strict_object` parses each text only once.
    """
    parsed = _sealed(text)
    elements = parsed.try_cast("array<struct<_seal: bigint>>")
    return _first(_unseal(parsed, elements, _seal(elements), text), "variant")


def with_strict_object(df: DataFrame, keep: list[str], text_col: str, out: str = "_v") -> DataFrame:
    """Select ``keep`` (with ``text_col`` among them) plus the text's :func:`strict_object`, parsed once per row."""
    parsed = evaluate_once(df, keep, {"_sealed": _sealed(F.col(text_col))})
    elements = F.col("_sealed").try_cast("array<struct<_seal: bigint>>")
    return evaluate_once(parsed, keep, {out: _first(_unseal(F.col("_sealed"), elements, _seal(elements), F.col(text_col)), "variant")})


def with_members(df: DataFrame, keep: list[str], text_col: str, payload: dict[str, str],
                 body: dict[str, str] | None = None, payload_keys: bool = False) -> DataFrame:
    """Select ``keep`` (with ``text_col`` among them) plus the wanted fields of the text's :func:`strict_object`.

    ``body`` and ``payload`` map names of fields to their types. ``_body`` has
    those of the text's object. ``_payload`` has those of its ``payload`` where
    that is an object (``_enveloped``), else of the text's object too. Each is a
    struct that one pass over the object fills, and null where the text is no
    strict object. ``_keys`` are all keys of the object that ``_payload`` is read from.
    """
    def struct(types: dict[str, str]) -> str:
        return "struct<" + ", ".join(f"`{name.replace('`', '``')}`: {kind}" for name, kind in types.items()) + ">"

    sealed, top = F.col("_sealed"), F.col("_body")
    step = evaluate_once(df, keep, {"_sealed": _sealed(F.col(text_col))})
    body = body or {}
    # Most texts are no envelope. Their payload is then read in the same pass, unless two fields would share a name.
    names = [name.lower() for name in [*body, *payload, "payload", "_seal"]]
    together = len(set(names)) == len(names)
    outer = struct(body | (payload if together else {}) | {"payload": struct(payload), "_seal": "bigint"})
    step = evaluate_once(step, keep + ["_sealed"], {"_elements": sealed.try_cast(f"array<{outer}>")})
    step = evaluate_once(step, keep + ["_elements"], {"_sealed": _unseal(sealed, F.col("_elements"), _seal(F.col("_elements")), F.col(text_col))})
    step = evaluate_once(step, keep + ["_sealed"], {"_body": F.when(sealed.isNotNull(), F.get("_elements", F.lit(0)))})
    inner = top.getField("payload")
    bare = (F.when(top.isNotNull(), F.struct(*[top.getField(name).alias(name) for name in payload])) if together
            else _first(sealed, struct(payload)))
    computed = {"_enveloped": inner.isNotNull(), "_payload": F.coalesce(inner, bare)}
    if payload_keys:
        keys = "map<string, struct<>>"
        computed["_keys"] = F.map_keys(F.when(inner.isNotNull(), _first(sealed, f"struct<payload: {keys}>").getField("payload"))
                                       .otherwise(_first(sealed, keys)))
    return evaluate_once(step, keep + ["_body"], computed)


def with_entries(df: DataFrame, keep: list[str], text_col: str) -> DataFrame:
    """Select ``keep`` (with ``text_col`` among them) plus ``_entries``, a map of key to VARIANT.

    It has the entries of the ``payload`` of the text's :func:`strict_object`
    where that is an object, else those of the text's object itself. It is null
    where the text is no strict object.
    """
    entries, text = "map<string, variant>", F.col(text_col)
    step = evaluate_once(df, keep, {"_sealed": _sealed(text)})
    step = evaluate_once(step, keep, {"_elements": F.col("_sealed").try_cast(f"array<{entries}>")})
    seal = F.get("_elements", F.lit(1)).getItem("_seal").try_cast("bigint")
    step = evaluate_once(step, keep, {"_top": _unseal(F.get("_elements", F.lit(0)), F.col("_elements"), seal, text)})
    return evaluate_once(step, keep, {"_entries": F.coalesce(F.col("_top").getItem("payload").try_cast(entries), F.col("_top"))})


def member(struct: str, name: str) -> Column:
    """A field of a struct column, whatever characters its name has."""
    return F.col(struct).getField(name)


def field(obj: Column, name: str) -> Column:
    """The field's value as a VARIANT; SQL null when the key is absent."""
    return F.try_variant_get(obj, _path(name), "variant")


def present(value: Column) -> Column:
    """True when a field is present and not JSON null."""
    return value.isNotNull() & ~F.coalesce(F.is_variant_null(value), F.lit(True))


def variant_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    """True for a JSON object. Only objects convert to a struct, and one without fields copies nothing."""
    return value.try_cast("struct<>").isNotNull()


def is_string(value: Column) -> Column:
    return F.coalesce(variant_type(value) == "STRING", F.lit(False))


def is_number(value: Column) -> Column:
    return F.coalesce(_is_number_type(variant_type(value)), F.lit(False))


def _is_number_type(t: Column) -> Column:
    return t.startswith("DECIMAL") | t.isin(_NUMBER_TYPES)


def json_type(value: Column) -> Column:
    """JSON type name: string, number, boolean, null, object or array."""
    return json_type_name(variant_type(value))


def json_type_name(t: Column) -> Column:
    """The JSON type name for a :func:`variant_type`."""
    return (F.when(t.isNull(), F.lit(None))
            .when(t == "STRING", "string")
            .when(_is_number_type(t), "number")
            .when(t == "VOID", "null")
            .when(t == "BOOLEAN", "boolean")
            .when(t.startswith("OBJECT"), "object")
            .when(t.startswith("ARRAY"), "array")
            .otherwise(F.lower(t)))


def as_text(value: Column) -> Column:
    """The value rendered as text (strings unquoted); null for absent or JSON null."""
    return value.try_cast("string")


def as_string(value: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(is_string(value), as_text(value))


def as_double(value: Column) -> Column:
    """The value as a double when it is a JSON number, else null (strings never count)."""
    return F.when(is_number(value), value.try_cast("double"))


def object_keys(obj: Column) -> Column:
    """Top-level keys of a JSON object variant, as an array of strings."""
    return F.map_keys(obj.try_cast("map<string, struct<>>"))


def object_entries(obj: Column) -> Column:
    """Top-level entries of a JSON object variant, as a map of key to variant."""
    return obj.try_cast("map<string, variant>")


def evaluate_once(df: DataFrame, keep: list[str], computed: dict[str, Column]) -> DataFrame:
    """Select ``keep`` columns plus ``computed`` expressions, each evaluated once per row.

    Filters on the computed columns are not pushed beneath this step (they sit
    above a one-row generator), so an expensive shared input such as a parsed
    payload is not re-derived inside every predicate that refers to it. The
    expressions themselves are an ordinary projection beneath the generator,
    where Spark compiles them and computes what they have in common once.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in computed.items()])
    return df.select(*keep, packed.alias("_packed")).select(*keep, F.inline(F.array("_packed")))
