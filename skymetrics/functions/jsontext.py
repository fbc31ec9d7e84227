"""JSON message helpers: UTF-8 checks, object checks and key presence.

Validation tests whether a key is *present*, not whether its value is null,
so it runs on the raw text: once a value has been parsed into a struct an
absent key and a null one look the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value: Column | str) -> Column:
    """Bytes read as UTF-8 text; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(_col(value).cast("string"))


# Top-level view of a JSON object: each key with its value as raw text.
OBJECT_MAP = "map<string,string>"


def json_object_map(text: Column | str) -> Column:
    """Key -> raw value text of the outermost JSON object; null unless the text is one object.

    A key present with a JSON null maps to null, so presence survives.
    Nested objects come back as compact JSON text.
    """
    return F.from_json(_col(text), OBJECT_MAP)


def object_keys(obj_map: Column) -> Column:
    return F.map_keys(obj_map)


def _is_whole_object(text: Column) -> Column:
    """Whether the text is exactly one JSON object: nothing after it, and no single-quoted strings.

    The parsers stop at the object's end and accept single quotes.  Put
    inside another object, the text must leave that one's two keys as they
    are; only a text with a single quote is also parsed without that leniency.
    """
    wrapped = F.concat(F.lit('{"_v":'), text, F.lit(',"_end":0}'))
    keys = F.coalesce(F.json_object_keys(wrapped), F.map_keys(json_object_map(wrapped)))
    strict = F.from_json(wrapped, "_v string, _end int", {"allowSingleQuotes": "false"})
    return ((keys == F.array(F.lit("_v"), F.lit("_end")))
            & (~F.contains(text, F.lit("'")) | strict["_end"].isNotNull()))


def json_keys(text: Column | str) -> Column:
    """Top-level keys of the outermost JSON object; null unless the text is one object.

    ``json_object_keys`` skips over values without building them, about a
    third of the cost of parsing into a map.  It rejects a few texts that
    the map parser accepts (such as a bare ``NaN`` number), so only when it
    gives null is the text parsed again into a map, which keeps the two
    views of "one JSON object" identical.  A flat object whose first closing
    brace ends the text needs no second look at what follows it.
    """
    t = _col(text)
    keys = F.coalesce(F.json_object_keys(t), F.map_keys(json_object_map(t)))
    flat = (F.instr(t, "}") == F.length(t)) & ~F.contains(t, F.lit("'"))
    return F.when(flat | _is_whole_object(t), keys)


def nested_keys(text: Column | str, key: str) -> Column:
    """Keys of the object under top-level ``key``; null when absent, null or not an object.

    A text value that looks like an object is still a text.
    """
    return F.map_keys(F.from_json(_col(text), f"`{key}` {OBJECT_MAP}")[key])


def json_object_text(text: Column | str, is_object: Column | None = None) -> Column:
    """The text itself when it holds one JSON object, else null.

    ``is_object`` is the answer of an earlier look at the keys; with it the text isn't parsed again.
    """
    t = _col(text)
    return F.when(json_keys(t).isNotNull() if is_object is None else is_object, t)


def missing_keys(keys: Column, required: Sequence[str], prefix: str = "") -> Column:
    """Required names absent from ``keys``, in declared order, as array<string>."""
    absent = F.array_except(F.array(*[F.lit(k) for k in required]), keys)
    if prefix:
        absent = F.transform(absent, lambda k: F.concat(F.lit(prefix), k))
    return absent


def evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` holding ``value``, computed exactly once per row.

    Spark pushes a filter below the projections under it by copying their
    expressions into the filter.  A filter on anything derived from a parsed
    JSON column would then parse the text again for every reference.  A
    value produced by a generator (a one-element ``inline``) is not copied:
    later filters stay above it and read the computed value.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))
