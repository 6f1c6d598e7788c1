"""JSON text held in a column: page items, members, keys and leaves, each from one parse a text.

Texts are read in small parts of Arrow batches, so a worker's memory doesn't grow with the table. Nested values wait on a list of their own, not on the call stack, so records can be nested as deeply as the
JSON parser allows (thousands of levels). Numbers keep the text they were written with.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


class Number(float):
    """A number with a fraction or an exponent, and its text."""

    def __new__(cls, text: str):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _refuse(constant: str):
    raise ValueError(f"{constant} is no JSON")


_DECODER = json.JSONDecoder(parse_float=Number, parse_constant=_refuse)
_BETWEEN = re.compile(r"[\s,:]*")
#: Bytes of text that are Python objects at once; a longer text is a part of its own.
PART_BYTES = 1 << 20


class Invalid:
    """Stands for the value of text that is no JSON."""


def parse(text: str | None):
    """The value of a JSON text, ``Invalid`` if it is none. Of a repeated key the last value counts."""
    try:
        return Invalid if text is None else _DECODER.decode(text)
    except (ValueError, RecursionError):
        return Invalid


def text_of(value) -> str | None:
    """JSON text of a value, strings without quotes, null as null."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, Number):
        return value.text
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


KINDS = {str: "string", type(None): "null", bool: "boolean", int: "number", Number: "number", list: "list", dict: "object"}


def described(values: dict) -> list[tuple]:
    """Name, JSON text and kind of each named value."""
    return [(name, x if type(x) is str else text_of(x), KINDS[type(x)]) for name, x in values.items()]


def _parts(text: str, at: int) -> Iterator[tuple]:
    """Key (null in lists), value, begin and end of each part of the object or list that begins at ``at`` in a valid text."""
    keyed = text[at] == "{"
    at = _BETWEEN.match(text, at + 1).end()
    while text[at] not in "]}":
        key = None
        if keyed:
            key, at = _DECODER.scan_once(text, at)
            at = _BETWEEN.match(text, at).end()
        value, end = _DECODER.scan_once(text, at)
        yield key, value, at, end
        at = _BETWEEN.match(text, end).end()


def leaf_values(value, index_base: int = 1, index_suffix: bool = False, expand_arrays: bool = True, opaque_keys: str | None = None) -> dict:
    """Leaves of a JSON value by name, in document order; see ``leaves``."""
    found, opaque = {}, opaque_keys and re.compile(opaque_keys)
    waiting = [("", (), value)]
    while waiting:
        name, places, value = waiting.pop()
        if isinstance(value, dict) and not (opaque and value and all(map(opaque.match, value))):
            waiting += reversed([(f"{name}_{key}" if name else key, places, x) for key, x in value.items()])
        elif isinstance(value, list) and expand_arrays:
            numbered = enumerate(value, index_base)
            waiting += reversed([(name, (*places, str(i)), x) if index_suffix else (f"{name}_{i}" if name else str(i), places, x) for i, x in numbered])
        else:
            name = "_".join((name, *places))
            found.pop(name, None)
            found[name] = value
    return found


def strings(values: list) -> pa.Array:
    """Texts as an Arrow array; halves of surrogate pairs, which JSON can escape singly, become question marks."""
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:
        return pa.array([x and x.encode("utf-8", "replace").decode() for x in values], pa.string())


def lists(rows: list[list[tuple] | None], fields: dict[str, pa.DataType]) -> pa.Array:
    """A list of structs for each row, null where the row is."""
    offsets, flat = [0], []
    for row in rows:
        flat += row or ()
        offsets.append(len(flat))
    columns = zip(*flat) if flat else [()] * len(fields)
    arrays = [strings(list(c)) if kind == pa.string() else pa.array(c, kind) for c, kind in zip(columns, fields.values())]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(arrays, list(fields)), mask=pa.array([row is None for row in rows]))


def parts(rows: pa.Array) -> Iterator[pa.Array]:
    """The rows in order, in parts of at most ``PART_BYTES`` or one row."""
    if len(rows) < 2 or rows.nbytes <= PART_BYTES:
        yield rows
    else:
        half = len(rows) // 2
        yield from parts(rows[:half])
        yield from parts(rows[half:])


def in_parts(read: Callable[[pa.Array], pa.Array], schema: str):
    """``read``, which gives a value for each row, as a function of a column that is called for one small part after the other."""
    def batches(found: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in found:
            yield from map(read, parts(rows))

    batches.__annotations__ = {"found": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(batches, schema)


def _reader(read: Callable, schema: str, fields: dict[str, pa.DataType]):
    """``read(text)``, which gives a list of tuples or null, as a function of columns."""
    return in_parts(lambda texts: lists([read(text) for text in texts.to_pylist()], fields), schema)


LEAVES = "array<struct<name:string,value:string,kind:string>>"


def leaves(raw: Column, **options) -> Column:
    """``array<struct<name, value, kind>>`` of the leaves of a JSON text, in document order; of a repeated name the later leaf stays.

    Names join keys with '_'. List items insert their place, counted from ``index_base``, or with ``index_suffix`` put it at the end of
    the name. Without ``expand_arrays`` a list is one leaf, as JSON text. Objects whose keys all match the pattern ``opaque_keys`` (such as
    maps keyed by id) stay whole too. ``value`` is JSON text, strings without quotes, null as null; empty lists and objects have no leaves.
    Null for text that is no JSON.
    """
    def read(text):
        value = parse(text)
        return None if value is Invalid else described(leaf_values(value, **options))

    return _reader(read, LEAVES, {"name": pa.string(), "value": pa.string(), "kind": pa.string()})(raw)


def object_keys(raw: Column) -> Column:
    """Distinct keys of the objects at any depth of a JSON text, as ``array<struct<key>>``."""
    def read(text):
        keys, waiting = {}, [parse(text)]
        while waiting:
            value = waiting.pop()
            if isinstance(value, dict):
                keys.update(dict.fromkeys(value))
                waiting += value.values()
            elif isinstance(value, list):
                waiting += value
        return [(key,) for key in keys]

    return _reader(read, "array<struct<key:string>>", {"key": pa.string()})(raw)


def members(raw: Column) -> Column:
    """``array<struct<key, value, kind>>`` of a JSON object's own members, values as JSON text; null for text that is no JSON object."""
    def read(text):
        value = parse(text)
        if not isinstance(value, dict):
            return None
        begin = _BETWEEN.match(text, 0).end()
        found = {key: (x if isinstance(x, str) else None if x is None else text[at:end], KINDS[type(x)]) for key, x, at, end in _parts(text, begin)}
        return [(key, *x) for key, x in found.items()]

    return _reader(read, LEAVES.replace("name", "key"), {"key": pa.string(), "value": pa.string(), "kind": pa.string()})(raw)


def items(body: Column, envelopes: tuple[tuple[str, ...], ...]) -> Column:
    """``array<struct<position, record>>`` of the objects in a response, as they are written; null if it is no JSON.

    The items are those of a bare list, else of the first path of ``envelopes`` that leads to a list; an object without one is itself
    the item. Positions count from 1, items that are no objects included.
    """
    def read(text):
        value = parse(text)
        if value is Invalid:
            return None
        begin = _BETWEEN.match(text, 0).end()
        if isinstance(value, dict):
            for path in envelopes:
                inner = value
                for key in path:
                    inner = inner.get(key) if isinstance(inner, dict) else None
                if isinstance(inner, list):
                    for key in path:
                        begin = [at for name, _, at, _ in _parts(text, begin) if name == key][-1]
                    value = inner
                    break
            else:
                return [(1, text)]
        return [(i, text[at:end]) for i, (_, x, at, end) in enumerate(_parts(text, begin), 1) if isinstance(x, dict)] if isinstance(value, list) else []

    return _reader(read, "array<struct<position:int,record:string>>", {"position": pa.int32(), "record": pa.string()})(body)
