"""Strict reading of landed JSON bodies that keeps every value as the text it was sent as.

Spark's own JSON functions stop after the first value of a body and print numbers anew
(``12.50`` becomes ``12.5``), so bodies are read here, once per file, in Arrow batches.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Executors need no installed copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORDS_TYPE = "array<array<struct<key: string, value: string>>>"
# Bytes of text whose records are handed back at once, in one body or several.
PIECE_BYTES = 1_000_000


class _Number(str):
    """The digits of a JSON number as written."""


class _Object(list):
    """Key and value pairs of a JSON object, repeated keys included."""


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _as_json(value: object) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, _Object):
        return "{" + ",".join(f"{_as_json(k)}:{_as_json(v)}" for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_as_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def parse_body(body: str | None) -> list[list[dict]] | None:
    """The records of a body, each as (key, value) entries with keys in lower case.

    A body is one array of objects, or one object taken as one record, and nothing
    else; anything beside that gives None.  So does text with half a surrogate pair
    (``"\\ud800"``), which no encoding can hold.  Text values are unquoted, null stays
    null, and all others keep their JSON text.
    """
    try:
        value = json.loads(body or "", object_pairs_hook=_Object, parse_int=_Number, parse_float=_Number,
                           parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    records = [value] if isinstance(value, _Object) else value
    if not isinstance(records, list) or not all(isinstance(r, _Object) for r in records):
        return None
    plain = lambda v: v if v is None or type(v) is str else _as_json(v)
    parsed = [[{"key": k.lower(), "value": plain(v)} for k, v in r] for r in records]
    try:
        for record in parsed if "\\u" in body else ():
            for entry in record:
                (entry["key"] + (entry["value"] or "")).encode()
    except UnicodeEncodeError:
        return None
    return parsed


def parse_bodies(bodies: pa.Array) -> pa.Array:
    """The result of :func:`parse_body` for each body.

    Records take many times the memory of their text while they are Python objects, so
    each body's are packed before the next body is parsed.
    """
    kind = pa.list_(pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())])))
    return pa.concat_arrays([pa.array([], type=kind), *(pa.array([parse_body(b.as_py())], type=kind) for b in bodies)])


def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The results of :func:`parse_bodies`, in pieces of few bodies.

    A batch may hold as much text as a task reads, so its records are handed back piece
    by piece and never held all at once.
    """
    for bodies in batches:
        read = np.cumsum(pc.fill_null(pc.binary_length(bodies), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(read // PIECE_BYTES)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(bodies)]):
            yield parse_bodies(bodies.slice(start, end - start))


def body_records(body: Column) -> Column:
    """A column with the result of :func:`parse_body`."""
    return F.arrow_udf(parse_batches, RECORDS_TYPE)(body)
