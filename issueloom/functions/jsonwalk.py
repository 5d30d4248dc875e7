"""Searches through nested JSON documents, at any depth.

Each document is parsed once, in Arrow batches. The parser hands over every object as it closes, so
an object's findings are put together from those of the objects in it.
"""

from __future__ import annotations

import json
import sys
from itertools import chain
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _decode_deep(text: str, **options) -> object:
    """Decode a document that is too deep for the decoder in C. The one in Python has no limit of its own,
    as its calls don't use the C stack."""
    decoder = json.JSONDecoder(**options)
    decoder.scan_once = py_make_scanner(decoder)
    limit = sys.getrecursionlimit()
    sys.setrecursionlimit(limit + 4 * (text.count("{") + text.count("[")))
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(limit)


def _found_in(documents: Column, gather) -> Column:
    """ARRAY<STRING> per document: what ``gather`` made of its root, an object's (name, value) pairs.

    A closed object is a tuple of findings; no other JSON value is parsed to one. A root that is not
    an object, and text that is not JSON, has no findings."""

    # only texts are ever looked at, so a number may be of any length
    options = {"object_pairs_hook": lambda pairs: tuple(gather(dict(pairs).items())), "parse_int": float}

    def search(text: str | None) -> list[str] | None:
        if text is None:
            return None
        try:
            try:
                root = json.loads(text, **options)
            except RecursionError:
                root = _decode_deep(text, **options)
        except ValueError:
            return []
        return list(root) if isinstance(root, tuple) else []

    def search_batch(texts: pa.Array) -> pa.Array:
        return pa.array([search(x) for x in texts.to_pylist()], pa.list_(pa.string()))

    return F.arrow_udf(search_batch, "array<string>")(documents)


def with_matching_member_names(df: DataFrame, doc_col: str, out_col: str, targets: list[str] | None = None,
                               target: str | None = None) -> DataFrame:
    """Add ``out_col``: ARRAY<STRING> of member names whose value matches, in document order.

    Objects are entered, arrays are leaves, and a member holding an object never matches. A repeated
    member keeps its first place and its last value. Give ``targets`` (a list: equality with a string
    element) or ``target`` (a string: the value occurs inside it)."""
    if (targets is None) == (target is None):
        raise ValueError("give exactly one of targets or target")
    wanted = target if targets is None else frozenset(targets)

    def names(members):
        return chain.from_iterable(
            value if isinstance(value, tuple) else [name] * (isinstance(value, str) and value in wanted) for name, value in members)

    return df.withColumn(out_col, _found_in(F.col(doc_col), names))


def with_member_paths(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the distinct member paths (ARRAY<STRING>) of the JSON value in ``value_col``
    (VARIANT). Names are joined by '.', and '[]' marks a step into an array."""

    def below(value: object) -> list[str]:
        """Paths that follow the name of a member with this value."""
        if isinstance(value, tuple):
            return [f".{path}" for path in value]
        return [f"[]{path}" for item in value for path in below(item)] if isinstance(value, list) else []

    def paths(members):
        return dict.fromkeys(chain.from_iterable([name, *(name + rest for rest in below(value))] for name, value in members))

    return df.withColumn(out_col, _found_in(F.to_json(F.col(value_col)), paths))
