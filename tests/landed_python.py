"""A plain-Python restatement of the landed-file rules, used by the tests as an independent check."""

from __future__ import annotations

import json


class _Obj:
    def __init__(self, pairs):
        self.pairs = pairs


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, _Obj):
        return json.dumps(_plain(v), ensure_ascii=False, separators=(",", ":"))
    if isinstance(v, list):
        return json.dumps([_plain(x) for x in v], ensure_ascii=False, separators=(",", ":"))
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _plain(v):
    if isinstance(v, _Obj):
        return {k: _plain(x) for k, x in v.pairs}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def parse_body(body: str):
    """Records as lists of (key, value) pairs, or None when the body is unparseable."""
    try:
        doc = json.loads(body, object_pairs_hook=_Obj, parse_float=str, parse_int=str)
    except (ValueError, TypeError):
        return None
    if isinstance(doc, _Obj):
        doc = [doc]
    if not isinstance(doc, list) or not all(isinstance(r, _Obj) for r in doc):
        return None
    return [r.pairs for r in doc]


def check(pairs, allowed, required):
    keys = [k.lower() for k, _ in pairs]
    if len(set(keys)) < len(keys):
        return "case_collision"
    if any(k not in allowed for k in keys):
        return "unknown_field"
    values = {k.lower(): _text(v) for k, v in pairs}
    if any(values.get(f) is None for f in required):
        return "missing_required"
    return None


def values(pairs):
    return {k.lower(): _text(v) for k, v in pairs}
