"""Conversations formatted as training text with a loss mask, and read back from it.

Control strings of the format that occur inside a message are broken up by a backslash,
so a message can never forge a turn; reading back restores them exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from .frames import map_rows
from .templates import compile_template

CONTROLS = ("[INST]", "[/INST]", "[ROLE]", "[/ROLE]", "</s>")
# A user turn opens with [INST], an assistant turn runs from [/INST] to </s>, and any other names its role.
TEMPLATE = (
    "{% for m in messages %}"
    "{% if m.role == 'user' %}[INST]{{ m.text | escape }}"
    "{% elif m.role == 'assistant' %}[/INST]{% generation %}{{ m.text | escape }}{% endgeneration %}</s>"
    "{% else %}[ROLE]{{ m.role | escape }}[/ROLE]{{ m.text | escape }}{% endif %}"
    "{% endfor %}")
# Characters after which a long conversation continues in another row.
PART_CHARS = 1_000_000

_STARTS = re.compile(f"(?={'|'.join(map(re.escape, CONTROLS))})(.)")
_SPLIT = re.compile(f"({'|'.join(map(re.escape, CONTROLS))})")
_ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: object) -> str:
    """Double backslashes, and put one after the first character of every control string."""
    return _STARTS.sub(r"\1\\", str(text or "").replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1", text)


def format_conversations(turns: DataFrame, template: str = TEMPLATE, part_chars: int = PART_CHARS) -> DataFrame:
    """Render each conversation: conv_id, part, text and spans (character ranges to learn from).

    ``turns`` has conv_id, turn, role and text.  Turns follow their number, nulls first,
    and equal numbers follow role and text; repeated rows are turns of their own.  Null
    texts and roles count as empty.  Turns stream through the template in order, so one
    conversation may hold any number of them; a long one fills several rows, parts 0, 1, ...,
    which stay together and in order.
    """
    def rows(stream: Iterator[tuple]) -> Iterator[tuple]:
        render = compile_template(template, {"escape": escape})
        for key, own in groupby(stream, key=itemgetter(0)):
            part, size, held, spans = 0, 0, [], []
            for text, learn in render({"role": role or "", "text": text or ""} for _, role, text in own):
                if size >= part_chars:
                    yield key, part, "".join(held), spans
                    part, size, held, spans = part + 1, 0, [], []
                if learn and text:
                    spans.append({"begin": size, "end": size + len(text)})
                held.append(text)
                size += len(text)
            yield key, part, "".join(held), spans

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    return map_rows(ordered.select("conv_id", "role", "text"), rows,
                    "conv_id long, part int, text string, spans array<struct<begin: long, end: long>>", batch_rows=512)


def read_back(parts: Iterator[str]) -> Iterator[tuple[str, bool]]:
    """Roles (True) and texts (False) of the turns in formatted text; a turn is a role and what follows."""
    naming = False
    for part in parts:
        for piece in _SPLIT.split(part):
            if piece in ("[INST]", "[/INST]"):
                yield "user" if piece == "[INST]" else "assistant", True
            elif piece == "[ROLE]":
                naming = True
                name = ""
            elif piece == "[/ROLE]":
                naming = False
                yield name, True
            elif piece != "</s>" and piece:
                if naming:
                    name = unescape(piece)
                else:
                    yield unescape(piece), False


def digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, checksums of the turns and of the learnt text read back from the default format.

    turns_sha256 covers role, line break, text and line break of each turn; loss_sha256
    the text under the mask.  ``formatted`` must come straight from ``format_conversations``,
    so that a conversation's parts follow each other.
    """
    def rows(stream: Iterator[tuple]) -> Iterator[tuple]:
        for key, parts in groupby(stream, key=itemgetter(0)):
            turns, loss, n, learnt, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0

            def texts() -> Iterator[str]:
                nonlocal learnt, size
                for _, text, spans in parts:
                    size += len(text)
                    for span in spans:
                        own = unescape(text[span["begin"]:span["end"]])
                        learnt += len(own)
                        loss.update(own.encode())
                    yield text

            for value, is_role in read_back(texts()):
                if is_role:
                    turns.update(b"\n" * (n > 0))
                    n += 1
                turns.update(value.encode() + b"\n" * is_role)
            turns.update(b"\n" * (n > 0))
            yield key, n, turns.hexdigest(), learnt, loss.hexdigest(), size

    return map_rows(formatted.select("conv_id", "text", "spans"), rows, "conv_id long, n_turns long, turns_sha256 string, "
                    "loss_chars long, loss_sha256 string, formatted_chars long")
