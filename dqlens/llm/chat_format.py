"""Chat formatting: turns become one training text, with the span of each turn and a loss mask.

The template is any function from a list of turns to a text; nothing else is known about it. Each
turn's span is found by rendering the conversation up to it and comparing with the rendering before.
If the earlier text isn't a prefix of the later one, the template rewrites history, and the turn is
marked. A second rendering, with a marker in place of the turn's text, shows where that text lies.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Turn = tuple[str, str]
# A private-use character, which the marker rendering puts in place of a turn's text.
_MARKER = "\ue000"
# Earlier turns that marked_turns is rendered with. It writes each turn without regard to the others.
_MARKED_CONTEXT = 16


def escaped(text: str) -> str:
    """``text`` with no control string in it: every "<", backslashes, "|" gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between <|im_start|> and <|im_end|>, its role on the first line."""
    lines = [escaped(role).replace("\\", "\\\\").replace("\n", "\\n") for role, _ in turns]
    return "".join(f"<|im_start|>{line}\n{escaped(text)}<|im_end|>\n" for line, (_, text) in zip(lines, turns))


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a text that :func:`marked_turns` wrote."""
    found = re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, re.DOTALL)
    roles = (re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], line) for line, _ in found)
    return [(unescaped(role), unescaped(text)) for role, (_, text) in zip(roles, found)]


def located(template: Callable[[list[Turn]], str], before: list[Turn], turn: Turn) -> tuple[str, int, int, bool]:
    """What ``turn`` adds to the rendering, where its text starts and ends there, and if history changed."""
    earlier = template(before) if before else ""
    whole = template([*before, turn])
    kept = len(earlier) if whole.startswith(earlier) else len(commonprefix([earlier, whole]))
    head, _, tail = template([*before, (turn[0], _MARKER)]).rpartition(_MARKER)
    return whole[kept:], len(head) - kept, len(whole) - len(tail) - kept, kept < len(earlier)


def formatted_turns(
    conversations: DataFrame,
    template: Callable[[list[Turn]], str] = marked_turns,
    context: int | None = None,
    loss_roles: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """Per turn: ``conv_id``, ``position``, ``role``, the ``piece`` that it adds to the conversation's
    text, ``text_start`` and ``text_end`` in the piece, ``loss`` and ``rewrites``.

    A conversation's pieces in order are its formatted text. ``loss`` is true for turns of
    ``loss_roles``: there, the model learns the text from start to end. ``rewrites`` marks turns at
    which the template changed what it had written before; pieces then don't add up.

    Turns are ordered by ``turn``, role and text, NULL first. NULL roles and texts are empty. All rows
    count, repeated ones too. A turn is rendered after all earlier ones of its conversation. For a
    template that writes each turn without regard to those long before, ``context`` may name how many
    are enough. :func:`marked_turns` is one, so conversations of any length pass through it as a stream.
    """
    if context is None and template is marked_turns:
        context = _MARKED_CONTEXT
    rows = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = T.StructType([T.StructField("conv_id", rows.schema["conv_id"].dataType)])
    for name, kind in {
        "position": "long", "role": "string", "piece": "string", "text_start": "integer", "text_end": "integer", "loss": "boolean", "rewrites": "boolean",
    }.items():
        schema.add(name, kind)

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, position, before = None, 0, deque(maxlen=context)
        for batch in batches:
            out = []
            for conv_id, role, text in zip(batch["conv_id"].tolist(), batch["role"], batch["text"]):
                if position == 0 or (conv_id != current and not (pd.isna(conv_id) and pd.isna(current))):
                    current, position = conv_id, 0
                    before.clear()
                piece, start, end, rewrites = located(template, list(before), (role, text))
                out.append((conv_id, position, role, piece, start, end, role in loss_roles, rewrites))
                before.append((role, text))
                position += 1
            yield pd.DataFrame(out, columns=schema.names)

    return ordered.mapInPandas(convert, schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation: what can be read back from its formatted text, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn, and ``loss_sha256`` the
    texts under the loss mask, with nothing between. ``loss_chars`` and ``formatted_chars`` count
    characters.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    schema = T.StructType([formatted.schema["conv_id"]])
    for name, kind in {
        "n_turns": "long", "turns_sha256": "string", "loss_chars": "long", "loss_sha256": "string", "formatted_chars": "long",
    }.items():
        schema.add(name, kind)

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None

        def closed() -> tuple:
            conv_id, turns, all_text, loss_chars, loss_text, chars = state
            return conv_id, turns, all_text.hexdigest(), loss_chars, loss_text.hexdigest(), chars

        for batch in batches:
            out = []
            columns = (batch[c].tolist() for c in ("conv_id", "position", "piece", "text_start", "text_end", "loss"))
            for conv_id, position, piece, start, end, loss in zip(*columns):
                if position == 0:
                    if state:
                        out.append(closed())
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(piece):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                if loss:
                    text = unescaped(piece[start:end])
                    state[3] += len(text)
                    state[4].update(text.encode())
                state[5] += len(piece)
            yield pd.DataFrame(out, columns=schema.names)
        if state:
            yield pd.DataFrame([closed()], columns=schema.names)

    return ordered.mapInPandas(convert, schema)
