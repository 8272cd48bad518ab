"""A ChatML template that escapes its input, so that any conversation round-trips through rendering and parsing."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)")


class Message(NamedTuple):
    """One turn of a conversation."""

    role: str
    text: str


# A template is any function that renders the messages so far as text.
Template = Callable[[Sequence[Message]], str]


def escape(text: str) -> str:
    """Double each backslash and insert one inside each ``<|``, so that text cannot inject a special token."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Reverse ``escape`` and the newline escaping applied to roles."""
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def render_chatml(messages: Sequence[Message]) -> str:
    """Render each message as a start marker, its role on one line, its escaped text and an end marker."""
    roles = (escape(message.role).replace("\n", "\\n") for message in messages)
    return "".join(
        f"{TURN_START}{role}\n{escape(message.text)}{TURN_END}\n"
        for role, message in zip(roles, messages)
    )


def parse_chatml(rendered: str) -> list[Message]:
    """Parse the output of ``render_chatml`` back into messages."""
    return [
        Message(unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(rendered)
    ]
