"""Chat template markup, with escaping so that text is never parsed as a control string.

Escaping doubles each backslash and inserts one after the first character of each control string.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

# Opening and closing markers per role. Any other role is named inside its opening marker.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
ROLE_START = "[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "[/TURN]"
BOS_TOKEN = "<s>"
CONTROL_STRINGS = (
    BOS_TOKEN,
    ROLE_START,
    ROLE_END,
    TURN_END,
    *sum(ROLE_MARKERS.values(), ()),
)
HEADER = f"{BOS_TOKEN}\n"

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_ESCAPE_PATTERN = re.compile(rf"\\|{_CONTROL_PATTERN}")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_MARKER_PATTERN = re.compile(f"({_CONTROL_PATTERN})")
_MARKER_TO_ROLE = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}


class FormattedTurn(NamedTuple):
    """A turn's markup, with the start and end offsets of its escaped text."""

    start: int
    end: int
    markup: str


def escape(text: str) -> str:
    """Escape backslashes and control strings in the text."""
    return _ESCAPE_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(escaped: str) -> str:
    """Restore the original text from the output of `escape`."""
    return _UNESCAPE_PATTERN.sub(r"\1", escaped)


def format_turn(role: str, text: str) -> FormattedTurn:
    """Apply the template to one turn. A trailing newline ensures no token spans two turns."""
    opening, closing = ROLE_MARKERS.get(role) or (
        f"{ROLE_START}{escape(role)}{ROLE_END}",
        TURN_END,
    )
    body = escape(text)
    return FormattedTurn(
        len(opening), len(opening) + len(body), f"{opening}{body}{closing}\n"
    )


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and the unescaped text of each turn."""
    parts = _MARKER_PATTERN.split(formatted)
    custom_role = ""
    for marker, content in zip(parts[1::2], parts[2::2]):
        if marker == ROLE_START:
            custom_role = unescape(content)
        elif marker == ROLE_END or marker in _MARKER_TO_ROLE:
            yield _MARKER_TO_ROLE.get(marker, custom_role), unescape(content)
