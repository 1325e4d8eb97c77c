"""A chat template with a parser that verifies every rendered conversation round-trips.

    conversation = { opening role separator text closing "\\n" }

In a role or text, a backslash escapes a following backslash or the last character of a marker; any
other backslash is literal. A marker is escaped by inserting a backslash before its last character,
so the marker no longer appears as a substring of the content.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

Turn = tuple[str, str]


class ParsedTurn(NamedTuple):
    """A parsed turn. ``start`` and ``end`` are the code point offsets of its rendered text."""

    role: str
    text: str
    start: int
    end: int


class ChatTemplate:
    """A turn format defined by three markers, each with at least two characters and no backslash."""

    def __init__(
        self, opening: str = "### ", separator: str = ": ", closing: str = "</turn>"
    ):
        markers = (opening, separator, closing)
        if any(len(marker) < 2 or "\\" in marker for marker in markers):
            raise ValueError("A marker needs two or more characters and no backslash")
        self.opening, self.separator, self.closing = markers
        escapable = (
            "[" + re.escape("\\" + "".join(sorted({m[-1] for m in markers}))) + "]"
        )
        self._escaped = re.compile(rf"\\({escapable})")
        self._role = _Field(separator, markers, escapable)
        self._text = _Field(closing, (opening, closing), escapable)

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn]]:
        """Render a conversation and return the text with its parsed turns, which match the input.

        Turns are first rendered verbatim. Until the parsed result matches the input, turns that
        fail to round-trip move to the next escape level, so ordinary content is never modified.
        """
        turns, levels = list(turns), [0] * len(turns)
        for _ in self._text.conflicts:
            parts = [
                self._spell(turn, level)
                for turn, level in zip(turns, levels, strict=True)
            ]
            text = "".join(parts)
            if (parsed := self._read_back(text, turns)) is not None:
                return text, parsed
            for i, (turn, part) in enumerate(zip(turns, parts, strict=True)):
                levels[i] += self._read_back(part, [turn]) is None
        raise ValueError(
            "The template's markers overlap so that no escaping can separate them"
        )

    def parse(self, text: str) -> list[ParsedTurn]:
        """Parse rendered text into turns in a single pass. Raise ``ValueError`` if it is malformed."""
        turns, pos = [], 0
        while pos < len(text):
            role_start = _consume_expected(text, pos, self.opening)
            role_end = self._role.end(text, role_start)
            start = _consume_expected(text, role_end, self.separator)
            end = self._text.end(text, start)
            pos = _consume_expected(text, end, self.closing + "\n")
            role = self.unescape(text[role_start:role_end])
            content = self.unescape(text[start:end])
            turns.append(ParsedTurn(role, content, start, end))
        return turns

    def unescape(self, escaped: str) -> str:
        """Return the original content of a rendered role or text."""
        return self._escaped.sub(r"\1", escaped)

    def _spell(self, turn: Turn, level: int) -> str:
        role = self._role.escape(turn[0], level)
        text = self._text.escape(turn[1], level)
        return f"{self.opening}{role}{self.separator}{text}{self.closing}\n"

    def _read_back(
        self, text: str, expected_turns: list[Turn]
    ) -> list[ParsedTurn] | None:
        try:
            parsed = self.parse(text)
        except ValueError:
            return None
        return parsed if [turn[:2] for turn in parsed] == expected_turns else None


class _Field:
    """The terminators and per-level escape patterns for a turn's role or text field."""

    def __init__(self, terminator: str, markers: Sequence[str], escapable: str):
        delimiters = "|".join(map(re.escape, [terminator, *markers]))
        self._tokens = re.compile(rf"\\{escapable}|({delimiters})")
        marker_ends = "|".join(
            f"(?<={re.escape(m[:-1])}){re.escape(m[-1])}" for m in markers
        )
        self.conflicts = [
            None,
            *map(re.compile, [marker_ends, rf"{marker_ends}|\\", escapable]),
        ]

    def escape(self, content: str, level: int) -> str:
        return self.conflicts[level].sub(r"\\\g<0>", content) if level else content

    def end(self, text: str, start: int) -> int:
        """Return the offset of the first unescaped marker, or the text length if there is none."""
        offsets = (
            token.start() for token in self._tokens.finditer(text, start) if token[1]
        )
        return next(offsets, len(text))


def _consume_expected(text: str, pos: int, expected: str) -> int:
    if not text.startswith(expected, pos):
        raise ValueError(f"Expected {expected!r} at character {pos}")
    return pos + len(expected)
