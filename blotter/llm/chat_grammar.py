"""Chat template grammar for rendering, parsing and escaping conversation turns.

    conversation = begin, {turn}
    turn         = role-specific opener, text, role-specific closer
                 | fallback opener, role, separator, text, fallback closer

A control string in the content is escaped by inserting a backslash after its first character, so
that a tokenizer no longer matches it. Parsing removes one backslash after every such character.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

ESCAPE = "\\"


class Turn(NamedTuple):
    """The role and message text of one conversation turn."""

    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn and the code point offsets of its escaped text in the rendered conversation."""

    turn: Turn
    start: int
    end: int


class ChatTemplate:
    """Renders and parses a chat format defined by its control strings.

    ``marks`` maps each known role to its opener and closer. ``other`` is the fallback opener,
    separator and closer for all other roles. Openers must be unique. Control strings must be at
    least two characters long, contain no backslash, and not be substrings of one another.
    """

    def __init__(
        self,
        begin: str,
        marks: Mapping[str, tuple[str, str]],
        other: tuple[str, str, str],
    ):
        self._begin = begin
        self._marks = dict(marks)
        self._other = other
        self._roles = {opener: role for role, (opener, _) in marks.items()}
        controls = sorted(
            {begin, *other, *(marker for pair in marks.values() for marker in pair)}
        )
        if len({*self._roles, other[0]}) <= len(marks) or any(
            len(control) < 2
            or ESCAPE in control
            or sum(control in candidate for candidate in controls) > 1
            for control in controls
        ):
            raise ValueError(
                "these control strings cannot be read back without ambiguity"
            )

        self._control = re.compile("|".join(map(re.escape, controls)))
        first_char_class = (
            "[" + re.escape("".join(sorted({control[0] for control in controls}))) + "]"
        )
        control_start = f"(?={self._control.pattern}){first_char_class}"
        self._escaped = re.compile(f"(?<={first_char_class}){re.escape(ESCAPE)}")
        # Escaping levels: (1) control strings; (2) also text that looks like an escape sequence;
        # (3) any character that could start a control string, even one completed by the next marker.
        escape_patterns = (
            control_start,
            f"{control_start}|{first_char_class}(?={re.escape(ESCAPE)})",
            first_char_class,
        )
        self._conflicts = [re.compile(pattern) for pattern in escape_patterns]

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn]]:
        """Return the rendered text and its parsed turns, escaping only as needed to round-trip."""
        text = self._begin + "".join(map(self._render_faithfully, turns))
        parsed_turns = self.parse(text)
        if parsed_turns is None or [parsed.turn for parsed in parsed_turns] != list(
            turns
        ):
            raise ValueError("the marks of this template run into each other")
        return text, parsed_turns

    def parse(self, text: str) -> list[ParsedTurn] | None:
        """Parse a conversation into turns, or return None if it does not match the grammar."""
        if not text.startswith(self._begin):
            return None
        turns, position = [], len(self._begin)
        while position < len(text):
            opener = self._control.match(text, position)
            if opener and opener[0] in self._roles:
                role = self._roles[opener[0]]
                start, closer = opener.end(), self._marks[role][1]
            elif opener and opener[0] == self._other[0]:
                separator = self._control.search(text, opener.end())
                if not separator or separator[0] != self._other[1]:
                    return None
                role = self.unescape(text[opener.end() : separator.start()])
                start, closer = separator.end(), self._other[2]
            else:
                return None
            closer_match = self._control.search(text, start)
            if not closer_match or closer_match[0] != closer:
                return None
            turn = Turn(role, self.unescape(text[start : closer_match.start()]))
            turns.append(ParsedTurn(turn, start, closer_match.start()))
            position = closer_match.end()
        return turns

    def unescape(self, text: str) -> str:
        """Remove escape characters to restore the original text."""
        return self._escaped.sub("", text) if ESCAPE in text else text

    def _render_faithfully(self, turn: Turn) -> str:
        """Render a turn, raising the escaping level until it round-trips."""
        rendered = self._write(turn, None)
        for escape_pattern in self._conflicts:
            if [parsed.turn for parsed in self.parse(self._begin + rendered) or ()] == [
                turn
            ]:
                break
            rendered = self._write(turn, escape_pattern)
        return rendered

    def _write(self, turn: Turn, escape_pattern: re.Pattern | None) -> str:
        role, text = (
            escape_pattern.sub(r"\g<0>\\", field) if escape_pattern else field
            for field in turn
        )
        if turn.role in self._marks:
            opener, closer = self._marks[turn.role]
            return opener + text + closer
        opener, separator, closer = self._other
        return opener + role + separator + text + closer


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    marks={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[ROLE]", "[SAYS]", "[/ROLE]"),
)
