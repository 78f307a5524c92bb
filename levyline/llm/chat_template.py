"""The chat template grammar: how conversation turns are rendered, escaped and parsed.

::

    conversation = turn*
    turn         = "<<SYS>>" text "<</SYS>>"                     system
                 | "[INST]" text "[/INST]"                       user
                 | "<s>" text "</s>"                             assistant
                 | "[ROLE]" text "[TEXT]" text "[/ROLE]"         any other role

A marker inside a turn's text is escaped by inserting a backslash after its first character. Content that
already looks escaped gets one extra backslash, and all other backslashes are left unchanged.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")


class Turn(NamedTuple):
    """A parsed turn: its role, its text, and the span of that text in the formatted conversation."""

    role: str
    text: str
    start: int
    end: int


class ChatTemplate:
    """Renders turns as marker-delimited text and parses them back."""

    def __init__(
        self,
        markers: dict[str, tuple[str, str]] = MARKERS,
        fallback_markers: tuple[str, str, str] = OTHER_ROLE_MARKERS,
    ):
        self._markers = dict(markers)
        self._other = fallback_markers
        self._roles = {opener: role for role, (opener, _) in markers.items()}
        all_markers = {
            *fallback_markers,
            *(marker for pair in markers.values() for marker in pair),
        }
        if len({*self._roles, fallback_markers[0]}) <= len(markers) or any(
            len(m) < 2 or "\\" in m for m in all_markers
        ):
            raise ValueError(
                "Openers must differ, and markers need two or more characters and no backslash"
            )
        all_markers = sorted(all_markers, key=lambda marker: (-len(marker), marker))
        self._control = re.compile("|".join(map(re.escape, all_markers)))

        def compile_escape_pattern(backslashes: str) -> re.Pattern:
            return re.compile(
                "|".join(
                    f"{re.escape(m[0])}{backslashes}(?={re.escape(m[1:])})"
                    for m in all_markers
                )
            )

        self._escaped = compile_escape_pattern(r"\\+")
        self._escape_levels = (
            None,
            compile_escape_pattern(""),
            compile_escape_pattern(r"\\*"),
        )

    def render(self, turns: Sequence[tuple[str, str]]) -> str:
        """Render ``(role, text)`` pairs as text that round-trips through ``parse``, escaping only when needed."""
        formatted = "".join(
            self._render_until_identical(role, text) for role, text in turns
        )
        if not self._reads_back(formatted, turns):
            raise ValueError("The template's markers run into each other")
        return formatted

    def parse(self, formatted: str) -> Iterator[Turn]:
        """Parse formatted text into turns in a single pass. Raises ``ValueError`` on malformed input."""
        pos = 0
        while pos < len(formatted):
            opener = self._control.match(formatted, pos)
            if opener and opener[0] in self._roles:
                role, start = self._roles[opener[0]], opener.end()
                closer = self._expect(formatted, start, self._markers[role][1])
            elif opener and opener[0] == self._other[0]:
                separator = self._expect(formatted, opener.end(), self._other[1])
                role = self.unescape(formatted[opener.end() : separator.start()])
                start = separator.end()
                closer = self._expect(formatted, start, self._other[2])
            else:
                raise ValueError(f"No turn opens at character {pos}")
            yield Turn(
                role,
                self.unescape(formatted[start : closer.start()]),
                start,
                closer.start(),
            )
            pos = closer.end()

    def unescape(self, content: str) -> str:
        """Restore the original text from the escaped content between markers."""
        return self._escaped.sub(lambda match: match[0][:-1], content)

    def _render_until_identical(self, role: str, text: str) -> str:
        for pattern in self._escape_levels:
            escaped_role, escaped_text = (
                pattern.sub(r"\g<0>\\", part) if pattern else part
                for part in (role, text)
            )
            if role in self._markers:
                formatted = escaped_text.join(self._markers[role])
            else:
                formatted = f"{self._other[0]}{escaped_role}{self._other[1]}{escaped_text}{self._other[2]}"
            if self._reads_back(formatted, [(role, text)]):
                return formatted
        raise ValueError(
            "The template's markers overlap, so that no escape can protect this turn"
        )

    def _reads_back(self, formatted: str, turns: Sequence[tuple[str, str]]) -> bool:
        try:
            return [(turn.role, turn.text) for turn in self.parse(formatted)] == list(
                turns
            )
        except ValueError:
            return False

    def _expect(self, formatted: str, start: int, marker: str) -> re.Match:
        match = self._control.search(formatted, start)
        if not match or match[0] != marker:
            raise ValueError(f"Expected {marker} after character {start}")
        return match
