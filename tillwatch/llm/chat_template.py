"""Chat template rendering and parsing, based on the following grammar.

    conversation = begin, { turn }
    turn         = opener, content, closer                       (for a role with its own markers)
                 | role_opener, content, role_text, content, role_closer        (for any other)

Content never contains a marker. Conflicting characters are escaped as numeric character
references, such as ``&#91;``.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import permutations
from typing import NamedTuple

_CHAR_REFERENCE_ALPHABET = frozenset("&#;0123456789")


class ChatSyntaxError(ValueError):
    """Raised when text does not match the template's grammar."""


class Turn(NamedTuple):
    """A parsed turn whose escaped text spans code points ``start`` to ``stop`` (exclusive)."""

    role: str
    text: str
    start: int
    stop: int


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that define a chat format."""

    begin: str = "<s>"

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    """Opening and closing markers for each role. Roles may share a closing marker."""

    other_markers: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self) -> None:
        if any(
            control.startswith(prefix)
            for control, prefix in permutations(self._controls, 2)
        ):
            raise ValueError("No control string may be empty or begin another")
        if any(control[0] in _CHAR_REFERENCE_ALPHABET for control in self._controls):
            raise ValueError(
                "No control string may start with a digit, '&', '#' or ';'"
            )
        if len({*self._role_of_opener, self.other_markers[0]}) <= len(self.markers):
            raise ValueError("Each role needs an opener of its own")

    def render(self, role: str, text: str) -> tuple[str, Turn]:
        """Render a turn with the least escaping that round-trips; return the text and its parse."""
        for pattern in self._conflicts:
            content = pattern.sub(_to_char_reference, text)
            if role in self.markers:
                rendered = content.join(self.markers[role])
            else:
                opener, separator, closer = self.other_markers
                rendered = (
                    opener
                    + pattern.sub(_to_char_reference, role)
                    + separator
                    + content
                    + closer
                )
            try:
                parsed = list(self._turns(rendered, 0))
            except ChatSyntaxError:
                continue
            if [(turn.role, turn.text) for turn in parsed] == [(role, text)]:
                return rendered, parsed[0]
        raise ChatSyntaxError(
            f"No escaping lets a turn of {role!r} parse back to itself"
        )

    def parse(self, conversation: str) -> list[Turn]:
        """Parse a rendered conversation into turns."""
        if not conversation.startswith(self.begin):
            raise ChatSyntaxError(f"A conversation must start with {self.begin}")
        return list(self._turns(conversation, len(self.begin)))

    def unescape(self, content: str) -> str:
        """Decode the template's character references to restore the original text."""
        return self._references.sub(lambda match: chr(int(match[0][2:-1])), content)

    def _turns(self, rendered: str, position: int) -> Iterator[Turn]:
        def read_until(closer: str, start: int) -> tuple[str, int]:
            match = self._any_control.search(rendered, start)
            if match is None or match[0] != closer:
                raise ChatSyntaxError(
                    f"The content at {start} does not end in {closer}"
                )
            return self.unescape(rendered[start : match.start()]), match.start()

        while position < len(rendered):
            opener = self._any_control.match(rendered, position)
            if opener and opener[0] in self._role_of_opener:
                role = self._role_of_opener[opener[0]]
                start, closer = opener.end(), self.markers[role][1]
            elif opener and opener[0] == self.other_markers[0]:
                _, separator, closer = self.other_markers
                role, role_stop = read_until(separator, opener.end())
                start = role_stop + len(separator)
            else:
                raise ChatSyntaxError(f"No turn opens at {position}")
            text, stop = read_until(closer, start)
            yield Turn(role, text, start, stop)
            position = stop + len(closer)

    @cached_property
    def _controls(self) -> list[str]:
        role_markers = (marker for pair in self.markers.values() for marker in pair)
        return sorted({self.begin, *role_markers, *self.other_markers})

    @cached_property
    def _role_of_opener(self) -> dict[str, str]:
        return {opener: role for role, (opener, _) in self.markers.items()}

    @cached_property
    def _escapable(self) -> list[str]:
        return sorted({"&", *(control[0] for control in self._controls)})

    @cached_property
    def _any_control(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._controls)))

    @cached_property
    def _references(self) -> re.Pattern:
        return re.compile(
            "|".join(f"&#{ord(character)};" for character in self._escapable)
        )

    @cached_property
    def _conflicts(self) -> list[re.Pattern]:
        """Escape patterns to try in order, from no characters to all that could conflict."""
        controls = self._any_control.pattern
        references = self._references.pattern
        patterns = (
            "(?!)",
            f"(?={controls}).",
            f"(?={controls}|{references}).",
            "|".join(map(re.escape, self._escapable)),
        )
        return [re.compile(pattern, re.DOTALL) for pattern in patterns]


def _to_char_reference(character: re.Match) -> str:
    return f"&#{ord(character[0])};"
