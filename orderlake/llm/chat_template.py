"""Chat templates: the delimiters around each role's turns, and the allowed role transitions."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import permutations


@dataclass(frozen=True)
class Role:
    """A role's delimiters, transitions and loss flags. Each role is a state of the template."""

    opening: str
    closing: str
    next_roles: tuple[str, ...]
    may_start: bool = False
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A finite-state machine over roles that also defines how each role's turns are rendered.

    A turn with an undeclared role is rendered as ``other_role[0]``, the role's name,
    ``other_role[1]``, the text and ``other_role[2]``, and is excluded from the loss.

    A control string inside a text is escaped with a backslash after its first character, in
    addition to any backslashes already there. Escaping is lossless and leaves other text unchanged.
    """

    roles: Mapping[str, Role]
    beginning: str
    other_role: tuple[str, str, str]

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if (
                len(control) < 2
                or "\\" in control
                or not first_chars.isdisjoint(control[1:])
            ):
                raise ValueError(f"The control string {control!r} cannot be escaped")
        openings = [
            self.beginning,
            self.other_role[0],
            *(r.opening for r in self.roles.values()),
        ]
        if any(a.startswith(b) for a, b in permutations(openings, 2)):
            raise ValueError("Openings must tell the roles apart")

    @property
    def controls(self) -> list[str]:
        """The control strings that must be escaped in a turn's text."""
        markers = (
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        )
        return sorted({self.beginning, *self.other_role, *markers})

    def escape_pattern(self, escaped: bool = False) -> str:
        """Build a regex for a control string's first character, plus a backslash if ``escaped``."""
        backslash = r"\\" * escaped
        return "|".join(
            rf"{re.escape(control[0])}{backslash}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )


class TemplateParser:
    """Parses text rendered with a chat template back into turns."""

    def __init__(self, template: ChatTemplate):
        self._roles = list(template.roles)
        role_markers = [
            *((r.opening, r.closing) for r in template.roles.values()),
            template.other_role,
        ]
        turn_pattern = "|".join(
            "(.*?)".join(map(re.escape, markers)) for markers in role_markers
        )
        self._turn = re.compile(
            f"(?:{re.escape(template.beginning)})?(?:{turn_pattern})", re.DOTALL
        )
        self._escape = re.compile(template.escape_pattern(escaped=True))

    def turns(self, rendered_text: str) -> Iterator[tuple[str, str]]:
        """Yield each turn's role and original text. Raises ValueError for text outside a turn."""
        position = 0
        while position < len(rendered_text):
            if not (match := self._turn.match(rendered_text, position)):
                raise ValueError(f"No turn begins at character {position}")
            last_group = match.lastindex
            is_declared = last_group <= len(self._roles)
            role = (
                self._roles[last_group - 1]
                if is_declared
                else self.unescape(match[last_group - 1])
            )
            yield role, self.unescape(match[last_group])
            position = match.end()

    def unescape(self, text: str) -> str:
        """Restore the original text by unescaping its control strings."""
        return self._escape.sub(lambda match: match[0][0], text)


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("[SYS]", "[/SYS]", ("user",), may_start=True),
        "user": Role("[INST]", "[/INST]", ("assistant",), may_start=True),
        "assistant": Role(
            "[ANSWER]", "</s>", ("user", "tool"), may_end=True, loss_on_text=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", ("assistant", "tool")),
    },
    beginning="<s>",
    other_role=("[ROLE]", "[TEXT]", "[/ROLE]"),
)
