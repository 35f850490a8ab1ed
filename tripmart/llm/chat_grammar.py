r"""Chat template rendering and parsing, with round-trip validation.

    conversation = "<s>" turn*
    turn = "<<SYS>>" text "<</SYS>>"              system
         | "[INST]" text "[/INST]"                user
         | "[REPLY]" text "</s>"                  assistant
         | "[ROLE]" name "[SAYS]" text "[/ROLE]"  any other role

Escaping inserts a backslash after the first character of a control string, as in ``<\/s>``. Content
that already looks escaped gets an extra backslash, so unescaping always restores the original.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

BEGIN = "<s>"
ASSISTANT = "assistant"
_ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
_NAME = "[ROLE]"
_SAYS = "[SAYS]"
_NAMED_END = "[/ROLE]"
CONTROL_STRINGS = (BEGIN, _NAME, _SAYS, _NAMED_END, *sum(_ROLE_DELIMITERS.values(), ()))

_ROLE_BY_DELIMITERS = {
    delimiters: role for role, delimiters in _ROLE_DELIMITERS.items()
}
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS
)
_ESCAPE_PATTERN = re.compile(f"({_CONTROL_START_PATTERN})")
_UNESCAPE_PATTERN = re.compile(rf"({_CONTROL_START_PATTERN})\\")


class ChatSyntaxError(ValueError):
    """Raised when text does not conform to the chat template."""


class Turn(NamedTuple):
    role: str
    text: str


class RenderedConversation(NamedTuple):
    text: str
    loss_spans: list[
        tuple[int, int]
    ]  # Assistant text spans in code points, end exclusive
    n_escaped: int


def escape(content: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1\\", content)


def unescape(content: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", content)


def parse(text: str) -> list[tuple[Turn, tuple[int, int]]]:
    """Parse a rendered conversation into turns, each paired with the span of its text."""
    prefix, *tokens = _CONTROL_PATTERN.split(text)
    markers, contents = tokens[0::2], tokens[1::2]
    if prefix or markers[:1] != [BEGIN] or contents[0]:
        raise ChatSyntaxError(f"a conversation begins with {BEGIN} and a turn")
    turns, index, offset = [], 1, len(BEGIN)
    while index < len(markers):
        role = _ROLE_BY_DELIMITERS.get(tuple(markers[index : index + 2]))
        if markers[index : index + 3] == [_NAME, _SAYS, _NAMED_END]:
            role = unescape(contents[index])
            index, offset = index + 1, offset + len(_NAME) + len(contents[index])
        if role is None or contents[index + 1]:
            raise ChatSyntaxError(f"no whole turn begins at character {offset}")
        start = offset + len(markers[index])
        end = start + len(contents[index])
        turns.append((Turn(role, unescape(contents[index])), (start, end)))
        index, offset = index + 2, end + len(markers[index + 1])
    return turns


def render(turns: Sequence[Turn]) -> RenderedConversation:
    """Render turns as text that round-trips exactly, escaping only the turns that need it."""
    escaped_turns = [_escape_turn_as_needed(turn) for turn in turns]
    text = BEGIN + "".join(map(_format_turn, escaped_turns))
    parsed = parse(text)
    if [turn for turn, _ in parsed] != list(turns):
        raise ChatSyntaxError("the conversation does not survive the round trip")
    loss_spans = [span for turn, span in parsed if turn.role == ASSISTANT]
    return RenderedConversation(
        text, loss_spans, sum(a != b for a, b in zip(escaped_turns, turns))
    )


def _escape_turn_as_needed(turn: Turn) -> Turn:
    """Escape the text and then the role, stopping as soon as the turn round-trips."""
    escaped_turn = turn
    for field in ("text", "role"):
        if _round_trips(escaped_turn, turn):
            break
        escaped_turn = escaped_turn._replace(**{field: escape(getattr(turn, field))})
    return escaped_turn


def _round_trips(escaped_turn: Turn, turn: Turn) -> bool:
    try:
        return [parsed for parsed, _ in parse(BEGIN + _format_turn(escaped_turn))] == [
            turn
        ]
    except ChatSyntaxError:
        return False


def _format_turn(turn: Turn) -> str:
    opening, closing = _ROLE_DELIMITERS.get(turn.role) or (
        _NAME + turn.role + _SAYS,
        _NAMED_END,
    )
    return opening + turn.text + closing
