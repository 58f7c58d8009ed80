r"""The ChatML template: ``<|im_start|>role\ntext<|im_end|>\n`` for each turn.

Roles and texts are escaped by inserting a backslash between any "<" and "|" separated by zero or
more backslashes. Escaped text contains no control tokens, and removing one backslash restores it.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_LINE_BREAK_IN_ROLE = "<|newline|>"


def escape(text: Column) -> Column:
    """Escape control tokens in the text, treating null as an empty string."""
    return F.regexp_replace(
        F.coalesce(text.cast("string"), F.lit("")), r"<(\\*+)\|", r"<\\$1|"
    )


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def escape_role(role: Column) -> Column:
    """Apply `escape` and also escape newlines, since the first newline terminates the role."""
    return F.replace(escape(role), F.lit("\n"), F.lit(_LINE_BREAK_IN_ROLE))


def parse_turns(conversation: Column) -> Column:
    """Parse a formatted conversation into the original `role` and `text` of each turn."""

    def parse_turn(raw_turn: Column) -> Column:
        parts = F.split(F.substr(raw_turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        role = F.replace(parts[0], F.lit(_LINE_BREAK_IN_ROLE), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(parts[1]).alias("text"))

    raw_turns = F.split(conversation, re.escape(TURN_END) + "\n")
    return F.transform(F.array_remove(raw_turns, ""), parse_turn)
