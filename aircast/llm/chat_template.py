r"""Render and parse the chat template.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[TEXT]42[/TEXT]

Texts and role names are escaped: backslashes are doubled and each control string gets a backslash after its first
character, as in `<\/s>`. This prevents text from opening or closing a turn, and unescaping restores it exactly.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    try_element_at,
    zip_with,
)

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_OPENER = "[TEXT]"
OTHER_CLOSER = "[/TEXT]"

_OPENERS = {role: opener for role, (opener, _) in ROLE_MARKERS.items()}
_CLOSERS = {role: closer for role, (_, closer) in ROLE_MARKERS.items()}
CONTROL_STRINGS = [
    BOS_TOKEN,
    *_OPENERS.values(),
    *_CLOSERS.values(),
    OTHER_ROLE,
    OTHER_OPENER,
    OTHER_CLOSER,
]


def escape(text: Column) -> Column:
    """Escape every backslash and control string in `text`."""
    return regexp_replace(
        text, rf"\\|(?={_build_alternation_pattern(*CONTROL_STRINGS)}).", r"$0\\"
    )


def unescape(text: Column) -> Column:
    """Restore text that was escaped with `escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def render_turn(role: Column, text: Column) -> Column:
    """Render one turn as a struct of `opener`, escaped `body` and `closer`."""
    custom_role_opener = concat(lit(OTHER_ROLE), escape(role), lit(OTHER_OPENER))
    return struct(
        coalesce(_map_lookup(role, _OPENERS), custom_role_opener).alias("opener"),
        escape(text).alias("body"),
        coalesce(_map_lookup(role, _CLOSERS), lit(OTHER_CLOSER)).alias("closer"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted string into the `role` and original `text` of each turn."""
    custom_role_pattern = f"{re.escape(OTHER_ROLE)}(.*?){re.escape(OTHER_OPENER)}"
    turn_pattern = lit(
        f"(?s)({_build_alternation_pattern(*_OPENERS.values())}|{custom_role_pattern})(.*?)(?:{_build_alternation_pattern(*_CLOSERS.values(), OTHER_CLOSER)})"
    )
    role_by_opener = {opener: role for role, opener in _OPENERS.items()}

    def parse_turn(opener: Column, body: Column) -> Column:
        role = coalesce(
            _map_lookup(opener, role_by_opener),
            unescape(regexp_extract(opener, f"(?s){custom_role_pattern}", 1)),
        )
        return struct(role.alias("role"), unescape(body).alias("text"))

    return zip_with(
        regexp_extract_all(formatted, turn_pattern, 1),
        regexp_extract_all(formatted, turn_pattern, 3),
        parse_turn,
    )


def _build_alternation_pattern(*strings: str) -> str:
    return "|".join(map(re.escape, strings))


def _map_lookup(key: Column, mapping: dict[str, str]) -> Column:
    return try_element_at(
        create_map(*(lit(part) for entry in mapping.items() for part in entry)), key
    )
