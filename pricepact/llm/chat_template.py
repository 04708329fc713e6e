"""A reversible chat template with a loss mask over assistant responses.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][ANSWER]Hi</s>[ROLE]tool[TEXT]42[/TEXT]

Control strings in message text are escaped by inserting a backslash after their first character,
even if backslashes are already there. This prevents a message from closing its turn or injecting
another. All other text is unchanged.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from pricepact.llm.expressions import (
    let,
    empty_if_null,
    slice_array,
    prefix_sums,
    make_span,
    with_struct_fields,
)

TRAINED_ROLE = "assistant"

_BOS_TOKEN = "<s>"
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_END_TEXT = "[/TEXT]"

_START_MARKERS = [opener for opener, _ in _ROLE_MARKERS.values()]
_END_MARKERS = [closer for _, closer in _ROLE_MARKERS.values()] + [_END_TEXT]
CONTROL_STRINGS = (_BOS_TOKEN, _ROLE, _TEXT, *_START_MARKERS, *_END_MARKERS)


def format_chats(chats: DataFrame, column: str = "turns") -> DataFrame:
    """Render (role, text) turns as `formatted` text, with `loss_spans` as code point offsets.

    The spans cover assistant text, excluding markers. Null roles and texts are treated as empty,
    and a null turns array yields nulls. Existing columns with these two names are overwritten;
    all others are preserved.
    """
    return with_struct_fields(chats, let(transform(column, _marked), _render))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into (role, text) turns."""
    start_pattern = (
        f"{_regex_alternation(_START_MARKERS)}|{re.escape(_ROLE)}.*?{re.escape(_TEXT)}"
    )
    pattern = lit(f"(?s)({start_pattern})(.*?)(?:{_regex_alternation(_END_MARKERS)})")

    def parse_turn(marker: Column, text: Column) -> Column:
        role = unescape(
            substring(marker, len(_ROLE) + 1, length(marker) - len(_ROLE + _TEXT))
        )
        for name, (role_opener, _) in _ROLE_MARKERS.items():
            role = when(marker == role_opener, name).otherwise(role)
        return struct(role.alias("role"), unescape(text).alias("text"))

    markers, texts = (regexp_extract_all(formatted, pattern, group) for group in (1, 2))
    return zip_with(markers, texts, parse_turn)


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Extract and unescape the text covered by each span."""

    def extract_span(chars: Column, span: Column) -> Column:
        return unescape(
            concat_ws(
                "", slice_array(chars, span["start"], span["end"] - span["start"])
            )
        )

    # Split once, since substring would rescan code points from the start for every span.
    return let(
        split(formatted, ""),
        lambda chars: transform(spans, lambda span: extract_span(chars, span)),
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, f"({_control_prefix_pattern()})", r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"({_control_prefix_pattern()})\\", "$1")


def _control_prefix_pattern() -> str:
    """Build a regex matching the first character of a control string at any escape depth."""
    prefixes = sorted({control[0] for control in CONTROL_STRINGS})
    suffixes = {
        prefix: [c[1:] for c in CONTROL_STRINGS if c[0] == prefix]
        for prefix in prefixes
    }
    return "|".join(
        rf"{re.escape(prefix)}(?=\\*+(?:{_regex_alternation(suffixes[prefix])}))"
        for prefix in prefixes
    )


def _regex_alternation(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))


def _marked(turn: Column) -> Column:
    role = empty_if_null(turn["role"])
    opener = concat(lit(_ROLE), escape(role), lit(_TEXT))
    closer = lit(_END_TEXT)
    for name, (role_opener, role_closer) in _ROLE_MARKERS.items():
        opener = when(role == name, role_opener).otherwise(opener)
        closer = when(role == name, role_closer).otherwise(closer)
    return struct(
        opener.alias("opener"),
        escape(empty_if_null(turn["text"])).alias("body"),
        closer.alias("closer"),
        (role == TRAINED_ROLE).alias("trained"),
    )


def _render(marked: Column) -> Column:
    def get_loss_span(turn: Column, cumulative_length: Column) -> Column:
        end = len(_BOS_TOKEN) + cumulative_length - length(turn["closer"])
        return when(turn["trained"], make_span(end - length(turn["body"]), end))

    rendered_turns = transform(
        marked, lambda turn: concat(turn["opener"], turn["body"], turn["closer"])
    )
    lengths = transform(rendered_turns, lambda text: length(text))
    spans = zip_with(marked, prefix_sums(lengths), get_loss_span)
    return struct(
        concat(lit(_BOS_TOKEN), array_join(rendered_turns, "")).alias("formatted"),
        F.filter(spans, lambda span: span.isNotNull()).alias("loss_spans"),
    )
