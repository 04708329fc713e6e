"""Normalize chat records in different JSON layouts to a list of (role, text) turns.

A record's fingerprint is a hash of its nested field paths. It selects a declarative mapping, so a
table can mix layouts across rows, and supporting a new layout only takes a new mapping. Paths use
`a.b` for an object field and `a[]` for array elements.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    isnull,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from pricepact.llm.expressions import (
    let,
    empty_if_null,
    index_range,
    struct_of,
    with_struct_fields,
)


@dataclass(frozen=True)
class Turn:
    """Mapping for one fixed-role turn. A non-empty `supplement` is appended after a blank line."""

    role: str
    text: str
    supplement: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is required."""
        supplement_paths = {self.supplement: False} if self.supplement else {}
        return {self.text: not self.optional} | supplement_paths

    def read(self, record: Column) -> Column:
        text = empty_if_null(_extract_text(record, self.text))
        if self.supplement:
            text = concat_ws(
                "\n\n", text, _null_if_empty(_extract_text(record, self.supplement))
            )
        turns = F.array(_make_turn(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """Mapping for an array of messages, each with a role field normalized through `aliases`.

    If the value at `text` is null, the `fallback` path is used instead.
    """

    array: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)
    fallback: str | None = None

    def paths(self) -> dict[str, bool]:
        subpaths = {self.role: True, self.text: True, self.fallback: False}
        return {
            f"{self.array}[].{path}": required
            for path, required in subpaths.items()
            if path
        }

    def read(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            raw_role = role = _extract_text(message, self.role)
            for alias, name in self.aliases.items():
                role = when(raw_role == alias, name).otherwise(role)
            texts = (
                _extract_text(message, path)
                for path in (self.text, self.fallback)
                if path
            )
            return _make_turn(role, coalesce(*texts))

        return transform(_extract_array(record, self.array), to_turn)


Layouts = Mapping[str, Sequence[Turn | Messages]]

_SYSTEM = Turn("system", "system", optional=True)

LAYOUTS: Layouts = {
    "content_blocks": (
        _SYSTEM,
        Messages("messages", "role", "content[].text", fallback="content"),
    ),
    "messages": (_SYSTEM, Messages("messages", "role", "content")),
    "parts": (
        _SYSTEM,
        Messages("contents", "role", "parts[].text", {"model": "assistant"}),
    ),
    "speakers": (
        _SYSTEM,
        Messages(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "instruction": (
        _SYSTEM,
        Turn("user", "instruction", "input"),
        Turn("assistant", "output"),
    ),
    "completion": (_SYSTEM, Turn("user", "prompt"), Turn("assistant", "completion")),
    "question": (
        _SYSTEM,
        Turn("user", "question.text", "context"),
        Turn("assistant", "answer.text"),
    ),
}


def normalize_turns(
    records: DataFrame, column: str = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Add each JSON record's `fingerprint`, `layout` name and `turns`.

    Fields outside the layout, such as ids, metadata or a `prompt` alongside `messages`, are
    excluded from the fingerprint. If several layouts match, the first is used. Null, malformed and
    unrecognized records are kept with null layout and turns. All their paths are hashed, so
    counting these rows by fingerprint shows which mappings are worth adding.

    Null roles and texts become empty strings. Rows are converted independently without truncation,
    and empty input produces empty output. Existing columns with these three names are overwritten;
    all others are preserved.
    """
    known_paths = {
        path for parts in layouts.values() for path in _get_layout_paths(parts)
    }
    max_depth = 1 + max(len(re.findall(r"\[\]|[^.\[]+", path)) for path in known_paths)

    def apply_layout(record: Column, fingerprint: Column) -> Column:
        layout, turns = lit(None), lit(None)
        for name, parts in reversed(list(layouts.items())):
            matches = fingerprint.isin(_get_layout_fingerprints(parts))
            layout = when(matches, name).otherwise(layout)
            turns = when(
                matches, concat(*(part.read(record) for part in parts))
            ).otherwise(turns)
        return struct_of(fingerprint=fingerprint, layout=layout, turns=turns)

    def normalize_record(record: Column) -> Column:
        paths = let(
            extract_field_paths(record, max_depth),
            lambda record_paths: _select_layout_paths(record_paths, layouts),
        )
        return let(
            _hash_paths(paths), lambda fingerprint: apply_layout(record, fingerprint)
        )

    return with_struct_fields(records, let(try_parse_json(column), normalize_record))


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate (conv_id, turn, role, text) rows into one (conv_id, turns) row per conversation.

    Null turn numbers sort last, ties are broken by role and then text, and duplicates are kept.
    Null roles and texts become empty strings, and null ids are grouped as one conversation. Each
    conversation is one training example, so it must fit in a single row.
    """
    message = _make_turn(col("role"), col("text")).alias("said")
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", message)))
    return df.groupBy("conv_id").agg(sorted_turns["said"].alias("turns"))


def extract_field_paths(record: Column, max_depth: int) -> Column:
    """Return the distinct leaf paths of a variant, traversing up to `max_depth` levels."""

    def make_node(path: Column, value: Column) -> Column:
        return struct_of(path=path, value=value)

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = map_entries(try_variant_get(value, "$", "map<string,variant>"))
        elements = try_variant_get(value, "$", "array<variant>")
        return coalesce(
            transform(
                fields,
                lambda kv: make_node(concat_ws(".", path, kv["key"]), kv["value"]),
            ),
            transform(
                elements, lambda item: make_node(concat_ws("", path, lit("[]")), item)
            ),
            F.array(parent),
        )

    root = F.array(make_node(lit(None), record)).cast(
        "array<struct<path:string,value:variant>>"
    )
    leaves = aggregate(
        index_range(lit(max_depth)),
        root,
        lambda nodes, _: flatten(transform(nodes, expand_node)),
    )
    return array_distinct(leaves["path"])


def _select_layout_paths(record_paths: Column, layouts: Layouts) -> Column:
    """Restrict paths to the first layout with all required paths present; keep all if none match."""

    def paths_if_matched(paths: dict[str, bool]) -> Column:
        present = (array_contains(record_paths, path) for path in paths if paths[path])
        return when(reduce(and_, present, lit(True)), lit(list(paths)))

    candidates = (
        paths_if_matched(_get_layout_paths(parts)) for parts in layouts.values()
    )
    return array_intersect(record_paths, coalesce(*candidates, record_paths))


def _hash_paths(paths: Column) -> Column:
    return xxhash64(sort_array(paths))


def _get_layout_paths(parts: Sequence[Turn | Messages]) -> dict[str, bool]:
    return {path: required for part in parts for path, required in part.paths().items()}


def _get_layout_fingerprints(parts: Sequence[Turn | Messages]) -> list[Column]:
    """Return one fingerprint for each subset of the layout's optional fields."""
    paths = _get_layout_paths(parts)
    required = [path for path in paths if paths[path]]
    optional = [path for path in paths if not paths[path]]
    subsets = (
        subset for n in range(len(optional) + 1) for subset in combinations(optional, n)
    )
    return [_hash_paths(lit([*required, *subset])) for subset in subsets]


def _make_turn(role: Column, text: Column) -> Column:
    return struct_of(role=empty_if_null(role), text=empty_if_null(text))


def _null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def _extract_array(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at `path`, concatenating the elements' texts if it traverses an array."""
    array_path, separator, subpath = path.partition("[].")
    if not separator:
        return try_variant_get(value, f"$.{path}", "string")
    return array_join(
        transform(
            _extract_array(value, array_path), lambda item: _extract_text(item, subpath)
        ),
        "",
    )
