"""Normalization of JSON prompt, instruction and chat records from various layouts into canonical turns.

A record's *schema fingerprint* is a hash of its nested field paths, such as ``messages[].role``. The fingerprint
selects a layout, which declares the fields that hold roles and texts. Layouts are compiled to Spark expressions, so
supporting a new one only requires another mapping entry.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import blake2b
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from dunlake.functions.text import recode
from dunlake.llm.batches import to_utf8_bytes
from dunlake.llm.packing import pack_rows, unpack_rows

_MOST_REMEMBERED = 100_000


@dataclass(frozen=True)
class Turn:
    """Spec for a fixed-role turn. Text comes from ``path``; any text at ``addition`` is appended after a blank line."""

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    def needs(self) -> list[set[str]]:
        """Return the required field paths as sets; a record must have at least one path from each set."""
        return [] if self.optional else [{self.path}]

    def turns(self, record: Column) -> Column:
        """Extract the turn as an array, which is empty if an optional turn has no text."""
        parts = [
            nullif(_text_at(record, path), lit(""))
            for path in (self.path, self.addition)
            if path
        ]
        turn_array = array(_build_turn(lit(self.role), concat_ws("\n\n", *parts)))
        return (
            F.filter(turn_array, lambda turn: turn["text"] != "")
            if self.optional
            else turn_array
        )


@dataclass(frozen=True)
class TurnList:
    """Spec for one turn per item of the list at ``path``. Text comes from the first non-null field in ``texts``."""

    path: str
    role: str
    texts: Sequence[str]
    renamed_roles: Mapping[str, str] = field(default_factory=dict)

    def needs(self) -> list[set[str]]:
        """Return the required field paths as sets; a record must have at least one path from each set."""
        return [
            {f"{self.path}[].{path}" for path in alternatives}
            for alternatives in ([self.role], self.texts)
        ]

    def turns(self, record: Column) -> Column:
        """Extract the turns as an array."""

        def extract_turn(item: Column) -> Column:
            role = _text_at(item, self.role)
            text = coalesce(*(_text_at(item, path) for path in self.texts))
            return _build_turn(
                recode(role, self.renamed_roles) if self.renamed_roles else role, text
            )

        return transform(_items_at(record, self.path), extract_turn)


Layouts = Mapping[str, Sequence[Turn | TurnList]]

_SYSTEM = Turn("system", "system", optional=True)

# Common layouts of public datasets, in priority order: the first match is used.
LAYOUTS: Layouts = {
    "messages": [_SYSTEM, TurnList("messages", "role", ["content[].text", "content"])],
    "speakers": [
        _SYSTEM,
        TurnList(
            "conversations", "from", ["value"], {"human": "user", "gpt": "assistant"}
        ),
    ],
    "parts": [TurnList("contents", "role", ["parts[].text"], {"model": "assistant"})],
    "instruction": [
        _SYSTEM,
        Turn("user", "instruction", "input"),
        Turn("assistant", "output"),
    ],
    "instruction_context": [
        _SYSTEM,
        Turn("user", "instruction", "context"),
        Turn("assistant", "response"),
    ],
    "prompt": [_SYSTEM, Turn("user", "prompt"), Turn("assistant", "completion")],
}


def with_turns(
    records: DataFrame,
    layouts: Layouts = LAYOUTS,
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse the JSON object in ``record`` and add or replace ``schema_fingerprint``, ``layout`` and ``turns``.

    ``turns`` is an array of ``role`` and ``text`` structs. Nulls become empty strings and unknown roles pass through.
    ``overrides`` selects the layout for fingerprints that match several. Fields not used by the layout are ignored.

    No rows are dropped or shuffled, and each is converted independently, regardless of length. Unmatched records get
    a null layout and turns; count them by fingerprint to find missing layouts. Records that are null or not a JSON
    object also get a null fingerprint.
    """
    if unknown := set((overrides or {}).values()) - set(layouts):
        raise ValueError(f"Unknown layouts: {', '.join(sorted(unknown))}")
    packed_df = pack_rows(
        records,
        schema=_detect_layout("record", layouts, overrides or {}),
        parsed=try_parse_json("record"),
    )
    turn_exprs = [
        when(
            col("layout") == name,
            concat(*(spec.turns(col("parsed")) for spec in specs)),
        )
        for name, specs in layouts.items()
    ]
    layout_df = packed_df.select("*", "schema.*")
    return unpack_rows(
        layout_df.withColumn("turns", coalesce(*turn_exprs)),
        "schema_fingerprint",
        "layout",
        "turns",
    )


def field_paths(value: Any, path: str = "") -> set[str]:
    """Return the paths of all leaf values in parsed JSON. Items of a list share one path."""
    if isinstance(value, dict) and value:
        return set().union(
            *(
                field_paths(item, f"{path}.{key}" if path else key)
                for key, item in value.items()
            )
        )
    if isinstance(value, list):
        return set().union(
            *(field_paths(item, f"{path}[]") for item in value or [None])
        )
    return {path}


def schema_fingerprint(paths: set[str]) -> str:
    """Hash a set of field paths to a 16-character hex digest."""
    return blake2b(json.dumps(sorted(paths)).encode(), digest_size=8).hexdigest()


def _detect_layout(
    record_col: str, layouts: Layouts, overrides: Mapping[str, str]
) -> Column:
    result_type = pa.struct({"schema_fingerprint": pa.string(), "layout": pa.string()})
    required = {
        name: [path_set for spec in specs for path_set in spec.needs()]
        for name, specs in layouts.items()
    }

    def detect_layouts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        layout_cache: dict[str, str | None] = dict(overrides)

        def match_layout(text: bytes) -> tuple[str | None, str | None]:
            if not (paths := _parse_field_paths(text)):
                return None, None
            if (fingerprint := schema_fingerprint(paths)) in layout_cache:
                return fingerprint, layout_cache[fingerprint]
            layout = next(
                (
                    name
                    for name in required
                    if all(path_set & paths for path_set in required[name])
                ),
                None,
            )
            if len(layout_cache) < _MOST_REMEMBERED:
                layout_cache[fingerprint] = layout
            return fingerprint, layout

        for texts in batches:
            yield pa.array(
                [match_layout(text) for text in texts.to_pylist()], result_type
            )

    return arrow_udf(detect_layouts, "schema_fingerprint string, layout string")(
        to_utf8_bytes(record_col)
    )


def _parse_field_paths(text: bytes) -> set[str]:
    try:
        parsed = json.loads(text)
        return field_paths(parsed) if isinstance(parsed, dict) else set()
    except (ValueError, RecursionError):
        return set()


def _build_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _items_at(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _text_at(value: Column, path: str) -> Column:
    """Extract the text at a path. If the path traverses a list, concatenate the texts of all its items."""
    list_path, separator, item_path = path.partition("[].")
    if not separator:
        return try_variant_get(value, f"$.{path}", "string")
    return array_join(
        transform(_items_at(value, list_path), lambda item: _text_at(item, item_path)),
        "",
    )
