"""Render canonical chat turns as training text with a loss mask, escaping content to prevent turn injection."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    concat_ws,
    lit,
    regexp_replace,
    split,
    split_part,
    struct,
    substr,
    transform,
)

_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``start``, role, ``body``, text and ``end``.

    Within roles and texts, these markers and the ``reserved`` strings are escaped with a backslash after their first
    character, and backslashes are doubled. Content therefore cannot forge a marker, and rendering is reversible. All
    methods return null for null input, and an empty result for a conversation without turns.
    """

    start: str = "<|turn|>"
    body: str = "<|text|>"
    end: str = "<|end|>"
    reserved: Sequence[str] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        markers = (self.start, self.body, self.end)
        if any(len(token) < 2 or "\\" in token for token in (*markers, *self.reserved)):
            raise ValueError(
                "Control strings need two or more characters, and no backslash"
            )
        suffixes = [marker[i:] for marker in markers for i in range(len(marker))]
        n_overlaps = sum(
            marker.startswith(s) or s.startswith(marker)
            for marker in markers
            for s in suffixes
        )
        if n_overlaps > len(markers):
            raise ValueError("Markers must not overlap themselves or each other")

    def render(self, turns: Column | str) -> Column:
        """Render an array of (``role``, ``text``) structs as training text, treating null fields as empty."""

        def render_turn(turn: Column) -> Column:
            role = self._escaped(turn["role"])
            text = self._escaped(turn["text"])
            return concat_ws(
                "", lit(self.start), role, lit(self.body), text, lit(self.end)
            )

        return array_join(transform(turns, render_turn), "")

    def parse(self, formatted: Column | str) -> Column:
        """Parse rendered training text back into turns."""

        def parse_turn(rendered: Column) -> Column:
            role = substr(
                split_part(rendered, lit(self.body), lit(1)), lit(len(self.start) + 1)
            )
            text = split_part(rendered, lit(self.body), lit(2))
            return struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

        return transform(
            array_remove(split(formatted, _quote_regex(self.end)), ""), parse_turn
        )

    def loss_spans(self, formatted: Column | str) -> Column:
        """Return the spans of ``learned_role`` texts as 0-based code point offsets: ``start``, exclusive ``end``."""
        prefix = re.escape(self.start + self.learned_role + self.body)
        pattern = re.compile(f"{prefix}(.*?){re.escape(self.end)}", re.DOTALL)

        def find_spans(texts: pa.Array) -> pa.Array:
            spans = [
                [match.span(1) for match in pattern.finditer(text or "")]
                for text in texts.to_pylist()
            ]
            return pa.array(spans, _SPANS, mask=texts.is_null())

        return arrow_udf(find_spans, "array<struct<start: int, end: int>>")(formatted)

    @staticmethod
    def masked_text(formatted: Column | str, spans: Column | str) -> Column:
        """Concatenate the text covered by the loss spans, without separators, and unescape it."""

        def extract_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
            rows = zip(texts.fill_null("").to_pylist(), masks.to_pylist())
            extracted = [
                "".join(text[span["start"] : span["end"]] for span in mask or ())
                for text, mask in rows
            ]
            return pa.array(extracted, pa.string(), mask=texts.is_null())

        return _unescape(arrow_udf(extract_spans, "string")(formatted, spans))

    def _escaped(self, text: Column) -> Column:
        control_pattern = "|".join(
            map(_quote_regex, (self.start, self.body, self.end, *self.reserved))
        )
        return regexp_replace(text, rf"(?s)(?=\\|{control_pattern}).", r"$0\\")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
