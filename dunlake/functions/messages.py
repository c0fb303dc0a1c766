"""SMS template rendering and segment counting."""

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    elt,
    encode,
    from_json,
    get,
    inline,
    lit,
    octet_length,
    when,
)

from dunlake.functions.text import remove_chars
from dunlake.rules import SERVICE_ORIGINS

MESSAGE_FIELDS = ("producto", "referencia", "form_moneda", "dcto", "fecha_envio")

_PLACEHOLDER = re.compile(rf"\{{({'|'.join(MESSAGE_FIELDS)})\}}")

# The GSM 03.38 basic set (excluding ASCII letters and digits) and the extended characters, which take two septets each.
_GSM_BASIC_CHARS = (
    "@£$¥èéùìòÇ\nØø\rÅåΔ_ΦΓΛΩΠΨΣΘΞÆæßÉ !\"#¤%&'()*+,-./:;<=>?¡ÄÖÑÜ§¿äöñüà"
)
_GSM_EXTENDED_CHARS = "\f^{}\\[~]|€"


class Template(NamedTuple):
    """A message template with variants for service accounts and financed devices.

    ``{producto}``, ``{referencia}``, ``{form_moneda}``, ``{dcto}`` and ``{fecha_envio}`` are placeholders for the
    campaign columns of the same name. All other text, including other braces, is sent unchanged.
    """

    template_name: str
    service_text: str
    device_text: str


def message(template: Template) -> Column:
    """Render a template for a campaign row. Return null if a referenced value is null, to avoid partial messages."""
    return _select_by_product(
        _fill_placeholders(template.service_text),
        _fill_placeholders(template.device_text),
    )


def render_messages(df: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Explode each campaign row into one row per template, adding ``template_name`` and the rendered :func:`message`.

    Templates are passed as literal data and rendered by a single short expression. Building an array of all rendered
    messages would generate a method too large for the JVM to compile.
    """
    max_placeholders = max(
        (len(_PLACEHOLDER.findall(text)) for _, *texts in templates for text in texts),
        default=0,
    )
    field_cols = {field: col(field) for field in MESSAGE_FIELDS} | {"": lit("")}

    def parse_template(name: str, template_text: str) -> dict:
        tokens = _PLACEHOLDER.split(template_text)
        tokens += [""] * (2 * max_placeholders + 1 - len(tokens))
        return {
            "template_name": name,
            "_texts": tokens[::2],
            "_fields": list(map(list(field_cols).index, tokens[1::2])),
        }

    def to_array_literal(parsed_templates: list[dict]) -> Column:
        schema = "array<struct<template_name: string, _texts: array<string>, _fields: array<int>>>"
        return from_json(lit(json.dumps(parsed_templates)), schema)

    service_templates = to_array_literal(
        [parse_template(name, text) for name, text, _ in templates]
    )
    device_templates = to_array_literal(
        [parse_template(name, text) for name, _, text in templates]
    )
    parts = [get("_texts", 0)]
    for i in range(max_placeholders):
        parts += [
            elt(get("_fields", i) + 1, *field_cols.values()),
            get("_texts", i + 1),
        ]
    exploded_df = df.select(
        "*", inline(_select_by_product(service_templates, device_templates))
    )
    return exploded_df.withColumn("message", concat(*parts)).drop("_texts", "_fields")


def needs_unicode(text: Column) -> Column:
    """Return true if a message contains a non-GSM character, such as ``á``, ``í``, ``ó`` or ``ú``."""
    return text.rlike(
        f"[^A-Za-z0-9{re.escape(_GSM_BASIC_CHARS + _GSM_EXTENDED_CHARS)}]"
    )


def billed_parts(text: Column) -> Column:
    """Count billable SMS segments, returning null for null input.

    A single-segment message holds up to 160 GSM septets, or 70 UTF-16 code units if it requires Unicode.
    """

    def count_segments(
        length: Column, single_limit: int, multipart_limit: int
    ) -> Column:
        return when(length <= single_limit, 1).otherwise(ceil(length / multipart_limit))

    gsm_length = 2 * F.length(text) - F.length(remove_chars(text, _GSM_EXTENDED_CHARS))
    utf16_length = octet_length(encode(text, "UTF-16BE")) / 2
    return when(needs_unicode(text), count_segments(utf16_length, 70, 67)).otherwise(
        count_segments(gsm_length, 160, 153)
    )


def _select_by_product(service_col: Column, device_col: Column) -> Column:
    return when(col("crm").isin(*SERVICE_ORIGINS), service_col).otherwise(device_col)


def _fill_placeholders(template_text: str) -> Column:
    # Tokens alternate between literal text and placeholder names. Values are concatenated, so placeholders inside
    # them are never expanded.
    tokens = _PLACEHOLDER.split(template_text)
    return concat(
        *(col(token) if i % 2 else lit(token) for i, token in enumerate(tokens))
    )
