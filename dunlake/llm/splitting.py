"""Regex pre-tokenization that matches tiktoken's Unicode letter and number categories.

Each regex engine targets one Unicode version. If ``regex`` and tiktoken use different versions, a newly assigned
letter would end a word in one and continue it in the other, producing different token ids.
"""

import re
import sys
from collections.abc import Callable, Mapping
from functools import cache

import regex
import tiktoken

_SURROGATES = range(0xD800, 0xE000)
# Placeholders with the same category in all Unicode versions: a caseless letter, a number, and one that is neither.
_CATEGORY_PLACEHOLDERS = {r"\p{L}": "一", r"\p{N}": "²"}
_DEFAULT_PLACEHOLDER = "\N{REPLACEMENT CHARACTER}"


@cache
def stand_ins() -> dict[int, str]:
    """Map each code point that the two engines classify differently to a placeholder in tiktoken's category for it."""
    characters = "".join(
        map(
            chr,
            [*range(_SURROGATES.start), *range(_SURROGATES.stop, sys.maxunicode + 1)],
        )
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    replacements = {}
    for pattern, placeholder in _CATEGORY_PLACEHOLDERS.items():
        # Without merges, the token ids are just the bytes of the matched text.
        encoding = tiktoken.Encoding(
            "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tiktoken_chars = set(bytes(encoding.encode_ordinary(characters)).decode())
        regex_chars = set(regex.findall(pattern, characters))
        replacements = (
            dict.fromkeys(regex_chars - tiktoken_chars, _DEFAULT_PLACEHOLDER)
            | replacements
            | dict.fromkeys(tiktoken_chars - regex_chars, placeholder)
        )
    return str.maketrans(replacements)


def build_splitter(
    pattern: str, replacements: Mapping[int, str]
) -> Callable[[str], list[str]]:
    """Build a function that matches ``pattern`` after applying ``replacements`` and returns the original substrings."""
    compiled = regex.compile(pattern)
    replacement_prefilter = re.compile(
        f"[{chr(min(replacements, default=sys.maxunicode))}-{chr(sys.maxunicode)}]"
    )

    def split(text: str) -> list[str]:
        if (
            text.isascii()
            or not replacement_prefilter.search(text)
            or (translated := text.translate(replacements)) == text
        ):
            return compiled.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()] for match in compiled.finditer(translated)
        ]

    return split
