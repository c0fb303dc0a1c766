"""Pre-token boundary detection and piece counting for each supported tokenizer type."""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, when
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dunlake.llm.batches import NEWLINE, SPACE
from dunlake.llm.vocabularies import read_vocabulary

_SPACE_MARK = "▁"
_MAX_WHITESPACE_CODE_POINT = 0x3000
_IS_WHITESPACE_END_BYTE = np.isin(
    range(256),
    [
        chr(n).encode()[-1]
        for n in range(_MAX_WHITESPACE_CODE_POINT + 1)
        if chr(n).isspace()
    ],
)


class SentencePieceCounter:
    """Counts pieces with a SentencePiece BPE model that adds a leading space and applies no other normalisation."""

    def __init__(self, model: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        boundary_pattern = re.compile(
            f"[^{_SPACE_MARK}]{_SPACE_MARK}|.\n|\n.", re.DOTALL
        )
        if any(
            boundary_pattern.search(piece)
            for piece in self._model.id_to_piece(list(range(len(self._model))))
        ):
            raise ValueError("The model has pieces that span words or lines")
        probe = " Aﬁ  ①\t\n "
        if self._model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK):
            raise ValueError(
                "The model must add a leading space and otherwise leave texts as they are"
            )

    @staticmethod
    def prepared(text: Column) -> Column:
        """Prepend a space and replace space markers with spaces, to match the model. Empty text becomes null."""
        return when(
            text != "", concat(lit(" "), replace(text, lit(_SPACE_MARK), lit(" ")))
        )

    @staticmethod
    def starts(data: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token start bytes: newlines, and the first in each run of spaces."""
        is_space = data == SPACE
        return (data == NEWLINE) | (is_space & ~np.roll(is_space, 1))

    def count(self, pre_tokens: Sequence[bytes]) -> list[int]:
        """Count the pieces in each pre-token."""
        # Prepend a newline to keep the model's leading space from merging with the pre-token.
        n_leading = len(self._model.encode("\n"))
        return [
            len(ids) - n_leading
            for ids in self._model.encode(
                [b"\n" + tok for tok in pre_tokens], num_threads=1
            )
        ]


class JsonCounter:
    """Counts pieces with a ``tokenizers`` model that always splits between a word and the whitespace after it."""

    def __init__(self, model: bytes) -> None:
        self._model = Tokenizer.from_buffer(model)
        self._model.no_truncation()
        self._model.no_padding()
        added_tokens = self._model.get_added_tokens_decoder().values()
        probe = " ".join(
            [
                "One of  the 12 cats.\n\n It's\tin,\nthe end",
                *(tok.content for tok in added_tokens),
                "x ",
            ]
        )
        data = probe.encode()
        offsets = np.union1d(
            [0, len(data)], np.flatnonzero(self.starts(np.frombuffer(data, np.uint8)))
        )
        if (
            sum(self._encode([data[start:end] for start, end in pairwise(offsets)]), [])
            != self._encode([data])[0]
        ):
            raise ValueError(
                "The model must encode each word, with the white space before it, on its own"
            )

    @staticmethod
    def prepared(text: Column) -> Column:
        """Return the text unchanged; the model normalises each pre-token."""
        return text

    @staticmethod
    def starts(data: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token start bytes: spaces and newlines guaranteed not to follow other whitespace."""
        return ((data == SPACE) | (data == NEWLINE)) & ~np.roll(
            _IS_WHITESPACE_END_BYTE[data], 1
        )

    def count(self, pre_tokens: Sequence[bytes]) -> list[int]:
        """Count the pieces in each pre-token."""
        return list(map(len, self._encode(pre_tokens)))

    def _encode(self, texts: Sequence[bytes]) -> list[list[int]]:
        return [
            self._model.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
            for text in texts
        ]


PieceCounter = SentencePieceCounter | JsonCounter


def load_counter(path: str) -> PieceCounter:
    """Load a ``.json`` or SentencePiece model, and raise if splitting text into pre-tokens would change its output."""
    return (JsonCounter if path.endswith(".json") else SentencePieceCounter)(
        read_vocabulary(path)
    )
