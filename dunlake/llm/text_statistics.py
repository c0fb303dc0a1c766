"""Language-agnostic, document-level statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from dunlake.llm.batches import unflatten_bytes, flatten_bytes, map_texts, split_words

STATISTICS = (
    "capitals",
    "digits",
    "blanks",
    "stops",
    "exclamations",
    "symbols",
    "log_words",
    "log_word_length",
    "short_words",
    "letter_words",
    "top_word",
    "stutters",
    "repeated_triples",
    "log_line_length",
    "finished_lines",
    "repeated_lines",
)

_LETTER, _CAPITAL, _DIGIT, _BLANK, _STOP, _EXCLAMATION, _SYMBOL = range(7)
_BYTES_BY_CLASS = {
    _LETTER: string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    _CAPITAL: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _BLANK: string.whitespace.encode(),
    _STOP: b".,;:'\"",
    _EXCLAMATION: b"!?",
}
_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                byte_class
                for byte_class, members in _BYTES_BY_CLASS.items()
                if byte in members
            ),
            _SYMBOL,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_SHORT_WORD_BYTES = 3
# Added to the denominator of ratios so that very short texts do not produce extreme values.
_SMOOTHING = 5


def text_statistics(text: Column | str) -> Column:
    """Compute a text's ``STATISTICS`` as an array of log-scaled sizes and ratios. All are 0 for null or empty text."""
    return map_texts(text, _compute_statistics, "array<float>")


def _compute_statistics(texts: pa.Array) -> pa.Array:
    stats = (
        _compute_byte_statistics(texts)
        | _compute_word_statistics(texts)
        | _compute_line_statistics(texts)
    )
    matrix = np.column_stack([stats[name] for name in STATISTICS]).astype(np.float32)
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), len(STATISTICS)).cast(
        pa.list_(pa.float32())
    )


def _compute_byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    sizes, n_classes = np.diff(offsets), _SYMBOL + 1
    bin_indices = (
        np.repeat(np.arange(len(texts)) * n_classes, sizes) + _CLASS_BY_BYTE[data]
    )
    ratios = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    ).T / (sizes + _SMOOTHING)
    return {
        "capitals": ratios[_CAPITAL],
        "digits": ratios[_DIGIT],
        "blanks": ratios[_BLANK],
        "stops": ratios[_STOP],
        "exclamations": ratios[_EXCLAMATION],
        "symbols": ratios[_SYMBOL],
    }


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    row_indices = np.repeat(np.arange(len(texts)), words.per_text)

    def compute_ratio(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)) / (words.per_text + _SMOOTHING)

    lengths = np.diff(words.offsets) - 1
    ends_in_letter = _CLASS_BY_BYTE[words.data[words.offsets[1:] - 2]] <= _CAPITAL
    word_keys = (
        row_indices << 32
        | unflatten_bytes(words.data, words.offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
    unique_keys, counts = np.unique(word_keys, return_counts=True)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, unique_keys >> 32, counts - 1)

    # Pack each word trigram's hash into the low 40 bits and its row index into the high bits.
    trigram_hashes = (
        word_keys[:-2] * 0x1F3D5B79A2C4E681 + word_keys[1:-1]
    ) * 0x2545F4914F6CDD1D + word_keys[2:] * 0x5851F42D4C957F2D
    trigram_keys = np.sort(
        (row_indices[2:] << 40 | (trigram_hashes >> 24) & ((1 << 40) - 1))[
            row_indices[:-2] == row_indices[2:]
        ]
    )
    return {
        "log_words": np.log1p(words.per_text),
        "log_word_length": np.log1p(
            np.bincount(row_indices, lengths, len(texts))
            / np.maximum(words.per_text, 1)
        ),
        "short_words": compute_ratio(
            row_indices[ends_in_letter & (lengths <= _SHORT_WORD_BYTES)]
        ),
        "letter_words": compute_ratio(row_indices[ends_in_letter]),
        "top_word": max_repeats / (words.per_text + _SMOOTHING),
        "stutters": compute_ratio(_find_adjacent_duplicates(word_keys) >> 32),
        "repeated_triples": compute_ratio(
            _find_adjacent_duplicates(trigram_keys) >> 40
        ),
    }


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, b"\n")
    is_non_empty = pc.greater(pc.binary_length(line_lists.flatten()), 0)
    lines = line_lists.flatten().filter(is_non_empty)
    row_indices = pc.list_parent_indices(line_lists).filter(is_non_empty).to_numpy()
    data, offsets = flatten_bytes(lines)
    n_lines = np.bincount(row_indices, minlength=len(texts))
    ends_in_punctuation = np.isin(
        _CLASS_BY_BYTE[data[offsets[1:] - 1]], (_STOP, _EXCLAMATION)
    )
    duplicate_line_rows = (
        _find_adjacent_duplicates(
            np.sort(row_indices << 32 | lines.dictionary_encode().indices.to_numpy())
        )
        >> 32
    )
    return {
        "log_line_length": np.log1p(
            np.bincount(row_indices, np.diff(offsets), len(texts))
            / np.maximum(n_lines, 1)
        ),
        "finished_lines": np.bincount(
            row_indices[ends_in_punctuation], minlength=len(texts)
        )
        / np.maximum(n_lines, 1),
        "repeated_lines": np.bincount(duplicate_line_rows, minlength=len(texts))
        / (n_lines + _SMOOTHING),
    }


def _find_adjacent_duplicates(values: np.ndarray) -> np.ndarray:
    """Return the elements that equal the preceding element."""
    return values[1:][values[1:] == values[:-1]]
