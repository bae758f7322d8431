"""Word, character and repetition statistics for batches of texts."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from lakeprep.llm.arrays import (
    encode_characters,
    flatten_bytes,
    row_histograms,
    row_sums,
    offsets_to_row_indices,
)

# Characters that indicate markup, tables and spam rather than prose.
SYMBOLS = "#*$%&|<>"

# Punctuation used in ordinary prose.
PROSE_PUNCTUATION = ".,;:?!'\"()-"

REPEAT_WINDOW_WORDS = 8

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CHARACTER_CLASSES = (
    "letter capital digit space newline punctuation symbol control".split()
)

_WINDOW_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_base_counts(
    texts: pa.Array, words: pa.DictionaryArray, offsets: np.ndarray
) -> dict:
    """Compute ``BASE_COUNTS`` for each text, given the flattened words and per-text offsets."""
    word_ids = words.indices.to_numpy()
    word_lengths = pc.utf8_length(words.dictionary).to_numpy()[word_ids]
    return {
        "n_words": np.diff(offsets),
        "word_chars": row_sums(word_lengths, offsets),
        "n_symbols": _count_symbols(texts),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(word_ids, offsets),
    }


def character_histograms(texts: pa.Array) -> np.ndarray:
    """Count each text's characters in each of the ``CHARACTER_CLASSES``."""
    classes, offsets = encode_characters(
        texts, lambda char: CHARACTER_CLASSES.index(_classify_character(char))
    )
    return row_histograms(classes, offsets, len(CHARACTER_CLASSES))


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "newline" if character == "\n" else "space"
    if category[0] in "LM":
        return "capital" if category == "Lu" else "letter"
    if category[0] == "P" and (
        character in PROSE_PUNCTUATION or not character.isascii()
    ):
        return "punctuation"
    return {"N": "digit", "C": "control"}.get(category[0], "symbol")


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    symbol_mask = data.translate(bytes(chr(byte) in SYMBOLS for byte in range(256)))
    return np.diff(
        np.searchsorted(np.flatnonzero(np.frombuffer(symbol_mask, np.bool_)), offsets)
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    contents = texts.cast(pa.binary()).to_pylist()
    lines_per_text = (
        list(filter(bytes.strip, content.split(b"\n"))) for content in contents
    )
    return np.array(
        [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
    )


def _count_repeated_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count words in n-grams repeated within a text, prefiltering by hash before exact comparison."""
    if len(word_ids) < REPEAT_WINDOW_WORDS:
        return np.zeros(len(offsets) - 1, np.int64)
    windows = sliding_window_view(word_ids.astype(np.uint64), REPEAT_WINDOW_WORDS)
    row_indices = offsets_to_row_indices(offsets).astype(np.uint64)
    hashes = row_indices[: len(windows)]
    for column in windows.T:
        hashes = hashes * _WINDOW_MULTIPLIER + column

    starts = np.flatnonzero(
        row_indices[: len(windows)] == row_indices[REPEAT_WINDOW_WORDS - 1 :]
    )
    starts = starts[_is_duplicated(pa.array(hashes[starts]))]
    candidates = np.column_stack([row_indices[starts], windows[starts]])
    key_type = pa.binary(candidates.itemsize * candidates.shape[1])
    keys = pa.Array.from_buffers(
        key_type, len(candidates), [None, pa.py_buffer(candidates.tobytes())]
    )
    starts = starts[_is_duplicated(keys)]

    is_repeated = np.zeros(len(word_ids), np.bool_)
    is_repeated[starts[:, None] + np.arange(REPEAT_WINDOW_WORDS)] = True
    return row_sums(is_repeated, offsets)


def _is_duplicated(values: pa.Array) -> np.ndarray:
    ids = values.dictionary_encode().indices.to_numpy()
    return np.bincount(ids)[ids] > 1
