"""Tokenisation that encodes each distinct piece of text once, since most words in a corpus recur."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeprep.llm.arrays import lengths_to_offsets, to_list_array, iter_slices

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Bytes of text whose pieces are deduplicated together. Larger batches find more duplicates, but
# memory use is about ten times the batch size.
POOLED_BYTES = 14 << 20

# Bytes of distinct pieces held as Python objects at a time.
PIECE_SLICE_BYTES = 1 << 17

# Maps a string array to a list array with one list per string.
ArrayTransform = Callable[[pa.Array], pa.Array]


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return a vocabulary file's path on the submitting machine, by default in ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def encode_pieces(
    texts: pa.Array, split: ArrayTransform, encode: ArrayTransform
) -> pa.ListArray:
    """Return each text's token ids: pre-tokenise with ``split``, then ``encode`` distinct pieces."""
    pieces = pa.chunked_array(map(split, iter_slices(texts)), pa.list_(pa.string()))
    offsets = lengths_to_offsets(pc.list_value_length(pieces))
    dict_encoded = pc.list_flatten(pieces).dictionary_encode().combine_chunks()
    del pieces
    pa.default_memory_pool().release_unused()
    if not len(dict_encoded):
        return to_list_array(np.empty(0, np.int32), offsets)
    token_ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return to_list_array(token_ids.values, token_ids.offsets.to_numpy()[offsets])


def make_chunked_encoder(encode: ArrayTransform) -> ArrayTransform:
    return lambda pieces: pa.concat_arrays(
        map(encode, iter_slices(pieces, PIECE_SLICE_BYTES))
    )
