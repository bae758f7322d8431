"""Store token ids in length-delimited binary records, with a separate index for random access.

A record is framed as in TFRecord, little-endian, but with zlib's CRC-32 in place of CRC-32C::

    uint64 length | uint32 masked CRC of the length | payload | uint32 masked CRC of the payload

The mask rotates a checksum and adds a constant, so that error detection stays reliable for data
with embedded checksums. The payload is::

    uint8 1 if there is a doc_id | int64 doc_id | uint8 bytes per id, 2 or 4 | the ids, unsigned

A dataset is a directory with record files in ``records/`` and a Parquet table in ``index/``. The
index is committed last and lists every file, so it is the source of truth for the dataset.
"""

import struct
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable
from functools import cached_property, partial
from itertools import chain, groupby
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from lakeprep.llm.arrays import (
    Batches,
    lengths_to_offsets,
    get_lengths,
    to_list_array,
    chunk_by_size,
)
from lakeprep.llm.frames import to_valid_utf8
from lakeprep.llm.pieces import POOLED_BYTES, encode_pieces, make_chunked_encoder
from lakeprep.llm.udfs import map_slices
from lakeprep.sources import files
from lakeprep.sources.scratch import working_tables
from lakeprep.sources.zone import write_table

# The constant that TFRecord and LevelDB add to a rotated checksum.
CHECKSUM_MASK = 0xA282EAD8

# Approximate number of bytes a task encodes, writes or reads at a time.
CHUNK_BYTES = 2 << 20

_HEADER_FORMAT = "<?qB"
_NULL_ID_SENTINEL = -(1 << 63)
_WORD_PUNCTUATION_PATTERN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ɏ]+)(?P<marks>[!-/:-@]*)$"
_PROBE_TEXT = "It's  Été,\tSO?! 42\nends."
_RECORD_SCHEMA = "doc_id long, shard int, record binary"
_INDEX_SCHEMA = "doc_id long, shard int, file string, offset long, length long, start long, n_tokens long"
_SEQUENCE_SCHEMA = "doc_id long, start long, token_ids array<int>"


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def tokenize(
    documents: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    *,
    by_words: bool = False,
) -> DataFrame:
    """Add ``token_ids``: the token ids of the full ``text``, followed by ``eos_id``.

    A null or empty text gets only the EOS id. ``by_words`` tokenises each distinct word once, which
    is many times faster. It raises ``ValueError`` unless the tokenizer lower-cases, drops whitespace
    and splits letters from punctuation, since only then are the ids the same.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if by_words and not _Tokenizer(definition).works_by_words():
        raise ValueError(f"{tokenizer_file} does not tokenise words independently")
    encode = partial(_Tokenizer(definition).encode, by_words, eos_id)
    ids = map_slices(encode, "array<int>", to_valid_utf8(), POOLED_BYTES)
    return documents.withColumn("token_ids", ids)


def write_records(sequences: DataFrame, dataset_dir: str) -> DataFrame:
    """Write a record for each row of ``doc_id`` and ``token_ids``, and return the index.

    Records are sorted by id across shards, nulls first. Rows that share an id are all kept, even
    exact duplicates. A null sequence is treated as empty; a null or negative token id is rejected.
    The index has ``doc_id``, ``shard``, ``file``, the record's ``offset`` and ``length`` in bytes,
    ``start`` (the global token offset) and ``n_tokens``. It overwrites any existing index in the
    directory. The number of shards equals the number of shuffle partitions.

    Each task attempt writes its own file, so losing an executor cannot corrupt the output. The
    directory must be on a file system that PyArrow can access from the executors.
    """
    spark = sequences.sparkSession
    sequences = sequences.select(F.col("doc_id").cast("long"), "token_ids")
    # Spark's built-in range partitioning would rerun tokenisation just to sample the ids.
    n_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    boundaries = _compute_shard_boundaries(sequences, n_shards)
    records = sequences.mapInArrow(partial(_encode_records, boundaries), _RECORD_SCHEMA)
    shards = records.repartitionById(n_shards, "shard").sortWithinPartitions(
        "doc_id", "record"
    )
    write_shard = partial(_write_shard, _records_uri(spark, dataset_dir))
    with working_tables(spark) as store:
        entries = store(shards.mapInArrow(write_shard, _INDEX_SCHEMA))

        # The unpartitioned window only processes one row per shard.
        totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
        shard_start = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
        index = entries.join(
            F.broadcast(totals.select("shard", shard_start.alias("before"))), "shard"
        )
        index = index.withColumn("start", F.col("start") + F.col("before")).select(
            entries.columns
        )
        return write_table(index, files.join(dataset_dir, "index"))


def read_records(
    spark: SparkSession, dataset_dir: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``token_ids`` for every record, validating its checksums.

    With a seed, records are returned in a pseudo-random order that depends only on the seed. Only
    the index is shuffled; each record is then fetched by its offset.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(files.join(dataset_dir, "index"))
    sort_keys = [F.col("shard"), F.col("offset")]
    if shuffle_seed is not None:
        sort_keys.insert(0, F.xxhash64("doc_id", "start", F.lit(shuffle_seed)))
    # The index is far smaller than the data it points to, so Spark must not coalesce its partitions.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = index.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return index.mapInArrow(
        partial(_read_indexed_records, _records_uri(spark, dataset_dir)),
        _SEQUENCE_SCHEMA,
    )


def masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return struct.pack(
        "<I", ((checksum >> 15 | checksum << 17) + CHECKSUM_MASK) & 0xFFFFFFFF
    )


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Encode one token sequence as a framed record."""
    if (
        ids.dtype.kind not in "iu"
        or ids.min(initial=0) < 0
        or ids.max(initial=0) >= 1 << 31
    ):
        raise ValueError(
            f"document {doc_id} has a token id that is null or out of range"
        )
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    header = struct.pack(_HEADER_FORMAT, doc_id is not None, doc_id or 0, width)
    payload = header + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + masked_checksum(length) + payload + masked_checksum(payload)


def decode_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Validate one record and return its ``doc_id`` and token ids."""
    length, payload = record[:8], record[12:-4]
    if record[8:12] != masked_checksum(length):
        raise CorruptRecordError("the length of a record fails its checksum")
    if struct.pack("<Q", len(payload)) != length or record[-4:] != masked_checksum(
        payload
    ):
        raise CorruptRecordError(
            "the payload of a record is cut short or fails its checksum"
        )
    has_id, doc_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
    ids = np.frombuffer(payload[struct.calcsize(_HEADER_FORMAT) :], f"<u{width}")
    return doc_id if has_id else None, ids


class _Tokenizer:
    """Tokenizer wrapper that is serialised as its JSON definition and loaded lazily on executors."""

    def __init__(self, definition: str) -> None:
        self._definition = definition

    def encode(self, by_words: bool, eos_id: int, texts: pa.Array) -> pa.Array:
        ids = self._by_words(texts) if by_words else self._as_wholes(texts)
        offsets = ids.offsets.to_numpy()
        return to_list_array(
            np.insert(ids.values, offsets[1:], eos_id),
            offsets + np.arange(len(offsets)),
        )

    def works_by_words(self) -> bool:
        return self._by_words(pa.array([_PROBE_TEXT])) == self._as_wholes(
            pa.array([_PROBE_TEXT])
        )

    def _as_wholes(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._ids_of_text, texts.to_pylist()), pa.list_(pa.int32()))

    def _by_words(self, texts: pa.Array) -> pa.Array:
        def encode_parts(parts: pa.Array) -> pa.Array:
            ids = map(self._ids_of_part, parts.to_numpy(zero_copy_only=False))
            return pa.array(ids, pa.list_(pa.int32()))

        def encode_words(words: pa.Array) -> pa.Array:
            return encode_pieces(
                words, _split_trailing_punctuation, make_chunked_encoder(encode_parts)
            )

        return encode_pieces(texts, pc.ascii_split_whitespace, encode_words)

    def _ids_of_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_part(self, part: str) -> list[int]:
        """Encode a word part. Lower-case ASCII letters are already a pre-token and need only the model."""
        if part.isascii() and part.isalpha():
            return [token.id for token in self._tokenizer.model.tokenize(part)]
        return self._ids_of_text(part)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into lower-cased letters and trailing punctuation, or ``["", word]`` if unmatched."""
    letters, punctuation = pc.extract_regex(words, _WORD_PUNCTUATION_PATTERN).flatten()
    parts = pa.concat_arrays(
        [pc.ascii_lower(letters).fill_null(""), pc.coalesce(punctuation, words)]
    )
    interleaved_indices = np.arange(len(parts)).reshape(2, -1).T.ravel()
    return to_list_array(parts.take(interleaved_indices), 2 * np.arange(len(words) + 1))


def _records_uri(spark: SparkSession, dataset_dir: str) -> str:
    """Return the PyArrow-compatible URI of the records directory."""
    scheme, _, rest = files.qualify_path(
        spark, files.join(dataset_dir, "records")
    ).partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"


def _compute_shard_boundaries(sequences: DataFrame, n_shards: int) -> list[int]:
    """Return the ``doc_id`` boundaries that give shards roughly equal row counts."""
    quantiles = [shard / n_shards for shard in range(1, n_shards + 1)]
    boundaries = F.percentile_approx(
        F.coalesce("doc_id", F.lit(_NULL_ID_SENTINEL)), quantiles, 100 * n_shards
    )
    return (sequences.agg(boundaries).first()[0] or [])[:-1]


def _encode_records(limits: list[int], batches: Batches) -> Batches:
    """Encode each row as a record and assign it to a shard using the boundaries in ``limits``.

    An id equal to one or more boundaries is distributed across the adjoining shards. Each shard
    gets the same records regardless of input order, so task retries are deterministic.
    """
    digest_counts = Counter()

    def assign_shard(doc_id: int, record: bytes) -> int:
        first = bisect_left(limits, doc_id)
        last = bisect_right(limits, doc_id)
        if first == last:
            return first
        digest = xxh3_64_intdigest(record)
        digest_counts[digest] += 1
        return first + (digest + digest_counts[digest]) % (last - first + 1)

    for batch in _rebatch_by_size(
        batches, lambda rows: 4 * get_lengths(rows["token_ids"])
    ):
        ids = (np.asarray(row.values) for row in batch["token_ids"].fill_null([]))
        records = list(map(frame, batch["doc_id"].to_pylist(), ids))
        shards = map(
            assign_shard,
            batch["doc_id"].fill_null(_NULL_ID_SENTINEL).to_pylist(),
            records,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": pa.array(shards, pa.int32()),
                "record": records,
            }
        )


def _write_shard(uri: str, batches: Batches) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    file_system, records_dir = FileSystem.from_uri(uri)
    file_system.create_dir(records_dir)
    file_name = (
        f"shard-{first_batch['shard'][0].as_py():05d}-{uuid.uuid4().hex}.records"
    )
    byte_offset = token_offset = 0
    with file_system.open_output_stream(f"{records_dir}/{file_name}") as sink:
        for batch in _rebatch_by_size(
            chain([first_batch], batches), lambda rows: get_lengths(rows["record"])
        ):
            records = batch["record"].to_pylist()
            sink.write(b"".join(records))
            byte_offsets = byte_offset + lengths_to_offsets(
                [len(record) for record in records]
            )
            token_offsets = token_offset + lengths_to_offsets(
                [len(decode_record(record)[1]) for record in records]
            )
            byte_offset, token_offset = byte_offsets[-1], token_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "file": pa.repeat(file_name, len(records)),
                    "offset": byte_offsets[:-1],
                    "length": np.diff(byte_offsets),
                    "start": token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                }
            )


def _read_indexed_records(uri: str, batches: Batches) -> Batches:
    file_system, records_dir = FileSystem.from_uri(uri)
    for entries in _rebatch_by_size(batches, lambda rows: rows["length"]):
        doc_ids, ids = zip(*_fetch_records(file_system, records_dir, entries))
        flat_ids = np.concatenate(ids).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": entries["start"],
                "token_ids": to_list_array(
                    flat_ids, lengths_to_offsets(list(map(len, ids)))
                ),
            }
        )


def _rebatch_by_size(
    batches: Batches, get_row_sizes: Callable[[pa.RecordBatch], ArrayLike]
) -> Batches:
    """Yield batches of about ``CHUNK_BYTES``, then release unused Arrow memory."""
    for batch in batches:
        yield from (
            batch[chunk] for chunk in chunk_by_size(get_row_sizes(batch), CHUNK_BYTES)
        )
    pa.default_memory_pool().release_unused()


def _fetch_records(
    file_system: FileSystem, records_dir: str, entries: pa.RecordBatch
) -> list[tuple]:
    """Return decoded records in entry order, opening each file once and reading it in offset order."""
    locations = list(
        zip(*(entries[column].to_pylist() for column in ("file", "offset", "length")))
    )
    records = {}
    for file_name, file_locations in groupby(
        sorted(locations), key=lambda location: location[0]
    ):
        with file_system.open_input_file(f"{records_dir}/{file_name}") as source:
            for _, offset, length in file_locations:
                try:
                    records[file_name, offset, length] = decode_record(
                        source.read_at(length, offset)
                    )
                except CorruptRecordError as error:
                    raise CorruptRecordError(
                        f"{file_name} at byte {offset}: {error}"
                    ) from None
    return [records[location] for location in locations]
