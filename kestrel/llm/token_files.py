"""Token ids of a corpus in compact binary files.

A file is a row of chunks, each of some whole documents, then an index of the
chunks and a fixed-size tail.  Numbers are little-endian.

* chunk: ``documents, ids, blocks`` (uint32), then per document its id (int64),
  whether it has one (uint8) and its number of token ids (uint32); per block of
  1,024 ids its start in the chunk's data, smallest id, number of exceptions
  (uint32 each) and bit width (uint8); then the data.
* block: every id less the smallest one, packed at a width that holds most of
  them; then the places (uint16) and values (uint32) of those that need more.
* tail, big-endian: number of ids, number of the file in the corpus (int64 each),
  number of chunks (uint32) and ``TOKB``.  Before it stand the chunks' starts
  (uint64).

Spark's writer puts the chunks into files, so they can lie in any store it
knows and an interrupted write leaves nothing behind.  It ends each part with
one byte more, which the index accounts for.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.words import byte_letters, divide_texts, sums_by_text, take_runs
from kestrel.session import work_path
from kestrel.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
BLOCK_IDS = 1024
PACKED_SHARE = 0.97
END_ID = 0
# Words whose ids a task remembers, and bytes of text in a file.
KNOWN_WORDS = 300_000
MAX_FILE_TEXT = 256 << 20
# Bytes of text whose distinct words are encoded once, words that are Python strings
# at a time, and token ids in a chunk: memory follows them, the ids do not.
_RUN_BYTES = 8_000_000
_WORDS_AT_ONCE = 50_000
_CHUNK_IDS = 400_000
_BYTE_LETTERS = dict(enumerate(byte_letters()))
_HEAD, _TAIL, _MAGIC = "<3I", ">2qI4s", b"TOKB"
_TAIL_SIZE = struct.calcsize(_TAIL)


class WordEncoder:
    """Token ids of words.  The model sees a word once; of the words met first, about
    ``max_words`` are remembered for later texts."""

    def __init__(self, tokenizer: Tokenizer, max_words: int = KNOWN_WORDS):
        self._model, self._max_words = tokenizer.model, max_words
        self._words = pa.array([], pa.large_string())
        self._ids, self._lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        # The model's own memory of words would outlive it, and grow with every task of a worker.
        self._model._resize_cache(0)
        self.specials = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and each word's number of ids."""
        ids, ends, at = array("I"), array("q"), 0
        encoded = [word.encode("utf-8", "replace") for word in words]
        letters = b"".join(encoded).decode("latin-1").translate(_BYTE_LETTERS)
        tokenize, specials = self._model.tokenize, self.specials
        for word, raw in zip(words, encoded):
            end = at + len(raw)
            ids.extend([specials[word]] if word in specials else [token.id for token in tokenize(letters[at:end])])
            ends.append(len(ids))
            at = end
        return np.array(ids, np.uint32), np.diff(np.array(ends, np.int64), prepend=0)

    def encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for many distinct words, of which only new ones are encoded."""
        numbers = pc.index_in(words, self._words).fill_null(-1).to_numpy().astype(np.int64)
        is_new = numbers < 0
        new = words.filter(pa.array(is_new))
        parts = [self.encode(new[at:at + _WORDS_AT_ONCE].to_numpy(zero_copy_only=False).tolist())
                 for at in range(0, len(new), _WORDS_AT_ONCE)]
        ids, lengths = (np.concatenate(x) for x in zip((self._ids, self._lengths), *parts))
        numbers[is_new] = len(self._words) + np.arange(len(new))
        if len(self._words) < self._max_words:
            self._words, self._ids, self._lengths = pa.concat_arrays([self._words, new]), ids, lengths
        return take_runs(ids, lengths, numbers), lengths[numbers]


def spans(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive spans of items with about ``most`` as the sum of their sizes; a larger item is not divided."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1
    return pairwise(np.unique([0, *cuts, len(sizes)]).tolist())


def encode_texts(texts: pa.Array, encoder: WordEncoder) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token ids of some texts in a row and each text's number of ids, until all texts are done."""
    found = divide_texts(texts, list(encoder.specials))
    ids, lengths = encoder.encode_distinct(found.distinct)
    ids, lengths = take_runs(ids, lengths, found.words), sums_by_text(lengths[found.words], found.per_piece)
    sizes = sums_by_text(lengths[found.pieces], found.per_text)
    ends = np.append(0, np.cumsum(found.per_text))
    for first, last in spans(sizes, _CHUNK_IDS):
        yield take_runs(ids, lengths, found.pieces[ends[first]:ends[last]]), sizes[first:last]


def pack_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Starts, smallest ids, exception counts and widths of the blocks, and their data."""
    if not len(ids):
        none = np.empty(0, np.uint32)
        return none, none, none, none.astype(np.uint8), b""
    padded = np.append(ids, np.full(-len(ids) % BLOCK_IDS, ids[-1], np.uint32)).reshape(-1, BLOCK_IDS)
    lowest = padded.min(axis=1)
    above = padded - lowest[:, None]
    at = int(PACKED_SHARE * (BLOCK_IDS - 1))
    widths = np.ceil(np.log2(np.partition(above, at, axis=1)[:, at].astype(float) + 1)).astype(np.uint8)
    large = (above >> widths[:, None]) > 0
    counts = large.sum(axis=1).astype(np.uint32)
    parts: list[bytes] = [b""] * len(padded)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        kind = "<u2" if width <= 16 else "<u4"
        bits = np.unpackbits(above[own].astype(kind).view(np.uint8), axis=1, bitorder="little")
        bits = bits.reshape(len(own), BLOCK_IDS, -1)[:, :, :width]
        packed = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little")
        for i, row in zip(own.tolist(), packed):
            parts[i] = row.tobytes()
    for i in np.flatnonzero(counts).tolist():
        places = np.flatnonzero(large[i])
        parts[i] += places.astype("<u2").tobytes() + above[i, places].astype("<u4").tobytes()
    sizes = np.array([len(p) for p in parts], np.int64)
    return (np.cumsum(sizes) - sizes).astype(np.uint32), lowest, counts, widths, b"".join(parts)


def unpack_blocks(starts, lowest, counts, widths, data: bytes, n_ids: int) -> np.ndarray:
    """The ids that ``pack_blocks`` was given."""
    raw = np.frombuffer(data, np.uint8)
    above = np.zeros((len(starts), BLOCK_IDS), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        size = BLOCK_IDS * width // 8
        packed = raw[starts[own].astype(np.int64)[:, None] + np.arange(size)]
        kind, whole = ("<u2", 16) if width <= 16 else ("<u4", 32)
        bits = np.zeros((len(own), BLOCK_IDS, whole), np.uint8)
        bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(own), BLOCK_IDS, width)
        above[own] = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little").view(kind)
    for i in np.flatnonzero(counts).tolist():
        at, n = int(starts[i]) + BLOCK_IDS * int(widths[i]) // 8, int(counts[i])
        places = np.frombuffer(data, "<u2", n, at)
        above[i, places] = np.frombuffer(data, "<u4", n, at + 2 * n)
    return (above + lowest[:, None]).reshape(-1)[:n_ids]


def pack_chunk(doc_ids: list[int | None], sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """One chunk of whole documents."""
    starts, lowest, counts, widths, data = pack_blocks(ids)
    known = np.array([not pd.isna(d) for d in doc_ids], np.uint8)
    numbers = np.array([int(d) if k else 0 for d, k in zip(doc_ids, known)], "<i8")
    return b"".join([struct.pack(_HEAD, len(doc_ids), len(ids), len(starts)), numbers.tobytes(), known.tobytes(),
                     sizes.astype("<u4").tobytes(), starts.astype("<u4").tobytes(), lowest.astype("<u4").tobytes(),
                     counts.astype("<u4").tobytes(), widths.tobytes(), data])


def unpack_chunk(chunk: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, their numbers of token ids, and all token ids in a row."""
    n_docs, n_ids, n_blocks = struct.unpack_from(_HEAD, chunk)
    at, parts = struct.calcsize(_HEAD), []
    for kind, n in (("<i8", n_docs), ("u1", n_docs), ("<u4", n_docs), *[("<u4", n_blocks)] * 3, ("u1", n_blocks)):
        parts.append(np.frombuffer(chunk, kind, n, at))
        at += parts[-1].nbytes
    numbers, known, sizes, *blocks = parts
    docs = [n if k else None for n, k in zip(numbers.tolist(), known.tolist())]
    return docs, sizes.astype(np.int64), unpack_blocks(*blocks, chunk[at:], n_ids)


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = END_ID) -> None:
    """Encode the whole texts of ``docs`` and write them in ascending ``doc_id`` order.

    ``vocabulary`` is the path of a byte-level BPE file in the tokenizers JSON
    format, readable on every executor.  ``end_id`` ends every document; null
    and empty texts have it alone.  Documents without an id come first.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(Tokenizer.from_file(vocabulary))
        starts, end, total = [], 0, 0
        for batch in batches:
            doc_ids, texts, at = batch.column("doc_id").to_pylist(), batch.column("text"), 0
            runs = spans(pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64), _RUN_BYTES)
            for ids, sizes in chain.from_iterable(encode_texts(texts[a:b], encoder) for a, b in runs):
                own = doc_ids[at:at + len(sizes)]
                at += len(own)
                chunk = pack_chunk(own, sizes + 1, np.insert(ids, np.cumsum(sizes), end_id))
                starts.append(end)
                end += len(chunk) + 1
                total += len(ids) + len(own)
                yield pa.record_batch({"part": pa.array([chunk], pa.binary())})
        if starts:
            tail = struct.pack(_TAIL, total, TaskContext.get().partitionId(), len(starts), _MAGIC)
            yield pa.record_batch({"part": pa.array([np.array(starts, "<u8").tobytes() + tail], pa.binary())})

    order = F.col("doc_id").asc_nulls_first()
    # A file is read as one value, so it must stay far below 2 GB.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    usual = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = [size // MAX_FILE_TEXT + 1] if size // MAX_FILE_TEXT >= usual else []
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*parts, order, F.xxhash64("text"))
     .sortWithinPartitions(order, F.xxhash64("text")).mapInArrow(chunks, "part binary")
     .select(F.col("part").cast("string")).write.text(path))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, the ids as little-endian uint32 ``ids`` (null unless
    ``with_ids``) and their checksum ``ids_crc32``."""
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, content in zip(batch["part"], batch["content"]):
                *_, n, _ = struct.unpack_from(_TAIL, content, len(content) - 1 - _TAIL_SIZE)
                index = len(content) - 1 - _TAIL_SIZE - 8 * n
                starts = [*np.frombuffer(content, "<u8", n, index).tolist(), index]
                before = 0
                for a, b in zip(starts, starts[1:]):
                    docs, sizes, ids = unpack_chunk(content[a:b - 1])
                    ends = np.cumsum(sizes)
                    raw = memoryview(ids.astype("<u4").tobytes())
                    own = [raw[4 * (e - s):4 * e] for s, e in zip(sizes.tolist(), ends.tolist())]
                    yield pd.DataFrame({
                        "doc_id": pd.array(docs, "Int64"), "part": part, "start": before + ends - sizes,
                        "n_tokens": sizes, "ids": [bytes(x) for x in own] if with_ids else None,
                        "ids_crc32": [zlib.crc32(x) for x in own]})
                    before += int(ends[-1])

    number = lambda back: F.conv(F.hex(F.substring("content", back, 8)), 16, 10).cast("long")
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(
        number(-1 - _TAIL_SIZE).alias("total"), number(7 - _TAIL_SIZE).alias("part"), "content")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = files.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("begin"))
    return (files.select("part", "content")
            .mapInPandas(documents, "doc_id long, part long, start long, n_tokens long, ids binary, ids_crc32 long")
            .join(begins, "part")
            .select("doc_id", (F.col("start") + F.col("begin")).alias("start"), "n_tokens", "ids", "ids_crc32"))


def encode_corpus(docs: DataFrame, vocabulary: str, path: str) -> DataFrame:
    """Write token files for ``docs`` and read back ``doc_id``, ``start``,
    ``n_tokens`` and the ids' checksum ``ids_crc32`` of every document."""
    write_token_files(docs, vocabulary, path)
    return read_token_files(docs.sparkSession, path, with_ids=False).drop("ids")


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus's token files."""
    return encode_corpus(read_table(spark, root, "documents"),
                         os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), work_path(spark, "tokens"))
