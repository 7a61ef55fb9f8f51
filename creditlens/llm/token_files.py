"""Writes a corpus as compressed token ids that a training job can read document by document.

Every document is encoded and compressed by itself, so that one document can be read without its
neighbours.  Short documents compress well only because all share a Zstandard dictionary, trained on a sample
of encoded documents.  A file holds

* the magic ``TOKENS01``, the width of an id in bytes, and the SHA-256 of the dictionary,
* one compressed frame of little-endian ids for each document,
* the index, an Arrow table of ``key``, ``n_tokens`` and ``end`` (where the frame ends), and its position.

The folder also holds the dictionary under its hash, and the table ``manifest`` of all files.  Only files
listed there count: a task that was lost or ran twice may leave another one behind.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import sys
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from tokenizers import Tokenizer

from creditlens.llm.frames import even_sample
from creditlens.session import stage

VOCABULARY = "byte_bpe_50k.json"
MAGIC = b"TOKENS01"
_HEADER, _TRAILER = "<8sB32s", "<Q8s"
#: Compressed size that a file is meant to have.
FILE_BYTES = 64 << 20
#: The dictionary is trained on about so many documents and at most so many bytes of each.
SAMPLE_DOCS, SAMPLE_BYTES = 2_000, 16 << 10
DICTIONARY_BYTES = 64 << 10
#: Texts are encoded in pieces of about so many characters; ids are read in batches of about so many bytes.
PIECE_CHARS, BATCH_BYTES = 4 << 20, 8 << 20
#: Characters of encoded words that a process remembers.
REMEMBERED_CHARS = 16 << 20

#: Where white space begins in a text; tokenizers take four separators for signs that Python's ``\s`` takes in.
_WORD_END = re.compile(r"(?<=[\S\x1c-\x1f])(?=[^\S\x1c-\x1f])")
#: Bytes by kind: white space, letters and digits, and signs that tokenizers never join with a letter or digit
#: before them; an apostrophe they may.
_BLANK, _LETTER, _SIGN = 1, 2, 3
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[list(b" \t\n\v\f\r")] = _BLANK
_KINDS[[c for c in range(128) if chr(c).isalnum()]] = _LETTER
_KINDS[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")] = _SIGN
#: White space of two and of three bytes.
_WIDE_BLANKS = [[int.from_bytes(c.encode()) for c in map(chr, range(128, 0x3001)) if c.isspace() and len(c.encode()) == n] for n in (2, 3)]


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def text_pieces(text: str) -> Iterator[str]:
    """A text in pieces of about ``PIECE_CHARS``, cut only where white space begins."""
    start = 0
    while len(text) - start > PIECE_CHARS and (cut := _WORD_END.search(text, start + PIECE_CHARS)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _word_starts(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 texts whether a word starts there: where white space begins, or punctuation after a word."""
    kind = _KINDS[data]
    starts = np.zeros(len(data), dtype=bool)
    starts[1:] = (kind[1:] == _BLANK) & (kind[:-1] != _BLANK) | (kind[1:] == _SIGN) & (kind[:-1] == _LETTER)
    # White space may also go on after a wide blank.
    after = np.flatnonzero(starts[1:] & (data[:-1] >= 0x80)) + 1
    last = data[after - 1] + (data[after - 2].astype(np.int64) << 8)
    wide = np.isin(last, _WIDE_BLANKS[0]) | np.isin(last + (data[after - 3].astype(np.int64) << 16), _WIDE_BLANKS[1])
    starts[after[wide]] = False
    return starts


class Encoder:
    """Encodes texts with a tokenizer that always splits them where white space begins, and words from punctuation behind them.

    So a word with the white space before it has the same ids in every text, and the tokenizer sees each
    word once for as long as it is remembered.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(special) or "(?!)").search
        vocab = self._tokenizer.get_vocab()
        self._lengths = np.zeros(max(vocab.values(), default=0) + 1, dtype=np.int64)
        self._lengths[list(vocab.values())] = list(map(len, vocab))
        self._known: dict[bytes, bytes] = {}
        self._held = 0

    def _ids(self, texts: list[str]) -> list[bytes]:
        code = "H" if self.width == 2 else "I"
        out = [array(code, found.ids) for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if sys.byteorder == "big":
            for ids in out:
                ids.byteswap()
        return [ids.tobytes() for ids in out]

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words.

        Words that begin with white space are encoded as one text, which is faster.  The tokens' lengths tell where each
        word ends; if they don't, as in a vocabulary that is not of bytes, the words are encoded one by one.
        """
        texts = [w.decode() for w in words]
        alone = [not w[:1].isspace() or t[-1].isspace() for t, w in zip(texts, words)]
        chained = [w for w, a in zip(words, alone) if not a]
        ids = np.array(self._tokenizer.encode_batch_fast([b"".join(chained).decode()], add_special_tokens=False)[0].ids, dtype=f"<u{self.width}")
        ends, word_ends = np.cumsum(self._lengths[ids]), np.cumsum([len(w) for w in chained], dtype=np.int64)
        last = np.searchsorted(ends, word_ends)
        if len(chained) and last[-1] < len(ends) and (ends[last] == word_ends).all():
            raw, places = ids.tobytes(), [0, *((last + 1) * self.width).tolist()]
            self._known.update((w, raw[a:b]) for w, a, b in zip(chained, places, places[1:]))
        else:
            alone = [True] * len(words)
        rest = [(w, t) for w, t, a in zip(words, texts, alone) if a]
        self._known.update(zip([w for w, _ in rest], self._ids([t for _, t in rest])))
        self._held += sum(map(len, words))

    def _words_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word; those not known yet are learnt."""
        found = words.dictionary_encode()
        different = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._held > REMEMBERED_CHARS:
            self._known, self._held = {}, 0
        self._learn([w for w in different if w not in self._known])
        return pa.array(map(self._known.__getitem__, different), pa.binary()).take(found.indices)

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian integers of ``width`` bytes; none for null and empty texts."""
        # A special token may hold white space or punctuation, so texts with one are not taken apart.
        whole = {i: b"".join(self._ids(list(text_pieces(t)))) for i, t in enumerate(texts) if t and self._special(t)}
        plain = [b"" if t is None or i in whole else t.encode() for i, t in enumerate(texts)]
        ends = np.cumsum([0, *map(len, plain)])
        data = np.frombuffer(b"".join(plain), dtype=np.uint8)
        ids, places, held, start, size = [], np.zeros(len(ends), dtype=np.int64), 0, 0, PIECE_CHARS
        while start < len(data):
            part = data[start : start + size]
            starts = np.append(_word_starts(part), start + len(part) == len(data))
            low, high = np.searchsorted(ends, [start, start + len(part)], side="right")
            starts[ends[low:high] - start] = True
            cuts = np.flatnonzero(starts).astype(np.int32)
            if not len(cuts):
                size *= 2  # a word longer than that
                continue
            offsets = np.append(np.int32(0), cuts)
            found = self._words_ids(pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(part)]))
            after = np.frombuffer(found.buffers()[1], dtype=np.int32)[: len(offsets)]
            places[low:high] = held + after[np.searchsorted(offsets, ends[low:high] - start)]
            ids.append(found.buffers()[2].to_pybytes()[: after[-1]])
            held, start, size = held + int(after[-1]), start + int(cuts[-1]), PIECE_CHARS
        joined = b"".join(ids)
        return [whole.get(i, joined[a:b]) for i, (a, b) in enumerate(zip(places.tolist(), places[1:].tolist()))]

    def encode(self, text: str | None) -> bytes:
        """The ids of one text, as ``encode_all`` gives them."""
        return self.encode_all([text])[0]


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary for ``samples``; too few to train on serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if len(content) >= 8 else None


def _folder(path: str) -> tuple[FileSystem, str]:
    fs, folder = FileSystem.from_uri(path)
    return fs, folder.rstrip("/")


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = 0, key: str = "doc_id", text: str = "text", file_bytes: int = FILE_BYTES
) -> None:
    """Write the ids of every row of ``docs`` to token files in the new folder ``path``, in ascending ``key`` order.

    ``path`` is a folder, or its address, that all executors can write to.  ``vocabulary`` is the file of
    a tokenizer that splits texts where white space begins, by default the one in the folder that TOKENIZER_DIR names.
    Each document is followed by ``end_id``; null and empty texts consist of it alone.  Strings of special
    tokens in a text become those tokens, as the tokenizer has it.  Null keys come first, and rows
    with equal keys are all written, in any order.  Other columns are not.  An empty table gives a folder without
    token files.
    """
    vocabulary = _vocabulary(vocabulary)
    width = _encoder(vocabulary).width
    end = end_id.to_bytes(width, "little")
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    @F.arrow_udf("binary")
    def ids_of(texts: pa.Array) -> pa.Array:
        return pa.array([ids + end for ids in _encoder(vocabulary).encode_all(texts.to_pylist())], type=pa.binary())

    sample = even_sample(rows, "key", SAMPLE_DOCS).limit(2 * SAMPLE_DOCS)  # repeated keys share a hash
    samples = [bytes(r[0]) for r in sample.select(F.substring(ids_of("text"), 1, SAMPLE_BYTES)).collect()]
    content = train_dictionary(samples)
    digest = hashlib.sha256(content).digest()
    fs, folder = _folder(path)
    fs.create_dir(folder, recursive=True)
    with fs.open_output_stream(f"{folder}/dictionary-{digest.hex()}") as out:
        out.write(content)

    @F.arrow_udf("struct<n_tokens: long, frame: binary>")
    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(content))
        counts, frames = [], []
        for ids in _encoder(vocabulary).encode_all(texts.to_pylist()):
            counts.append(len(ids) // width + 1)
            frames.append(compressor.compress(ids + end))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(frames, pa.binary())], names=["n_tokens", "frame"])

    # Written once: the range shuffle below looks at its rows twice, and encoding is the dear part.
    frames = rows.select("key", compress("text").alias("found"), F.monotonically_increasing_id().alias("row"))
    frames = stage(frames.select("key", "row", "found.*"), "token_files")
    files = max(1, -(-(frames.agg(F.sum(F.octet_length("frame"))).first()[0] or 0) // file_bytes))
    # ``row`` deals the rows of one key over several files.
    ordered = frames.repartitionByRange(files, "key", "row").sortWithinPartitions("key", "row")
    header = struct.pack(_HEADER, MAGIC, width, digest)
    key_type = to_arrow_type(docs.schema[key].dataType)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name, out, position = f"part-{part:06d}-{uuid.uuid4().hex}.tokens", None, len(header)
        index = []
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                out = _folder(path)[0].open_output_stream(f"{_folder(path)[1]}/{name}")
                out.write(header)
            frames = batch["frame"].to_pylist()
            out.write(b"".join(frames))
            ends = position + np.cumsum([len(f) for f in frames])
            position = int(ends[-1])
            index.append(pa.record_batch([batch["key"].cast(key_type), batch["n_tokens"], pa.array(ends)], names=["key", "n_tokens", "end"]))
        if out is None:
            return
        table = pa.Table.from_batches(index)
        with pa.ipc.new_stream(out, table.schema) as writer:
            writer.write_table(table)
        out.write(struct.pack(_TRAILER, position, MAGIC))
        out.close()
        tokens = int(np.sum(table["n_tokens"].to_numpy()))
        yield pa.record_batch([[part], [name], [table.num_rows], [tokens]], names=["part", "file", "documents", "tokens"])

    written = ordered.select("key", "n_tokens", "frame").mapInArrow(write, "part long, file string, documents long, tokens long")
    written.coalesce(files).write.parquet(f"{path.rstrip('/')}/manifest")


class TokenFile:
    """One token file, opened for reading single documents."""

    def __init__(self, path: str, name: str):
        fs, folder = _folder(path)
        self._file = fs.open_input_file(f"{folder}/{name}")
        size = self._file.size()
        _, self.width, digest = struct.unpack(_HEADER, self._file.read_at(struct.calcsize(_HEADER), 0))
        end, magic = struct.unpack(_TRAILER, self._file.read_at(struct.calcsize(_TRAILER), size - struct.calcsize(_TRAILER)))
        with fs.open_input_stream(f"{folder}/dictionary-{digest.hex()}") as stored:
            content = stored.read()
        if magic != MAGIC or hashlib.sha256(content).digest() != digest:
            raise ValueError(f"{name} is incomplete, or its dictionary is another one")
        self.index = pa.ipc.open_stream(self._file.read_at(size - struct.calcsize(_TRAILER) - end, end)).read_all()
        self._ends = np.concatenate([[struct.calcsize(_HEADER)], self.index["end"].to_numpy()])
        self._decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(content))

    def document(self, place: int) -> np.ndarray:
        """The ids of the document at ``place`` in the index; nothing else is read."""
        start, end = int(self._ends[place]), int(self._ends[place + 1])
        return np.frombuffer(self._decompressor.decompress(self._file.read_at(end - start, start)), dtype=f"<u{self.width}")

    def close(self) -> None:
        self._file.close()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a folder of token files: ``key``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before.  ``ids`` are little-endian unsigned 32-bit integers,
    as ``numpy.frombuffer(ids, "<u4")`` reads them.  A folder without token files gives an empty table with keys of type long.
    """
    manifest = spark.read.parquet(f"{path.rstrip('/')}/manifest")
    # One row a file of FILE_BYTES, so this table stays small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    first = manifest.select("file").first()
    if first is None:
        return spark.createDataFrame([], "key long, start long, n_tokens long, ids binary")
    sample = TokenFile(path, first.file)
    key_type = sample.index.schema.field("key").type
    sample.close()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                source = TokenFile(path, name)
                counts = source.index["n_tokens"].to_numpy()
                starts = start + np.cumsum(counts) - counts
                # Cut where the ids read so far pass another multiple of the batch size.
                cuts = np.flatnonzero(np.diff((starts - start) * 4 // BATCH_BYTES)) + 1
                for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(counts)]):
                    ids = [source.document(i).astype("<u4").tobytes() for i in range(low, high)]
                    keys = source.index["key"].slice(low, high - low).combine_chunks()
                    yield pa.record_batch([keys, pa.array(starts[low:high]), pa.array(counts[low:high]), pa.array(ids, pa.binary())], names=["key", "start", "n_tokens", "ids"])
                source.close()

    schema = f"key {from_arrow_type(key_type).simpleString()}, start long, n_tokens long, ids binary"
    return files.select("file", "start").repartition(manifest.count(), "file").mapInArrow(read, schema)
