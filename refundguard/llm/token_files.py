"""Token ids in compact binary files.

A file holds blocks of consecutive documents, in ascending ``doc_id`` order or
in the order in which they were stored.
Within a block, ids are ranked by how often they occur; ranks are stored in
one to four bytes each, low byte first, and their lengths in separate control
bytes, two bits per id. Frequent ids thus take one byte. A block carries its
ranked ids, so it can be read alone. The container is Parquet, written by
Spark's committer, with a column for each part of a block.
"""

from __future__ import annotations

import os
import re
import string
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from refundguard.llm.tables import pass_few_rows, read_table
from refundguard.session import work_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 4_000_000
_KEPT_WORDS = 250_000

# A word with the space before it, or a line break.
_WORDS = re.compile(r" ?[^ \n]+|\n").findall
# In plain text, what the usual byte-level tokenizers merge by itself.
_LETTERS = string.ascii_letters + "ÄÖÜßäöüÀÂÇÉÈÊËÎÏÔÙÛàâçéèêëîïôùûÁÍÑÓÚáíñóú"
_MARKS = re.escape(string.punctuation)
_PIECES = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[0-9]+| ?[{_MARKS}]+|\n").findall
_NOT_PLAIN = re.compile(rf"[^ \n0-9{_LETTERS}{_MARKS}]").search
_PROBE = "it's 10,5 a-b (c1)\n'tis"

BLOCK_SCHEMA = (
    "part int, block int, doc_ids array<long>, n_tokens array<int>, n_ids long, "
    "ranked binary, control binary, data binary"
)

# Byte lengths of the four ids that one control byte describes.
_LENGTHS = np.array([[(c >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for c in range(256)], dtype=np.uint8)


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``ranked, control, data`` of an array of ids."""
    counts = np.bincount(ids)
    by_count = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), dtype="<u4")
    rank_of[by_count] = np.arange(len(by_count))
    ranks = rank_of[ids]
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    codes[:len(ids)] = lengths - 1
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    # No more bytes of a rank are looked at than the longest one has.
    width = 2 if len(by_count) <= 0x10000 else 4
    parts = ranks.astype(f"<u{width}").view(np.uint8)
    data = parts[(np.arange(width, dtype=np.uint8) < lengths[:, None]).reshape(-1)]
    return by_count.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack_ids(ranked: bytes, control: bytes, data: bytes, n_ids: int) -> np.ndarray:
    lengths = _LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:n_ids]
    ends = np.cumsum(lengths, dtype=np.int64)
    stored = np.frombuffer(data, dtype=np.uint8)
    ranks = np.zeros(n_ids, dtype=np.uint32)
    for byte in range(4):
        longer = np.flatnonzero(lengths > byte)
        ranks[longer] |= stored[ends[longer] - lengths[longer] + byte].astype(np.uint32) << (8 * byte)
    return np.frombuffer(ranked, dtype="<u4")[ranks]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Ids(dict):
    """Encoded ids by text, worked out when first asked for. When full, it starts
    anew and takes over what is asked for again."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, text: str) -> bytes:
        if len(self) >= _KEPT_WORDS:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(text)
        self[text] = ids = self.encode(text) if ids is None else ids
        return ids


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer never merges across a space or line break that stands
    alone between other characters, so words on either side can be encoded by
    themselves and remembered. Texts with other white space are encoded whole.
    If the tokenizer keeps letters, digits and marks apart, as most do, plain
    text is looked up in these smaller pieces.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = self.tokenizer.model.tokenize
        self.whole = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.words, self.pieces = _Ids(self._word), _Ids(self._piece)
        # How the model writes the characters of plain text.
        self.written = str.maketrans({c: "".join(p for p, _ in self.split(c)) for c in f" \n{string.printable[:94]}{_LETTERS}"})
        self.apart = [p for p, _ in self.split(_PROBE)] == [p.translate(self.written) for p in _PIECES(_PROBE)]

    def _plain(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        return _packed([t.id for t in self.merge(piece.translate(self.written))])

    def _word(self, word: str) -> bytes:
        return _packed([t.id for piece, _ in self.split(word) for t in self.merge(piece)])

    def __call__(self, text: str | None) -> bytes:
        text = text or ""
        if " ".join(text.split()) != text.replace("\n", " ") or any(t in text for t in self.whole):
            return self._plain(text)
        if self.apart and not _NOT_PLAIN(text):
            return b"".join(map(self.pieces.__getitem__, _PIECES(text)))
        return b"".join(map(self.words.__getitem__, _WORDS(text)))


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """The encoder of this worker process, which remembers words between tasks."""
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = WordEncoder(definition)
    return _ENCODERS[definition]


def _encode_blocks(batches: Iterator[pd.DataFrame], definition: str) -> Iterator[pd.DataFrame]:
    encode = _encoder(definition)
    end = np.array([END_ID], dtype="<u4").tobytes()
    part, block = TaskContext.get().partitionId(), 0
    doc_ids, parts, held = [], [], 0

    def finished() -> pd.DataFrame:
        ids = np.frombuffer(b"".join(parts), dtype="<u4")
        ranked, control, data = pack_ids(ids)
        return pd.DataFrame({
            "part": [part], "block": [block], "doc_ids": [doc_ids], "n_tokens": [[len(p) // 4 for p in parts]],
            "n_ids": [len(ids)], "ranked": [ranked], "control": [control], "data": [data],
        })

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
            doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
            parts.append(encode(text) + end)
            held += len(parts[-1]) // 4
            if held >= BLOCK_IDS:
                yield finished()
                block, doc_ids, parts, held = block + 1, [], [], 0
    if parts:
        yield finished()


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer_file: str, path: str,
                      keep_order: bool = False) -> None:
    """Encode every text whole, end each document with ``END_ID`` and write the
    ids in ascending ``doc_id`` order (null first). A null text is empty.

    With ``keep_order``, ``docs`` are rows read from files, and the ids follow
    the order of the files and of the rows in them.

    ``tokenizer_file`` is a byte-level BPE definition on the machine that
    starts the job; tasks get it from there.
    """
    pass_few_rows(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    place = [F.input_file_name(), F.input_file_block_start(), F.monotonically_increasing_id()] if keep_order else \
        [F.col("doc_id").cast("long"), F.xxhash64("text")]
    names = [f"_place{i}" for i in range(len(place))]
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *map(Column.alias, place, names)) \
        .repartitionByRange(*names).sortWithinPartitions(*names).select("doc_id", "text")
    ordered.mapInPandas(lambda batches: _encode_blocks(batches, definition.value), BLOCK_SCHEMA).write.parquet(path)


def _decode_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for b in batch.itertuples():
            ids = unpack_ids(b.ranked, b.control, b.data, b.n_ids)
            ends = np.cumsum(b.n_tokens, dtype=np.int64)
            starts = ends - b.n_tokens
            raw = ids.astype("<u4").tobytes()
            yield pd.DataFrame({
                "part": b.part, "block": b.block, "doc_id": pd.array(list(b.doc_ids), dtype="Int64"),
                "first": starts, "n_tokens": np.asarray(b.n_tokens, dtype=np.int64),
                "ids_crc32": [zlib.crc32(raw[4 * s:4 * e]) for s, e in zip(starts, ends, strict=True)],
            })


def _read_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for b in batch.itertuples():
            ids = unpack_ids(b.ranked, b.control, b.data, b.n_ids).astype(np.int64)
            yield pd.DataFrame({"doc_id": pd.array(list(b.doc_ids), dtype="Int64"),
                                "ids": np.split(ids, np.cumsum(b.n_tokens)[:-1])})


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, ids`` of every document in the files."""
    return spark.read.parquet(path).mapInPandas(_read_ids, "doc_id long, ids array<long>")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and the CRC-32 of its ids as 32-bit integers."""
    files = spark.read.parquet(path)
    blocks = files.select("part", "block", "n_ids")
    earlier = Window.unboundedPreceding, -1
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("_ids")).select(
        "part", F.coalesce(F.sum("_ids").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("_part"))
    in_part = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block").rowsBetween(*earlier))
    begins = blocks.select("part", "block", F.coalesce(in_part, F.lit(0)).alias("_block")).join(parts, "part")
    found = files.mapInPandas(
        _decode_documents, "part int, block int, doc_id long, first long, n_tokens long, ids_crc32 long")
    return found.join(begins, ["part", "block"]).select(
        "doc_id", (F.col("_part") + F.col("_block") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def encoded_index(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None,
                  keep_order: bool = False) -> DataFrame:
    """Write ``docs`` as token files in the shared work folder; index them.

    The tokenizer defaults to ``TOKENIZER`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    path = f"{work_dir(spark, 'token-files')}/files"
    write_token_files(spark, docs, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), path, keep_order)
    return token_index(spark, path)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where the token files hold every document, and a check sum of its ids."""
    return encoded_index(spark, read_table(spark, folder, "documents"))
