"""SentencePiece encoding and decoding with lattices of pieces."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from cadenza.llm.lattice import NONE, PieceTable
from cadenza.llm.text import whole
from cadenza.llm.tokens import tokenizer_file

SPACE = "▁"  # stands for a space inside pieces
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
#: About how many bytes of text are encoded together, and how many characters of distinct words have their lattices in memory.
TEXT_BYTES, LATTICE_CHARS = 8 << 20, 1 << 18


class PieceEncoder:
    """Gives texts the piece ids of a byte-pair model with byte fallback."""

    def __init__(self, model: str) -> None:
        pieces = SentencePieceProcessor(model_file=model)
        every = range(pieces.get_piece_size())
        plain = [i for i in every if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))]
        plain.sort(key=lambda i: -pieces.get_score(i))
        self.first_byte = next(i for i in every if pieces.is_byte(i))
        self.ids, self.table = np.array(plain, np.int32), PieceTable([pieces.id_to_piece(i) for i in plain])

    def words(self, text: str | None) -> list[str]:
        """The text's words, each with the spaces before it but the first one; no piece goes beyond a word."""
        if not text:
            return []
        text = text.replace(" ", SPACE)
        if text[0] == SPACE or text[-1] == SPACE or SPACE * 2 in text:
            return [word[1:] for word in WORD.findall(SPACE + text)]
        return text.split(SPACE)

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and how many each has; characters without a piece become bytes."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        codes = np.frombuffer((SPACE + SPACE.join(words)).encode("utf-32-le"), np.uint32).astype(np.int64)
        start, rank = self.table.merged(codes, sizes)
        other = codes[start[rank == NONE]]
        width = np.ones(len(start), np.int64)
        width[rank == NONE] += (other > 0x7F).astype(np.int64) + (other > 0x7FF) + (other > 0xFFFF)
        ids = np.repeat(self.ids[np.where(rank == NONE, 0, rank)], width)
        ids[np.repeat(rank == NONE, width)] = np.frombuffer(other.astype(np.uint32).tobytes().decode("utf-32-le").encode(), np.uint8) + np.int32(self.first_byte)
        before = np.append(0, np.cumsum(width))
        return ids, np.diff(before[np.searchsorted(start, np.append(0, np.cumsum(sizes)))])

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of every text; each distinct word is encoded once."""
        number = defaultdict(count().__next__)
        placed = [np.fromiter(map(number.__getitem__, self.words(t)), np.int64) for t in texts]
        found, held, chars = [], [], 0
        for word in number:
            held.append(word)
            chars += len(word) + 1
            if chars >= LATTICE_CHARS:
                found.append(self.word_ids(held))
                held, chars = [], 0
        if held:
            found.append(self.word_ids(held))
        ids, sizes = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int32), np.empty(0, np.int64))
        starts, out, offsets = np.cumsum(sizes) - sizes, [np.empty(0, np.int32)], [0]
        for at in placed:
            size = sizes[at]
            out.append(ids[np.repeat(starts[at] - np.cumsum(size) + size, size) + np.arange(size.sum())])
            offsets.append(offsets[-1] + len(out[-1]))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(out), pa.int32()))


def in_slices(batch: pa.RecordBatch, text_bytes: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch's rows in parts of about `text_bytes` of its column text; a longer text is a part of its own."""
    ends = np.cumsum([len(t.as_buffer() or b"") for t in batch["text"]])
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + text_bytes, "right"))
        yield batch.slice(start, max(end - start, 1))
        start = max(end, start + 1)


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) for every row of `docs`: the ids of its pieces, as the model's own encoder gives them.

    All substrings of a word that are pieces make up its lattice, and byte-pair merges find the way through it.
    Rows are encoded where they are, a few megabytes at a time, and each distinct word among them once.
    A null or empty text has no ids.  Rows that repeat an id each give one; other columns are ignored.
    """
    encoder = PieceEncoder(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch):
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": encoder.encode(part["text"].to_pylist())})

    rows = docs.select(F.col(id_col).alias("doc_id"), whole(text_col).alias("text"))
    return rows.mapInArrow(encoded, StructType([StructField("doc_id", rows.schema["doc_id"].dataType), StructField("ids", ArrayType(IntegerType()))]))


def piece_bytes(model: str) -> list[bytes]:
    """What each id of the model stands for."""
    pieces = SentencePieceProcessor(model_file=model)

    def of(i: int) -> bytes:
        if pieces.is_control(i) or pieces.is_unknown(i):
            return b""
        token = pieces.id_to_piece(i)
        return bytes.fromhex(token[3:5]) if pieces.is_byte(i) else token.replace(SPACE, " ").encode()

    return [of(i) for i in range(pieces.get_piece_size())]


def decode(coded: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, text) for every row of (doc_id, ids): what the pieces stand for.

    Each row meets the piece table where it is, so rows that repeat an id stay apart.  Null or no ids give an
    empty text; ids that stand for no text are left out.  The model writes a space as ▁, so a ▁ of the text comes back
    as a space.
    """
    stands_for = piece_bytes(model)  # as large as the vocabulary, whatever the input

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array(stands_for, object)
        for batch in batches:
            texts = []
            for ids in batch["ids"]:
                found = ids.values.drop_null().to_numpy() if ids.is_valid else np.empty(0, np.int32)
                found = found[(found >= 0) & (found < len(table))]
                texts.append(b"".join(table[found]).decode("utf-8", "replace").removeprefix(" "))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": batch["ids"], "text": pa.array(texts, pa.string())})

    rows = coded.select("doc_id", "ids")
    return rows.mapInArrow(look_up, StructType([*rows.schema.fields, StructField("text", StringType())]))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and the SHA-256 of the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    coded = decode(encode(spark.read.parquet(f"{data_dir}/documents.parquet"), model), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", F.sha2("text", 256).alias("text_sha256"))
