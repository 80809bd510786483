"""Byte-level BPE encoding and decoding through a sentencepiece model built from ranks.

A rank file lists byte strings and their merge ranks.  The same vocabulary is written here
as a sentencepiece BPE model: each byte becomes one character, each piece scores its
negative rank, and the normaliser changes nothing.  Merging the best-scored neighbours is
then the same as merging the lowest rank, so the ids equal those of the rank file, and
sentencepiece's heap keeps very long words cheap.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from payrisk.tables import read_table

#: How text is cut before merging: contractions, words, numbers, other signs, white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The same cut for text in Latin-1, whose small character sets match twice as fast.
LATIN_LETTER, LATIN_NUMBER = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", r"0-9\xb2\xb3\xb9\xbc-\xbe"
LATIN_SPACE = r"\t-\r \x85\xa0"
LATIN_SPLIT = re.compile(
    rf" ?[{LATIN_LETTER}]++|'(?:[stmd]|re|ve|ll)| ?[{LATIN_NUMBER}]++"
    rf"| ?[^{LATIN_SPACE}{LATIN_LETTER}{LATIN_NUMBER}]++|[{LATIN_SPACE}]+(?![^{LATIN_SPACE}])|[{LATIN_SPACE}]++"
)
#: Byte b is written as the character FIRST_CHAR + b, which no normaliser touches.
FIRST_CHAR = 0x100
#: Words remembered by one Python worker; the memory is emptied when it is full.
REMEMBERED = 250_000
#: Characters of text whose new words go to the model in one call.
CALL_CHARS = 500_000
#: Rows that a worker holds in encoded form at a time.
ROWS = 1_000


def split_words(text: str) -> list[str]:
    """The pieces of a text that are merged separately; joined, they give the text."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return SPLIT.findall(text)
    return LATIN_SPLIT.findall(text)


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


def unpacked(tokens: bytes) -> array:
    values = array("I", tokens)
    if sys.byteorder == "big":
        values.byteswap()
    return values


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a rank file (base64 and rank per line) with their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes) -> bytes:
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _as_chars(piece: bytes) -> str:
    return "".join(chr(FIRST_CHAR + b) for b in piece)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model; piece i is the i-th byte string by rank.

    Field numbers follow the public sentencepiece model format: pieces (text, score, type),
    the trainer's model type and the normaliser's switches.
    """
    normal, unknown, bpe = 1, 2, 2
    pieces = [(_as_chars(p), -float(r), normal) for p, r in sorted(ranks.items(), key=lambda x: x[1])]
    pieces.append(("<unk>", 0.0, unknown))
    body = b"".join(
        _field(1, _field(1, text.encode()) + b"\x15" + struct.pack("<f", score) + b"\x18" + bytes([kind]))
        for text, score, kind in pieces
    )
    no_prefix, keep_spaces, plain_spaces = b"\x18\x00", b"\x20\x00", b"\x28\x00"
    return body + _field(2, b"\x18" + bytes([bpe])) + _field(
        3, _field(1, b"identity") + no_prefix + keep_spaces + plain_spaces
    )


class Encoder:
    """Encodes texts to little-endian 32-bit ids; one per Python worker."""

    def __init__(self, ranks: dict[bytes, int]):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self.ids = sorted(ranks.values())
        self.whole = {piece: packed([rank]) for piece, rank in ranks.items()}
        self.chars = [chr(FIRST_CHAR + b) for b in range(256)]
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        merged = []
        for word in words:
            raw = word.encode()
            if raw in self.whole:
                self.known[word] = self.whole[raw]
            else:
                merged.append((word, raw.decode("latin-1").translate(self.chars)))
        for (word, _), found in zip(merged, self.model.encode([m for _, m in merged], num_threads=1), strict=True):
            self.known[word] = packed([self.ids[i] for i in found])

    def _encode_some(self, texts: list[str]) -> list[bytes]:
        split = [split_words(t) for t in texts]
        words = set().union(*split)
        if new := words.difference(self.known):
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = words
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, s)) for s in split]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text.  Texts share calls to the model, by about CALL_CHARS at a time."""
        out, some, chars = [], [], 0
        for text in texts:
            some.append(text or "")
            chars += len(some[-1])
            if chars > CALL_CHARS:
                out += self._encode_some(some)
                some, chars = [], 0
        return out + self._encode_some(some)


class Decoder:
    """The inverse mapping from ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pieces = {rank: piece for piece, rank in ranks.items()}

    def decode(self, tokens: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, unpacked(tokens)))


@lru_cache(maxsize=2)
def _once(kind: type, shared):
    """One encoder or decoder of a vocabulary per Python worker."""
    return kind(shared.value)


def encode_documents(documents: DataFrame, rank_file: str, tokens: str = "tokens", decoded: str | None = None) -> DataFrame:
    """Add each text's token ids as packed little-endian unsigned 32-bit integers, the layout
    of training shards, and, if ``decoded`` names a column, the bytes that they decode to.

    Every row keeps its columns; an existing column of either new name is replaced.  Null and
    empty texts get empty values, and repeated rows are encoded alike.  The vocabulary is read
    once where the job is planned and broadcast; its size does not depend on the data.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    new = [tokens, decoded] if decoded else [tokens]
    kept = documents.drop(*new)
    names = [*kept.columns, *new]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _once(Encoder, shared)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ids = encoder.encode(part["text"].to_pylist())
                columns = [*part.columns, pa.array(ids, pa.binary())]
                if decoded:
                    decoder = _once(Decoder, shared)
                    columns.append(pa.array(map(decoder.decode, ids), pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    fields = [StructField(name, BinaryType()) for name in new]
    return kept.mapInArrow(encode, StructType([*kept.schema.fields, *fields]))


def token_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and decoded bytes."""
    return encode_documents(documents.select("doc_id", "text"), rank_file, decoded="decoded").select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def tokenize_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and round-trip digests of every document below ``root``."""
    return token_digests(read_table(spark, root, "documents"), default_rank_file())
