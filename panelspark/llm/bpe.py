"""Byte-level BPE encoding and decoding of whole texts with a public vocabulary.

Applying merges one by one costs quadratic time on long pieces. This encoder
reaches the same result in linear time. Bytes are mapped to Latin-1 characters
so that an Aho-Corasick automaton can find vocabulary entries. From each
position the longest entry is tried first, and a token may follow another only
if merging the bytes of both gives exactly these two tokens again. Where no
entry fits, the encoder backs up. The answers for pairs of adjacent tokens are
remembered, and so are the ids of whole pieces, because words repeat.

Texts are cut into pieces by the split pattern and each piece is encoded by
itself. Token ids travel as packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import math
import os
import struct
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The public split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
# Remembered pieces, and pairs, per Python worker; a full memory is emptied, which costs time and changes nothing else.
REMEMBERED = 400_000
PIECES_AT_ONCE = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Reads a rank file: one base64 token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in (line for line in lines if line)}


def default_rank_file() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts whose merge makes ``token``: merge the adjacent pair of lowest rank until two parts are left."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        _, at = min((ranks.get(parts[i] + parts[i + 1], len(ranks)), i) for i in range(len(parts) - 1))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


class Encoder(dict):
    """Maps pieces of text to packed token ids, encoding a piece when it is first seen."""

    def __init__(self, ranks: dict[bytes, int]):
        import ahocorasick
        import regex

        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.shorter: dict[int, int | None] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.edges: tuple[dict, dict] = ({}, {})
        self.split = regex.compile(SPLIT_PATTERN)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if len(self.fits) >= REMEMBERED:
            self.fits.clear()
        data = piece.encode("utf-8", "surrogatepass")
        whole = self.ranks.get(data)
        ids = [whole] if whole is not None else self.search(data)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(data) <= 256:  # long pieces hardly repeat and would fill the memory
            self[piece] = packed
        return packed

    def next_shorter(self, token: int) -> int | None:
        """The longest vocabulary entry that is a proper prefix of ``token``."""
        try:
            return self.shorter[token]
        except KeyError:
            data = self.tokens[token]
            found = next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ranks), None)
            self.shorter[token] = found
            return found

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """What stands at one end of ``token`` while it is merged (side 0: its start), each with the rank that replaces it."""
        known = self.edges[side].get(token)
        if known is None:
            if len(token) == 1:
                known = [(token, math.inf)]
            else:
                inner = self.edge(halves(token, self.ranks)[side], side)
                known = [*inner[:-1], (inner[-1][0], self.ranks[token]), (token, math.inf)]
            self.edges[side][token] = known
        return known

    def fit(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens: no merge across the border comes first."""
        before, after = self.edge(self.tokens[left], 1), self.edge(self.tokens[right], 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = before[i], after[j]
            across = self.ranks.get(a + b, math.inf)
            if across < a_ends and across <= b_ends and across < math.inf:  # of equal ranks the leftmost pair merges first
                return False
            if a_ends == b_ends == math.inf:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def search(self, data: bytes) -> list[int]:
        """Token ids of one piece: longest entries first, backing up from positions that lead nowhere."""
        sizes, fits, size = self.sizes, self.fits, len(data)
        longest: list[int | None] = [None] * (size + 1)
        for end, rank in self.automaton.iter(data.decode("latin-1")):
            longest[end + 1 - sizes[rank]] = rank  # matches come by their end, so the last one kept is the longest
        ids: list[int] = []
        dead: set[int] = set()
        at, token, last = 0, longest[0], None
        while at < size:
            while token is not None:
                end = at + sizes[token]
                if end not in dead:
                    if last is None:
                        break
                    fit = fits.get((last, token))
                    if fit is None:
                        fit = fits[last, token] = self.fit(last, token)
                    if fit:
                        break
                token = self.next_shorter(token)
            if token is None:
                dead.add(at)
                token = ids.pop()
                at -= sizes[token]
                token = self.next_shorter(token)
            else:
                ids.append(token)
                at, token = end, longest[end]
            last = ids[-1] if ids else None
        return ids

    def encode(self, text: str | None) -> bytes:
        """Packed token ids of a whole text; null counts as empty."""
        if not text:
            return b""
        if len(text) <= PIECES_AT_ONCE:
            return b"".join(map(self.__getitem__, self.split.findall(text)))
        pieces = (match.group() for match in self.split.finditer(text))
        return b"".join(iter(lambda: b"".join(map(self.__getitem__, islice(pieces, PIECES_AT_ONCE))), b""))


def share(ranks: dict[bytes, int]) -> Broadcast:
    """Sends the vocabulary (about a megabyte) to the executors. Workers keep it, and the encoder they build from it, between tasks."""
    return SparkSession.active().sparkContext.broadcast({"ranks": ranks})


def worker_encoder(shared: Broadcast) -> Encoder:
    """This worker's encoder, with all that it remembers from earlier tasks."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["ranks"])
    return shared.value["encoder"]


def encode(text: Column, shared: Broadcast) -> Column:
    """Column of packed token ids. Null and empty texts give no ids (an empty value, never null)."""

    @F.arrow_udf("binary")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_encoder(shared)
        for batch in batches:
            yield pa.array([encoder.encode(value.as_py()) for value in batch], pa.binary())

    return encode_batches(text)


def decode(ids: Column, shared: Broadcast) -> Column:
    """Column of the bytes that packed token ids stand for. Null gives null; an id outside the vocabulary fails."""

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in shared.value["ranks"].items()}
        for batch in batches:
            values = (value.as_py() for value in batch)
            yield pa.array(
                [None if v is None else b"".join(map(tokens.__getitem__, memoryview(v).cast("I"))) for v in values], pa.binary()
            )

    return decode_batches(ids)


def token_count(ids: Column) -> Column:
    """Number of packed ids."""
    return (F.octet_length(ids) / 4).cast("long")


def encode_documents(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Adds ``token_ids`` and ``decoded`` (the text's bytes, decoded from the ids) to a table with a ``text`` column.

    Every row is kept, repeated rows included; other columns pass through, and
    existing columns of these two names are replaced. An empty table gives an
    empty table.
    """
    shared = share(read_ranks(rank_file or default_rank_file()))
    return documents.withColumn("token_ids", encode(F.col("text"), shared)).withColumn("decoded", decode(F.col("token_ids"), shared))


def token_digests(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Per document: number of tokens, and SHA-256 digests of its packed ids and of the decoded bytes."""
    return encode_documents(documents.select("doc_id", "text"), rank_file).select(
        "doc_id",
        token_count(F.col("token_ids")).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document, so that token files can be checked against their texts."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
