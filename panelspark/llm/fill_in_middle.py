"""Rearranges texts for fill-in-the-middle training: prefix, suffix, then the middle to be predicted.

Cuts are drawn over code points (or bytes) while texts are UTF-8 bytes. Only
characters of several bytes make the two counts differ, so a text's index lists
just those: where each stands and how many bytes it has beyond the first. A
binary search in this short list turns one kind of position into the other;
within plain ASCII stretches the difference is constant.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Share of texts that are rearranged, and of these the share that puts the suffix first.
FIM_SHARE = 0.9
SUFFIX_FIRST_SHARE = 0.2
SEED = 1

RESULT = "struct<text: binary, n: long, form: string, prefix_chars: long, middle_chars: long>"


class CharacterIndex:
    """Positions of a UTF-8 text's characters of several bytes, with the bytes they add to those before."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8)
        starts = np.flatnonzero(codes >= 0xC0)
        lead = codes[starts]
        extra = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.added = np.concatenate(([0], np.cumsum(extra)))
        self.byte_at = starts
        self.char_at = starts - self.added[:-1]
        self.n_bytes = len(data)
        self.n_chars = len(data) - int(self.added[-1])

    def to_bytes(self, chars: np.ndarray) -> np.ndarray:
        """Byte offsets of code-point offsets."""
        return chars + self.added[np.searchsorted(self.char_at, chars, "left")]

    def to_chars(self, offsets: np.ndarray) -> np.ndarray:
        """Code-point offsets of byte offsets; an offset inside a character counts as the character's start."""
        before = np.searchsorted(self.byte_at, offsets, "left")
        latest = np.concatenate(([0], self.char_at))[before]
        return np.maximum(offsets - self.added[before], latest)


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the document's id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at : at + 4], "big") for at in range(0, 16, 4)]


def rearrange(data: bytes, doc_id: int | None, fim_share: float, suffix_first_share: float, seed: int, cut_bytes: bool) -> tuple:
    """The new text with its length in code points, form, and the code points of prefix and middle (null for a plain text)."""
    index = CharacterIndex(data)
    first, second, chosen, order = draws(doc_id, seed)
    marked = any(mark.encode() in data for mark in (PREFIX, SUFFIX, MIDDLE))
    if not data or marked or chosen % 100 >= round(100 * fim_share):
        return data, index.n_chars, "plain", None, None
    length = (index.n_bytes if cut_bytes else index.n_chars) + 1
    cuts = np.sort(np.array([first % length, second % length]))
    chars = index.to_chars(cuts) if cut_bytes else cuts
    a, b = index.to_bytes(chars).tolist()
    prefix, middle, suffix = PREFIX.encode() + data[:a], MIDDLE.encode() + data[a:b], SUFFIX.encode() + data[b:]
    suffix_first = order % 100 < round(100 * suffix_first_share)
    text = suffix + prefix + middle if suffix_first else prefix + suffix + middle
    return text, index.n_chars, "spm" if suffix_first else "psm", int(chars[0]), int(chars[1] - chars[0])


def fill_in_middle(
    documents: DataFrame, fim_share: float = FIM_SHARE, suffix_first_share: float = SUFFIX_FIRST_SHARE, seed: int = SEED, cut_bytes: bool = False
) -> DataFrame:
    """Rearranges the texts of ``documents`` (``doc_id``, ``text``; other columns are ignored), one row per input row.

    Returns ``doc_id``, the new ``text``, the old text's length ``n`` in code
    points, ``form`` (``psm``: prefix, suffix, middle; ``spm``: suffix first;
    ``plain``: unchanged) and the lengths ``prefix_chars`` and ``middle_chars``,
    null for plain texts. Both cuts are uniform over code points, or over bytes
    with ``cut_bytes``, moved back to the start of a character. A row's result
    depends on its id, its text and ``seed`` alone, so repeated rows give equal
    results; rows without an id share one draw. Null and empty texts, and texts
    that contain a marker, stay plain, a null one as an empty text.
    """

    @F.arrow_udf(RESULT)
    def rearranged(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = [
            rearrange(text.as_py() or b"", doc_id.as_py(), fim_share, suffix_first_share, seed, cut_bytes)
            for doc_id, text in zip(ids, texts, strict=True)
        ]
        kinds = [pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["text", "n", "form", "prefix_chars", "middle_chars"])

    each = documents.select("doc_id", rearranged(F.col("doc_id").cast("long"), F.col("text").cast("binary")).alias("r"))
    return each.select("doc_id", F.col("r.text").cast("string").alias("text"), "r.n", "r.form", "r.prefix_chars", "r.middle_chars")


def original_text(text: Column, form: Column) -> Column:
    """The text that was rearranged, from the new one and its form alone."""
    parts = F.split(text, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))
    part = lambda spm, psm: F.when(form == "spm", F.get(parts, F.lit(spm))).otherwise(F.get(parts, F.lit(psm)))
    return F.when(form == "plain", text).otherwise(F.concat(part(2, 1), part(3, 3), part(1, 2)))


def fill_in_middle_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents' rearranged texts and of the texts restored from them."""
    out = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return out.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("text")).alias("output_sha256"),
        digest(original_text(F.col("text"), F.col("form"))).alias("restored_sha256"),
    )
