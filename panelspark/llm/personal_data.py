"""Finds and masks personal data: e-mail and IP addresses, card numbers and phone numbers.

Fixed patterns find what is written in a standard form. A linear-chain
conditional random field adds what they miss, such as card numbers with dots
between their groups or phone numbers without a country code. It sees only the shapes of words
(digits, letters and signs, not the words themselves), is trained on a small
table of marked sentences and decoded by the Viterbi algorithm for all word runs
of a batch at once. A word without a digit or an at sign is never personal data
of these kinds, so only runs of other words need decoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"

# Possessive runs and the look-behind keep the search linear on long runs of digits; the matches are those of the plain pattern.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
WORD_REST = re.compile(r"\S*")
# What parts the fields of a row or record without spaces: quotes, brackets, commas that are not part of a number, and
# letters of scripts that are written without spaces.
FIELD_END = re.compile(r"""["'\[\]{};|]+|,(?![0-9]{1,3}(?:[,.]|$))|[\u0e00-\u0eff\u3000-\u9fff\uff00-\uffef]+""")
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")

# Marked sentences, made up for training: {kind:...} is personal data of that kind, everything else is not.
MARKED_SENTENCES = (
    "Call {phone:555-010-4477} after six", "my number is {phone:(555) 010-2231} and I am home", "phone {phone:020 7946 0958} ext 12",
    "Tel. {phone:555.010.9921} or room 14", "ring {phone:0151 496 0712} before 10:30", "mobile {phone:(302) 555-0148}, office closed",
    "dial {phone:1-800-555-0199} today", "reach us at {phone:+44 20 7946 0018} or write", "fax {phone:+1 555 010 8876}.",
    "card {card:4111.1111.1111.1111} expires 09/27", "paid with {card:5500/0000/0000/0004} on Monday", "visa {card:4012.8888.8888.1881} was declined",
    "number {card:3782.822463.10005} on the slip", "charge {card:4222_2222_2222_2220} for 35.50", "the card {card:5105/1051/0510/5100} is mine",
    "tracking 4111111111111112 from 2 boxes", "number 9807915762804490 in the log", "rows 7536784127813050 4845168114407329 of it",
    "serial 1234 5678 9012 3456, made in 2020", "batch 0445617099674829.", "code 5500-0000-0000-0005 is void",
    "write to {email:ann.lee@mail.example.org} soon", "contact <{email:info@example.com}> for 3 tickets", "cc {email:j_b+news@example.net}, thanks",
    "mail {email:ben@localhost} about it", "ask {email:kim@example} first", "server {ip:192.0.2.17} is down", "from {ip:198.51.100.4}:8080 at 12:01",
    "ping {ip:203.0.113.250} failed 3 times", "host {ip:192.0.2.300} does not answer", "on 12 May 2019 we sold 1,200 units",
    "version 2.4.1 came out in 2021", "see pages 12-19 and 40", "it cost $45.99 or 40 euros", "at 10:45 the 2 trains left", "order 88213 has 3 items",
    "ISBN 978-3-16-148410-0 is out of print", "the years 1914-1918 and 1939-1945", "a total of 1234567 rows in 0.8 s", "meet @ noon in room 4b",
    "follow @gardenclub for news", "id 24be64439e3e49cf46b2 and key a1b2c3d4e5f6", "1 2 3 4 5 6 7 8 9 10", "score 3-2 after 90 minutes", "2024-05-17 08:30:00 INFO done",
    "temperature -12.5 to 30.1 degrees", "sections 4.1 and 4.2.3 apply", "7,5 % of 10.000 people", "flight BA2490 from gate 22", "x1 = 0.25 and x2 = 17",
)
SLOTS = 4096


class Tagger(NamedTuple):
    """Weights of word features and of pairs of neighbouring tags; tag 0 is "no personal data", tag k is KINDS[k - 1]."""

    features: np.ndarray
    steps: np.ndarray


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts double, as the sum of its digits."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. The name before each at sign is found backwards, so each character is read once."""
    after, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in MAIL_NAME:
            start -= 1
        host = MAIL_HOST.match(text, at) if start < at else None
        if host:
            yield start, host.end()
        after = host.end() if host else at + 1
        at = text.find("@", after)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Personal data in standard form as (kind number, start, end), by kind and then by position."""
    digits = lambda match: re.sub("[^0-9]", "", match.group())
    spans = [(0, a, b) for a, b in email_spans(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split("."))]
    spans += [(2, *m.span()) for m in CARD.finditer(text) if m.end() - m.start() <= 37 and 16 <= len(d := digits(m)) <= 19 and passes_luhn(d)]
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15] if "+" in text else []
    return spans


def word_fields(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The fields of a word; most words are a single one."""
    cuts = [(start, start), *(cut.span() for cut in FIELD_END.finditer(text, start, end)), (end, end)]
    return [(a, b) for (_, a), (b, _) in pairwise(cuts) if a < b]


def word_runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words that have a digit or an at sign, as positions of their words.

    In a word of several fields, such as a row of comma-separated values, each
    field is a run of its own.
    """
    runs: list[list[tuple[int, int]]] = []
    end = 0
    for hit in re.finditer("[0-9@]", text):
        if hit.start() < end:
            continue
        start = hit.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        if not runs or not text[end:start].isspace():
            runs.append([])
        end = WORD_REST.match(text, hit.start()).end()
        fields = word_fields(text, start, end)
        if len(fields) == 1:
            runs[-1] += fields
        else:
            runs += [*([field] for field in fields if re.search("[0-9@]", text[slice(*field)])), []]
    return [run for run in runs if run]


def word_shape(word: str) -> str:
    """Digits become 9, capitals A, other letters a."""
    return "".join("9" if "0" <= c <= "9" else "A" if c.isupper() else "a" if c.isalpha() else c for c in word)


def feature_slots(words: Sequence[str]) -> list[list[int]]:
    """Hashed features of each word of a run: its shape, its shape without repeats, its digit count, and its neighbours' shapes."""
    import xxhash

    shapes = [word_shape(word) for word in words]
    short = ["", *(re.sub(r"(.)\1+", r"\1", shape.strip(".,;:!?()<>\"'")) for shape in shapes), ""]
    named = (
        (f"shape {shape}", f"short {short[i + 1]}", f"digits {shape.count('9')}", f"before {short[i]}", f"after {short[i + 2]}")
        for i, shape in enumerate(shapes)
    )
    return [[xxhash.xxh32_intdigest(name) % SLOTS for name in names] for names in named]


def train_tagger(sentences: Sequence[str] = MARKED_SENTENCES, penalty: float = 0.02, rounds: int = 150) -> Tagger:
    """Fits the tagger to marked sentences: maximum likelihood with an L2 penalty, by gradient ascent with adaptive steps."""
    examples = []
    for sentence in sentences:
        text, marks = "", []
        for plain, kind, value in re.findall(r"([^{]*)(?:\{(\w+):([^}]*)\})?", sentence):
            text += plain
            marks += [(len(text), len(text) + len(value), KINDS.index(kind) + 1)] if kind else []
            text += value
        for run in word_runs(text):
            tags = [next((k for a, b, k in marks if start < b and a < end), 0) for start, end in run]
            examples.append((np.array(feature_slots([text[a:b] for a, b in run])), tags))
    count = len(KINDS) + 1
    weights = [np.zeros((SLOTS, count)), np.zeros((count, count))]
    squares = [np.full_like(w, 1e-8) for w in weights]
    for _ in range(rounds):
        slopes = [-penalty * w for w in weights]
        for slots, tags in examples:
            scores, steps = weights[0][slots].sum(axis=1), weights[1]
            ahead = [steps[0] + scores[0]]
            for score in scores[1:]:
                ahead.append(np.logaddexp.reduce(ahead[-1][:, None] + steps, axis=0) + score)
            back = [steps[:, 0]]
            for score in scores[:0:-1]:
                back.insert(0, np.logaddexp.reduce(steps + score + back[0], axis=1))
            total = np.logaddexp.reduce(ahead[-1] + back[-1])
            chances = np.exp(np.array(ahead) + np.array(back) - total)
            truth = np.eye(count)[tags]
            np.add.at(slopes[0], slots, (truth - chances)[:, None, :])
            for before, now in zip([0, *tags], [*tags, 0], strict=True):
                slopes[1][before, now] += 1
            slopes[1][0] -= chances[0]
            slopes[1][:, 0] -= chances[-1]
            for i in range(1, len(tags)):
                slopes[1] -= np.exp(ahead[i - 1][:, None] + steps + scores[i] + back[i] - total)
        for weight, square, slope in zip(weights, squares, slopes, strict=True):
            square += slope**2
            weight += 0.5 * slope / np.sqrt(square)
    return Tagger(*weights)


def best_tags(runs: list[np.ndarray], tagger: Tagger) -> list[np.ndarray]:
    """Likeliest tags of each run's words (Viterbi), one word position of all runs at a time."""
    order = sorted(range(len(runs)), key=lambda i: -len(runs[i]))
    sizes = np.array([len(runs[i]) for i in order])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    scores = tagger.features[np.concatenate([runs[i] for i in order])].sum(axis=1)
    came_from = np.zeros(scores.shape, np.int8)
    best = tagger.steps[0] + scores[starts]
    last = best.copy()
    for at in range(1, sizes[0]):
        live = int(np.searchsorted(-sizes, -at))
        ways = best[:live, :, None] + tagger.steps
        came_from[starts[:live] + at] = ways.argmax(axis=1)
        best = ways.max(axis=1) + scores[starts[:live] + at]
        last[:live] = best
    tags = np.zeros(len(scores), np.int8)
    now = (last + tagger.steps[:, 0]).argmax(axis=1)
    for at in range(sizes[0] - 1, -1, -1):
        live = int(np.searchsorted(-sizes, -at))
        tags[starts[:live] + at] = now[:live]
        if at:
            now[:live] = came_from[starts[:live] + at, now[:live]]
    found: list[np.ndarray] = [tags] * len(runs)
    for place, i in enumerate(order):
        found[i] = tags[starts[place] : starts[place] + sizes[place]]
    return found


def find_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int, bool]]]:
    """Personal data of each text: all pattern matches, and tagged words that touch none of them."""
    runs = [(i, run) for i, text in enumerate(texts) for run in word_runs(text)]
    slots = [np.array(feature_slots([texts[i][a:b] for a, b in run])) for i, run in runs]
    tagged: list[list[tuple[int, int, int, bool]]] = [[] for _ in texts]
    for (i, run), tags in zip(runs, best_tags(slots, tagger) if runs else [], strict=True):
        for at, ((start, end), tag) in enumerate(zip(run, tags.tolist(), strict=True)):
            if tag:
                tagged[i].append((tag - 1, start, end, at > 0 and bool(tags[at - 1] == tag)))
    return [merge_spans(text, pattern_spans(text), more) for text, more in zip(texts, tagged, strict=True)]


def merge_spans(text: str, fixed: list[tuple[int, int, int]], words: list[tuple[int, int, int, bool]]) -> list[tuple[str, int, int, bool]]:
    """Pattern matches plus the tagged words that overlap none, by kind and position.

    The last value of a word says whether it continues the word before it; such
    words form one span. The signs around a span are left out.
    """
    taken = sorted((a, b) for _, a, b in fixed)
    more: list[tuple[int, int, int]] = []
    at, reach, free = 0, 0, False
    for kind, a, b, continues in words:
        while at < len(taken) and taken[at][0] < b:
            reach, at = max(reach, taken[at][1]), at + 1
        continues, free = continues and free, reach <= a
        if free and continues:
            more[-1] = (kind, more[-1][1], b)
        elif free:
            more.append((kind, a, b))
    spans = [(kind, a, b, True) for kind, a, b in fixed]
    for kind, a, b in more:
        word = text[a:b]
        a, b = a + len(word) - len(word.lstrip(".,;:!?<>[]\"'")), b - len(word) + len(word.rstrip(".,;:!?<>[]\"'"))
        if a < b:
            spans.append((kind, a, b, False))
    return [(KINDS[kind], a, b, fixed) for kind, a, b, fixed in sorted(spans)]


def personal_data(text: Column, tagger: Tagger) -> Column:
    """Column of spans, by kind and then by start. Positions count characters; ends are exclusive. Null counts as empty."""

    @F.arrow_udf(SPANS_TYPE)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])
        for batch in batches:
            for_rows = []
            for at in range(0, len(batch), 500):
                for_rows += find_spans([value.as_py() or "" for value in batch[at : at + 500]], tagger)
            names = ("kind", "start", "end", "by_pattern")
            yield pa.array([[dict(zip(names, span, strict=True)) for span in row] for row in for_rows], pa.list_(kind))

    return spans(text)


def find_personal_data(documents: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Adds ``personal_data``, an array of spans, to a table with a ``text`` column.

    Every row is kept; texts that are null, empty or without findings get an
    empty array. An existing column of that name is replaced.
    """
    return documents.withColumn("personal_data", personal_data(F.col("text"), tagger or train_tagger()))


def mask_text(text: str, spans: list[dict]) -> str:
    """The text with ``[kind]`` in place of each span; of overlapping spans the first counts and covers the rest."""
    parts, end = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= end:
            parts += [text[end : span["start"]], f"[{span['kind']}]"]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]])


def mask_personal_data(documents: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Replaces each piece of personal data in ``text`` by its kind in brackets. All rows and columns stay; null texts stay null."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts, spans, strict=True)
        return pa.array([mask_text(t.as_py(), s.as_py()) if t.is_valid and len(s) else t.as_py() for t, s in pairs], pa.string())

    return documents.withColumn("text", masked("text", personal_data(F.col("text"), tagger or train_tagger())))


def personal_data_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of pattern matches per kind, their digest, and all spans of every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")).select("doc_id", "personal_data")
    by_pattern = F.filter("personal_data", lambda s: s.by_pattern)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    kinds = F.transform(by_pattern, lambda s: s.kind)
    counts = [F.size(F.array_remove(kinds, kind)) for kind in KINDS]
    counts = [(F.size(kinds) - others).cast("long").alias(f"n_{kind}") for kind, others in zip(KINDS, counts, strict=True)]
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed("personal_data").alias("spans"))
