"""Secrets in text: fixed credential forms, and strings that a primed compressor finds new."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")

# The forms hold ASCII characters only, so they are searched in UTF-8; places are turned into
# code points afterwards.  ASSIGN runs on text whose A-Z are lower-cased.
ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    rb"""([a-z0-9+/_.=-]+)""")
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{32,}")

# Candidates lie in long runs of these characters.  A sensitive word must end before a candidate
# in the same line, with a separator and at most 24 other characters between them.
RUN = re.compile(rb"[a-z0-9+/_=-]{16,}")
VALUE = re.compile(rb"(?<==)[a-z0-9+/_-]{16,}=*")
SENSITIVE = re.compile(rb"(?:passw|pwd|secret|token|api_?key|credential|bearer|private|auth)"
                       rb"[^\n]{1,25}\Z")
REACH = 10 + 25
SENSITIVE_WORDS = (b"passw", b"pwd", b"secret", b"token", b"apikey", b"api_key", b"credential",
                   b"bearer", b"private", b"auth")
DIGIT, LETTER = re.compile(rb"[0-9]"), re.compile(rb"[A-Za-z]")

# What code and its identifiers look like; a candidate made of these parts compresses well.
IDENTIFIERS = " ".join((
    "password secret token api_key access_key private_key public_key client_id client_secret",
    "authorization bearer credential username session cookie header request response server",
    "config settings environment default example placeholder your_key_here changeme undefined",
    "function return import export class static final void string integer boolean object array",
    "https://www.example.com/index.html localhost 127.0.0.1 0123456789 abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ application/json text/plain charset=utf-8 content-type",
)).encode()
SURROUNDINGS = 256
# Compressed bytes that a character must cost at least.  Random hexadecimal digits cost about
# 0.5, random base-64 digits about 0.75, words and identifiers well under 0.5.
NOVEL_BYTES = 0.5


def _compressed(text: bytes, dictionary: bytes) -> int:
    primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return len(zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False,
                                        write_dict_id=False).compress(text))


def novelty(candidate: bytes, around: bytes) -> float:
    """Bytes that each character of ``candidate`` adds once ``around`` and common identifiers
    are known to the compressor."""
    dictionary = IDENTIFIERS + around
    return (_compressed(candidate, dictionary) - _compressed(b"", dictionary)) / len(candidate)


def candidates(lower: bytes) -> Iterator[list[tuple[int, int]]]:
    """For each long run, the places in it that may hold a secret, by start and longest first.

    A run can be a value as a whole, or a name, ``=`` and a value, or several of these.
    """
    for run in RUN.finditer(lower):
        start, end = run.span()
        places = {(start, end)}
        equals = lower.find(b"=", start, end)
        if equals >= 0:
            if end - equals > 16:
                places.add((equals + 1, end))
            places.update(value.span() for value in VALUE.finditer(lower, start, end))
        near = [(a, b) for a, b in places if SENSITIVE.search(lower, max(0, a - REACH), a)]
        if near:
            yield sorted(near, key=lambda place: (place[0], -place[1]))


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of one text in code points, by start and then in order of kinds.

    ``assign``, ``access`` and ``hex`` are fixed forms, leftmost and non-overlapping within a
    kind.  ``novel`` marks long strings with letters and digits near a sensitive word that no
    fixed form covers and that hardly compress.
    """
    if not text:
        return []
    data = text.encode("utf-8", "surrogatepass")
    lower = data.lower()
    found = []
    if any(word in lower for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(lower) if len(m[1]) >= 8]
    if b"AKIA" in data:
        found += [("access", *m.span()) for m in ACCESS.finditer(data) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(data)]
    if any(word in lower for word in SENSITIVE_WORDS):
        known = [span[1:] for span in found]
        for places in candidates(lower):
            done = 0
            for start, end in places:
                candidate = data[start:end]
                if (start >= done and DIGIT.search(candidate) and LETTER.search(candidate)
                        and not any(a < end and start < b for a, b in known)
                        and novelty(candidate, data[max(0, start - SURROUNDINGS):start]
                                    + data[end:end + SURROUNDINGS]) >= NOVEL_BYTES):
                    found.append(("novel", start, end))
                    done = end
    if not data.isascii():
        places = sorted({place for _, *span in found for place in span})
        points, at, before = {}, 0, 0
        for place in places:
            before += len(data[at:place].decode("utf-8", "surrogatepass"))
            points[place], at = before, place
        found = [(kind, points[start], points[end]) for kind, start, end in found]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span, or run of overlapping spans, replaced by ``<secret>``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], "<secret>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(documents: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The id and the array ``spans`` (kind, start, end) of every document.

    The whole text is searched, whatever its length.  A null or empty text has no spans.
    Repeated rows are each reported.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                   ("end", pa.int64())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), span)) for span in find_secrets(text)]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)],
                                             names=["doc_id", "spans"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scanned, f"doc_id {kind}, spans {SPANS}")


def redact_secrets(documents: DataFrame, text_column: str = "text",
                   length_column: str = "n_chars") -> DataFrame:
    """The documents with each secret replaced by ``<secret>``.

    All rows and columns stay.  Where a text changed, ``length_column``, if the table has it,
    gets the new number of characters.
    """

    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(lambda text: redacted(text, find_secrets(text)) if text else text)

    names = list(documents.columns)
    out = documents.withColumn("_clean_text", clean(F.col(text_column)))
    changed = ~F.col("_clean_text").eqNullSafe(F.col(text_column))
    columns = []
    for name in names:
        if name == text_column:
            columns.append(F.col("_clean_text").alias(name))
        elif name == length_column:
            length = F.char_length("_clean_text").cast(documents.schema[name].dataType)
            columns.append(F.when(changed, length).otherwise(F.col(name)).alias(name))
        else:
            columns.append(F.col(f"`{name}`"))
    return out.select(*columns)
