"""Finds passwords, keys and tokens in whole texts: known forms, and strings that are new to their surroundings.

Known forms are matched by patterns.  Other secrets are found by what they tell a compressor:
names, words and paths compress well next to the text around them and to the identifiers that
people write near passwords, while a random string costs about as many bytes as it is long.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.textbytes import text_column

#: Known forms in the order in which spans at one place are listed: pattern, and the characters
#: that the whole match, or its last group, must have at least.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 24),
}
#: Strings that are new to their surroundings.
NOVEL = "novel"
#: Words after which a secret may stand, within so many characters.
SENSITIVE, REACH = r"passw(?:or)?d|passphrase|secret|token|api[_-]?key|credential|private[_-]?key|bearer", 64
#: What may be a secret of unknown form.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{16,}={0,2}")
#: Characters on each side that the compressor knows when it meets a candidate.
AROUND = 400
#: A candidate is reported if it costs this many bytes and this share of its length.
NEW_BYTES, NEW_SHARE = 3, 0.7
#: Identifiers in the compressor's dictionary, the most frequent of the whole corpus.
IDENTIFIERS = 256

_SENSITIVE = re.compile(SENSITIVE, re.ASCII | re.IGNORECASE)
_IDENTIFIER = re.compile(r"(?<![\w+/.-])[^\W\d]{3,}(?![\w+/-])")
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("text", pa.string())]))


def _with(pattern: str, texts: pa.LargeStringArray) -> list[int]:
    """Rows in which the pattern occurs in any case; the others are never looked at in Python."""
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern, ignore_case=True)).to_pylist()


def _identifiers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, found = text_column(batch, "text"), Counter()
        for row in _with(SENSITIVE, texts):
            text, done = texts[row].as_py(), 0
            for word in _SENSITIVE.finditer(text):
                near = text[max(done, word.start() - AROUND):word.end() + AROUND]
                done = max(done, word.end() + AROUND)
                found.update(_IDENTIFIER.findall(near))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                         names=["word", "times"])


def learn_identifiers(docs: DataFrame, most: int = IDENTIFIERS) -> bytes:
    """The words that stand most often near sensitive words in ``docs``, as a compressor's dictionary.

    All documents are counted; only the ``most`` most frequent words reach the driver.
    """
    counts = docs.select("text").mapInArrow(_identifiers, "word string, times long").groupBy("word").agg(F.sum("times").alias("times"))
    # A compressor reaches the end of its dictionary most cheaply, so the most frequent come last.
    return " ".join(r.word for r in reversed(counts.orderBy(F.desc("times"), "word").limit(most).collect())).encode()


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(dictionary) >= 8 else None
    return zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)


def new_bytes(text: str, start: int, end: int, compressor: zstandard.ZstdCompressor) -> int:
    """Bytes that ``text[start:end]`` adds to its compressed surroundings, from which copies of it are left out."""
    candidate = text[start:end]
    around = (text[max(0, start - AROUND):start] + text[end:end + AROUND]).replace(candidate, "").encode()
    return len(compressor.compress(around + candidate.encode())) - len(compressor.compress(around))


def _spans(text: str, compressor: zstandard.ZstdCompressor) -> list[dict]:
    found = []
    for kind, (pattern, least) in FORMS.items():
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= least:
                found.append((match.start(), len(found), kind, match.end()))
    done = 0
    for word in _SENSITIVE.finditer(text):
        place = max(done, word.end())
        while (match := CANDIDATE.search(text, place)) if place <= word.end() + REACH else None:
            if match.start() > word.end() + REACH:
                break
            place = done = match.end()
            if new_bytes(text, *match.span(), compressor) >= NEW_BYTES + NEW_SHARE * len(match[0]):
                found.append((match.start(), len(found), NOVEL, match.end()))
    return [{"kind": kind, "start": start, "end": end, "text": text[start:end]} for start, _, kind, end in sorted(found)]


def find_secrets(docs: DataFrame, dictionary: bytes) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: kind, first and last place (in characters, the end excluded) and text.

    Spans are sorted by start, then by kind in the order ``assign``, ``access``, ``hex``,
    ``novel``; spans of different kinds may cover the same characters.  Null and empty texts,
    and texts without a secret, have an empty list.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionary)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = _compressor(shared.value)
        for batch in batches:
            texts, spans = text_column(batch, "text"), [[]] * len(batch)
            for row in _with(f"{SENSITIVE}|akia|[0-9a-f]{{24}}", texts):
                spans[row] = _spans(texts[row].as_py(), compressor)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], names=["doc_id", "spans"])

    picked = docs.select("doc_id", "text")
    return picked.mapInArrow(rows, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, "
                                   "spans array<struct<kind: string, start: bigint, end: bigint, text: string>>")


def document_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their places, and all places."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in FORMS]
    known = F.filter("spans", lambda s: s["kind"] != NOVEL)
    return find_secrets(docs, learn_identifiers(docs)).select(
        "doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
