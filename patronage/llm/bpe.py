"""Byte-level BPE encoding and decoding with a compiled lexicon.

The most frequent words of the corpus are encoded once and compiled into a
minimal acyclic automaton: words share prefixes and suffixes, and the path of
a word yields its number, which leads to its token ids. The automaton is one
flat file. Spark hands it to every executor, where all Python workers map the
same pages. Words outside the lexicon are merged by the BPE ranks, so the
result never depends on what the lexicon holds.
"""

from __future__ import annotations

import json
import mmap
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.shared import put_file, read, ship_package

#: How byte-level BPE cuts a text into words before merging.
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
LEXICON_WORDS = 1 << 16
#: Encoded words that a worker remembers; beyond it the memory starts anew.
REMEMBERED = 1 << 18


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def load_vocabulary(content: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of the mergeable tokens, and of special tokens, from a tokenizer's JSON text."""
    table = json.loads(content)
    alphabet = byte_alphabet()
    special = {t["content"]: t["id"] for t in table["added_tokens"]}
    tokens = {bytes(alphabet[c] for c in token): i
              for token, i in table["model"]["vocab"].items() if token not in special}
    return tokens, special


# --- the automaton ---------------------------------------------------------

def compile_lexicon(entries: dict[bytes, bytes]) -> bytes:
    """A flat file of a minimal automaton over the words, with an output for each.

    States that accept the same endings are one state. Every edge says how
    many words sort before those behind it, so that the sum along a word's
    path, plus one for each shorter word passed, is the word's number.
    """
    words = sorted(entries)
    registry: dict[tuple, int] = {}
    edges: list[tuple] = []
    below: list[int] = []

    def register(final: bool, children: list[tuple[int, int]]) -> int:
        key = (final, tuple(children))
        if key not in registry:
            registry[key] = len(edges)
            edges.append(key)
            below.append(final + sum(below[c] for _, c in children))
        return registry[key]

    # The states on the path of the last word are open; all others are final.
    path: list[tuple[bool, list]] = [(False, [])]
    previous = b""

    def close(depth: int) -> None:
        while len(path) - 1 > depth:
            final, children = path.pop()
            path[-1][1].append((previous[len(path) - 1], register(final, children)))

    for word in words:
        shared = len(os.path.commonprefix([word, previous]))
        close(shared)
        path.extend((False, []) for _ in word[shared:])
        path[-1] = (True, path[-1][1])
        previous = word
    close(0)
    root = register(*path[0])

    first, labels, targets, skips = [0], bytearray(), [], []
    for final, children in edges:
        before = int(final)
        for label, target in children:
            labels.append(label)
            targets.append(target)
            skips.append(before)
            before += below[target]
        first.append(len(labels))
    ends = np.cumsum([0, *(len(entries[w]) for w in words)])
    parts = [np.array(x, "<i4").tobytes() for x in (
        first, targets, skips, [final for final, _ in edges], ends)]
    parts += [bytes(labels), b"".join(entries[w] for w in words)]
    head = np.array([root, *map(len, parts)], "<i4").tobytes()
    return head + b"".join(parts)


class Lexicon:
    """Looks words up in a compiled lexicon; reads it in place, without copying."""

    def __init__(self, buffer) -> None:
        view = memoryview(buffer)
        root, *sizes = np.frombuffer(view[:32], "<i4").tolist()
        at, parts = 32, []
        for size in sizes:
            parts.append((at, at + size))
            at += size
        numbers = [view[a:b].cast("i") for a, b in parts[:5]]
        self.first, self.targets, self.skips, self.final, self.ends = numbers
        self.root, self.buffer, self.labels, self.outputs = root, buffer, parts[5][0], parts[6][0]

    def get(self, word: bytes) -> bytes | None:
        state, number, base = self.root, 0, self.labels
        for at in range(len(word)):
            edge = self.buffer.find(word[at:at + 1], base + self.first[state],
                                    base + self.first[state + 1]) - base
            if edge < 0:
                return None
            number += self.skips[edge]
            state = self.targets[edge]
        if not self.final[state]:
            return None
        start = self.outputs
        return self.buffer[start + self.ends[number]:start + self.ends[number + 1]]


# --- encoding and decoding inside a task ----------------------------------

class Encoder(dict):
    """Token ids of words as little-endian 32-bit numbers, found on first use."""

    def __init__(self, tokens: dict[bytes, int], special: dict[str, int],
                 lexicon: Lexicon | None = None) -> None:
        self.lexicon = lexicon
        # One piece at a time: the text is already cut into words.
        self.merge = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=tokens,
                                       special_tokens={}).encode_ordinary
        self.special = {text: i.to_bytes(4, "little") for text, i in special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.bytes_of = {i: t for t, i in tokens.items()} | {
            i: t.encode() for t, i in special.items()}

    def __missing__(self, word: str) -> bytes:
        found = self.lexicon.get(word.encode()) if self.lexicon else None
        if found is None:
            found = np.array(self.merge(word), "<u4").tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        parts = self.cut.split(text or "") if self.cut else [text or ""]
        return b"".join(self.special[part] if at % 2 else
                        b"".join(map(self.__getitem__, PIECES.findall(part)))
                        for at, part in enumerate(parts))

    def decode(self, ids: bytes | None) -> str:
        numbers = np.frombuffer(ids or b"", "<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, numbers)).decode("utf-8", "replace")


_ENCODERS: dict[str, Encoder] = {}


def _encoder(vocabulary: str, lexicon: str | None) -> Encoder:
    """This worker's encoder; the lexicon file is mapped, not read."""
    key = lexicon or ""
    if key not in _ENCODERS:
        _ENCODERS.clear()
        mapped = None
        if lexicon:
            with open(SparkFiles.get(lexicon), "rb") as file:
                mapped = Lexicon(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        _ENCODERS[key] = Encoder(*load_vocabulary(vocabulary), mapped)
    return _ENCODERS[key]


# --- the Spark side --------------------------------------------------------

def frequent_words(texts: DataFrame, text: str, n: int) -> list[str]:
    """The n most frequent words over all rows; ties go to the word that sorts first."""
    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found: Counter = Counter()
            for value in frame[text].dropna():
                found.update(PIECES.findall(value))
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    words = (texts.select(text).mapInPandas(counts, "word string, n long")
             .groupBy("word").agg(F.sum("n").alias("n")))
    return [r["word"] for r in words.orderBy(F.desc("n"), "word").limit(n).collect()]


class CorpusTokenizer:
    """Encodes and decodes columns with one vocabulary and the lexicon of one corpus.

    ``vocabulary`` is the path of a byte-level BPE tokenizer's JSON file. The
    driver reads it and Spark ships its content. Special tokens that occur in
    a text are encoded as such.
    """

    def __init__(self, spark: SparkSession, vocabulary: str) -> None:
        ship_package(spark)
        self.spark = spark
        with open(vocabulary, encoding="utf-8") as file:
            self.content = file.read()
        self.shipped = spark.sparkContext.broadcast(self.content)
        self.lexicon: str | None = None

    def learn_words(self, texts: DataFrame, text: str = "text", n: int = LEXICON_WORDS) -> CorpusTokenizer:
        """Compile the corpus's n most frequent words. Changes the speed alone."""
        encoder = Encoder(*load_vocabulary(self.content))
        entries = {w.encode(): encoder[w] for w in frequent_words(texts, text, n)}
        self.lexicon = f"lexicon-{uuid.uuid4().hex}.bin"
        self.spark.sparkContext.addFile(
            put_file(self.spark, self.lexicon, compile_lexicon(entries)))
        return self

    def encode(self, text: str) -> Column:
        """Ids of a text column as little-endian unsigned 32-bit numbers; null gives none."""
        shipped, lexicon = self.shipped, self.lexicon

        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = _encoder(shipped.value, lexicon)
            for batch in batches:
                yield batch.map(encoder.encode)

        return F.pandas_udf(encode, "binary")(text)

    def round_trip(self, text: str) -> Column:
        """``ids`` as ``encode`` gives them, and ``text`` decoded from them again.

        One function does both, so each task holds a single vocabulary.
        """
        shipped, lexicon = self.shipped, self.lexicon

        def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            encoder = _encoder(shipped.value, lexicon)
            for batch in batches:
                ids = batch.map(encoder.encode)
                yield pd.DataFrame({"ids": ids, "text": ids.map(encoder.decode)})

        return F.pandas_udf(both, "ids binary, text string")(text)


def encode_texts(documents: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (little-endian unsigned 32-bit) and ``n_tokens`` to every row.

    Null and empty texts have no tokens. Very long texts are encoded whole.
    Repeated rows stay; an empty table stays empty; columns of those names
    are replaced.
    """
    tokenizer = CorpusTokenizer(documents.sparkSession, vocabulary).learn_words(documents, text)
    return documents.withColumn("ids", tokenizer.encode(text)).withColumn(
        "n_tokens", (F.octet_length("ids") / 4).cast("long"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read(spark, folder, "documents").select("doc_id", "text")
    tokenizer = CorpusTokenizer(spark, vocabulary).learn_words(documents)
    return (documents.select("doc_id", tokenizer.round_trip("text").alias("tokens"))
            .select("doc_id", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("tokens.ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("tokens.text").cast("binary"), 256).alias("decoded_sha256")))
