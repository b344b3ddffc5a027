"""Byte-pair encoding and decoding with a compiled lexicon of frequent words.

The corpus' frequent words are encoded once and compiled into a minimal acyclic
transducer: an automaton whose words share prefixes and suffixes, and whose
path through a word gives the word's number and so its token ids.  Executors
map the file into memory.  A word that it lacks is split and merged pair by pair
by the vocabulary's ranks, so the ids never depend on what the lexicon holds.

Defined results: a null or blank text has no tokens; repeated rows and null
keys stay as they are; other columns are not read.
"""

from __future__ import annotations

import hashlib
import json
import mmap
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnlens.llm.common import per_batch, ship_file, table

#: A word is frequent if it is at least this share of the corpus' words, so a lexicon has at most 500,000.
FREQUENT_SHARE = 2e-6
#: Words that one Python worker remembers before those not met again lately are forgotten; twice as many at most.
REMEMBERED_WORDS = 200_000
#: Pieces of words whose ids it remembers besides.
REMEMBERED_PIECES = 100_000
#: Bytes of text encoded together.
BYTES = 4 << 20
WORD_BPE = "word_bpe_49k.json"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: itself, or the next free one from 256."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Ids, merges, splitting rules and special strings of a word-end BPE tokenizer file."""

    def __init__(self, definition: str):
        rules = json.loads(definition)
        model = rules["model"]
        self.ids: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.tokens = [""] * (1 + max(*self.ids.values(), *self.special.values()))
        for token, i in chain(self.ids.items(), self.special.items()):
            self.tokens[i] = token
        letters = byte_letters()
        self.inner = [self.ids[x] for x in letters]
        self.last = [self.ids[x + end] for x in letters]
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.joined = [self.ids[a + b] for a, b in model["merges"]]
        split = next(p["pattern"]["Regex"] for p in rules["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find_pieces = regex.compile(split).findall
        self.merged: dict[bytes, tuple[int, ...]] = {}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split

    def pieces(self, word: bytes) -> Iterator[bytes | int]:
        """The normalised pieces of a blank-free word, and the ids of special strings in it."""
        for part in self.split_special(word.decode()) if b"<|" in word else [word.decode()]:
            if part in self.special:
                yield self.special[part]
            else:
                # Lower case letter by letter: a capital sigma at a word's end is treated like any other.
                whole = part if part.isascii() else unicodedata.normalize("NFC", part)
                lower = whole.replace("Σ", "σ").lower()
                yield from (x.encode() for x in self.find_pieces(lower))

    def encode(self, word: bytes) -> tuple[int, ...]:
        """Token ids of a blank-free word."""
        ids: list[int] = []
        for piece in self.pieces(word):
            if isinstance(piece, int):
                ids.append(piece)
                continue
            # Many words differ only in capitals and in the punctuation around a piece.
            found = self.merged.get(piece)
            if found is None:
                if len(self.merged) >= REMEMBERED_PIECES:
                    self.merged.clear()
                found = self.merged[piece] = self.merge(piece)
            ids += found
        return tuple(ids)

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of a piece: join the pair of lowest rank, leftmost first, until none can be joined."""
        ids = [self.inner[b] for b in piece[:-1]] + [self.last[piece[-1]]]
        rank_of, none = self.ranks.get, len(self.joined)
        ranks = [rank_of(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i:i + 2] = [self.joined[best]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), none)
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), none)
        return tuple(ids)


class Lexicon:
    """A minimal acyclic transducer from words to id sequences, read from mapped memory."""

    HEADER = 5

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.memory = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        ints = memoryview(self.memory)
        states, arcs, outputs, ids, self.labels_at = ints[:4 * self.HEADER].cast("i")
        at = 4 * self.HEADER
        parts = []
        for n in (states + 1, states, arcs, arcs, outputs + 1, ids):
            parts.append(ints[at:at + 4 * n].cast("i"))
            at += 4 * n
        self.first, self.final, self.target, self.skip, self.output, self.ids = parts

    @staticmethod
    def compile(entries: dict[bytes, tuple[int, ...]]) -> bytes:
        """Build the automaton from sorted words, merging states with equal futures as soon as they are complete."""
        known: dict[tuple, int] = {}
        arcs_of: list[tuple] = []
        final_of: list[int] = []
        count_of: list[int] = []

        def close(final: int, arcs: list[tuple[int, int]]) -> int:
            key = (final, *arcs)
            if key not in known:
                known[key] = len(arcs_of)
                arcs_of.append(tuple(arcs))
                final_of.append(final)
                count_of.append(final + sum(count_of[t] for _, t in arcs))
            return known[key]

        ordered = sorted(entries)
        path: list[list] = [[0, []]]  # open states: [final, arcs]; the letter to the next one is in previous
        previous = b""
        for word in [*ordered, b""]:
            shared = len(os.path.commonprefix([word, previous]))
            while len(path) > shared + 1:
                final, arcs = path.pop()
                path[-1][1].append((previous[len(path) - 1], close(final, arcs)))
            path.extend([0, []] for _ in word[shared:])
            if word:
                path[-1][0] = 1
            previous = word
        root = close(*path[0])
        order = [root, *(s for s in range(len(arcs_of)) if s != root)]
        place = {s: i for i, s in enumerate(order)}
        first, target, skip, labels = [0], [], [], bytearray()
        for s in order:
            before = final_of[s]
            for letter, t in arcs_of[s]:
                labels.append(letter)
                target.append(place[t])
                skip.append(before)
                before += count_of[t]
            first.append(len(target))
        sequences = [entries[w] for w in ordered]
        output = np.cumsum([0, *map(len, sequences)])
        ids = [i for s in sequences for i in s]
        body = [first, [final_of[s] for s in order], target, skip, output, ids]
        at = 4 * (Lexicon.HEADER + sum(map(len, body)))
        header = [len(order), len(target), len(sequences), len(ids), at]
        return b"".join(np.asarray(x, np.int32).tobytes() for x in [header, *body]) + bytes(labels)

    def get(self, word: bytes) -> tuple[int, ...] | None:
        state = number = 0
        find, base = self.memory.find, self.labels_at
        for i in range(len(word)):
            arc = find(word[i:i + 1], base + self.first[state], base + self.first[state + 1]) - base
            if arc < 0:
                return None
            number += self.skip[arc]
            state = self.target[arc]
        return tuple(self.ids[self.output[number]:self.output[number + 1]]) if self.final[state] else None


class Encoder(dict):
    """(decimal ids, decoded tokens) by blank-free word, parts with one space between: remembered, from the lexicon, or merged."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        super().__init__()
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.older: dict[bytes, tuple[bytes, bytes]] = {}
        self.numerals = [b"%d" % i for i in range(len(vocabulary.tokens))]
        self.strings = [t.encode() for t in vocabulary.tokens]

    def __missing__(self, word: bytes) -> tuple[bytes, bytes]:
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        out = self.older.get(word)
        if out is None:
            ids = self.lexicon and self.lexicon.get(word)
            if ids is None:
                ids = self.vocabulary.encode(word)
            out = (b" ".join([self.numerals[i] for i in ids]), b" ".join([self.strings[i] for i in ids]))
        self[word] = out
        return out

    def encode(self, text: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The same for whole texts; the vocabulary names no other way of decoding than joining tokens by a space.

        Each distinct word is looked up once for all texts given together.
        """
        words, ends = split_words(text)
        numbered = words.dictionary_encode()
        place = numbered.indices.to_numpy()
        found = [self[w] for w in numbered.dictionary.cast(pa.binary()).to_pylist()]
        # A word of which nothing is left has no part in the result.
        left = np.array([bool(f[0]) for f in found], bool)[place]
        ends = np.concatenate([[0], np.cumsum(left)])[ends].astype(np.int32)
        return tuple(pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), pa.array(part, pa.binary()).take(
            pa.array(place[left]))), b" ") for part in (list(zip(*found)) or ([], [])))


def split_words(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All runs of characters other than space and 0x09-0x0D, and where each text's begin; empty ones at the edges stay."""
    parts = pc.ascii_split_whitespace(pc.fill_null(text, ""))
    return parts.flatten(), parts.offsets.to_numpy() - parts.offsets[0].as_py()


def by_size(text: pa.Array) -> Iterator[pa.Array]:
    """The texts in runs of about BYTES, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(text):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BYTES, "right")))
        yield text.slice(at, end - at)
        at = end


def frequent_words(docs: DataFrame, share: float = FREQUENT_SHARE) -> list[bytes]:
    """Words that are at least ``share`` of all words.

    Such a word reaches that share in at least one batch, so a batch reports only
    those that do there, and the result has at most 1 / share words.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = pa.concat_arrays([split_words(t)[0] for t in by_size(batch.column("text"))]).value_counts()
        word, n = counts.field(0).cast(pa.binary()), counts.field(1)
        word, n = (x.filter(pc.greater(pc.binary_length(word), 0)) for x in (word, n))
        total = pc.sum(n).as_py() or 0
        often = pc.greater_equal(n, share * total)
        return pa.record_batch([pa.concat_arrays([pa.array([b""]), word.filter(often)]),
                                pa.concat_arrays([pa.array([total], pa.int64()), n.filter(often)])], ["word", "n"])

    counts = docs.select("text").mapInArrow(per_batch(count), "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n"))
    # The empty word carries the number of all words.
    total = F.max(F.when(F.length("word") == 0, F.col("n")))
    least = share * (counts.agg(total.alias("n")).first()["n"] or 0)
    return [bytes(r["word"]) for r in counts.filter((F.length("word") > 0) & (F.col("n") >= least)).collect()]


_encoders: dict[str, Encoder] = {}


def encode_documents(docs: DataFrame, vocabulary_path: str, share: float = FREQUENT_SHARE,
                     with_ids: bool = True) -> DataFrame:
    """docs' doc_id with the number of every whole text's tokens, digests, and the token ids if asked for.

    The digests are of the ids as decimals with one space between, and of the
    text that the ids decode to.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as f:
        definition = f.read()
    vocabulary = Vocabulary(definition)
    lexicon_file = ship_file(spark, "lexicon", Lexicon.compile({w: vocabulary.encode(w) for w in frequent_words(docs, share)}))
    shared = spark.sparkContext.broadcast(definition)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        if lexicon_file not in _encoders:
            _encoders.clear()
            _encoders[lexicon_file] = Encoder(Vocabulary(shared.value), Lexicon(SparkFiles.get(lexicon_file)))
        encoder = _encoders[lexicon_file]
        counts, ids_sha, decoded_sha, every = [], [], [], []
        for some in by_size(batch.column("text")):
            for ids, decoded in zip(*map(pa.Array.to_pylist, encoder.encode(some)), strict=True):
                counts.append(ids.count(b" ") + 1 if ids else 0)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                decoded_sha.append(hashlib.sha256(decoded).hexdigest())
                if with_ids:
                    every.append(np.fromstring(ids, np.int32, sep=" "))
        columns = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()),
                   "ids_sha256": pa.array(ids_sha, pa.string()), "decoded_sha256": pa.array(decoded_sha, pa.string())}
        if with_ids:
            columns["ids"] = pa.array(every, pa.list_(pa.int32()))
        return pa.record_batch(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(per_batch(encode), schema)


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; the vocabulary's folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(table(spark, data_dir, "documents"), os.path.join(folder, WORD_BPE), with_ids=False)
