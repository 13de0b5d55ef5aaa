"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenized in parallel; only the count of pieces per length, at
most ``capacity`` numbers, reaches the driver.  There a plan is made by linear
grouping: long lengths are split into groups of equal cardinality and rounded
up to the longest of their group, configurations of these few sizes are chosen
by best fill, real lengths take the places of the rounded ones, and short
pieces go best-fit into what is left.  The plan speaks of runs of sequences, so
its size depends on ``capacity`` and not on the number of documents.  Each
piece then finds its place from its length and its rank among equal lengths.

Rules: null text counts as empty; every document ends with the separator id,
so an empty one is a single token.  Only documents longer than ``capacity`` are
cut.  Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import bisect
import os
import re
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from liftoff.llm.common import landed, read_documents

CAPACITY = 2048
SEPARATOR = (0).to_bytes(4, "little")
REMEMBERED_WORDS = 1_000_000
#: Parts of a word that never share a token: runs of letters, runs of signs, single digits.
PARTS = re.compile(r"[^\W\d_]+|(?:[^\s\w]|_)+|\d|\w")
#: Words with these characters are not cut into parts: an apostrophe joins letters, the lower case
#: of the capital letters depends on their place, and Python takes the control codes for white space.
WHOLE = re.compile("['\u03a3\u0130\x1c-\x1f]")


#: Byte-level models write each byte as one printable character: itself, or one from 256 on.
BYTE_CHARACTERS = {
    byte: 256 + at for at, byte in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b != 173))}


class Remembered(dict):
    """A dictionary that works out what it lacks and keeps it."""

    def __init__(self, work_out: Callable[[str], bytes]):
        super().__init__()
        self.work_out = work_out

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.work_out(key)
        return value


class WordEncoder:
    """Token ids of whole texts by a word-level BPE file, remembering words it has seen.

    The tokenizer lower-cases, drops white space and encodes runs of letters,
    signs and single digits apart, so a text's ids are those of its words and a
    word's ids are those of its parts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        #: A text that spells one of these is encoded whole, as the tokenizer finds them before anything else.
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words, self.parts = Remembered(self._word), Remembered(self._part)

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def _part(self, part: str) -> bytes:
        if part[0].isalnum() and not (part.isalpha() or part.isdecimal()):
            return self._whole(part)  # letters with other numbers, such as small raised ones
        written = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(written)])

    def _word(self, word: str) -> bytes:
        if WHOLE.search(word):
            return self._whole(word)
        if not word.isascii():
            word = unicodedata.normalize("NFC", word)
        return b"".join(map(self.parts.__getitem__, PARTS.findall(word.lower())))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if any(token in text for token in self.added):
            return self._whole(text)
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
            self.parts.clear()
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("block", pa.int32()), ("place", pa.int64())])


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document with their lengths and checksums.

    ``block`` is the task that made a piece and ``place`` its rank there among
    pieces of its length; both hold only for the rows as written, so land them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block = word_encoder(tokenizer_path), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "") + SEPARATOR
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), block, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), PIECES.types)], schema=PIECES)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, from_arrow_schema(PIECES))


class PackingPlan:
    """Where the n-th piece of each length goes.

    Each step of the plan puts ``count`` pieces of one length, from rank
    ``first`` on, into consecutive sequences from ``sequence`` on, ``each`` to
    a sequence, starting at ``offset`` there.
    """

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY, groups: int = 64):
        self.capacity, self.sequences = capacity, 0
        self.steps: list[tuple[int, int, int, int, int, int]] = []
        self.used = defaultdict(int)  # pieces of each length that have a place
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # space left -> runs of sequences
        self.spaces: list[int] = []  # the keys of room, ascending
        cut = capacity // 8
        self._place_long({n: c for n, c in counts.items() if n > cut}, groups)
        for length in sorted((n for n in counts if n <= cut), reverse=True):
            self._place_best_fit(length, counts[length])
        steps = np.array(sorted(self.steps) or np.zeros((0, 6)), dtype=np.int64)
        self.length, self.first, self.count, self.sequence, self.each, self.offset = steps.T

    def _put(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        self.steps.append((length, self.used[length], count, sequence, each, offset))
        self.used[length] += count

    def _leave(self, space: int, run: tuple[int, int]) -> None:
        if space and run[1]:
            if not self.room[space]:
                bisect.insort(self.spaces, space)
            self.room[space].append(run)

    def _take(self, space: int) -> tuple[int, int]:
        run = self.room[space].pop()
        if not self.room[space]:
            self.spaces.remove(space)
        return run

    def _place_long(self, counts: dict[int, int], groups: int) -> None:
        """Group, round up, fill sequences by configurations and substitute the real lengths."""
        total, passed = sum(counts.values()), 0
        members: dict[int, list[list[int]]] = defaultdict(list)  # rounded length -> [length, count]
        tops: dict[int, int] = {}
        for length in sorted(counts, reverse=True):
            group = passed * groups // total
            members[tops.setdefault(group, length)].append([length, counts[length]])
            passed += counts[length]
        left = {size: sum(c for _, c in m) for size, m in members.items()}
        while left:
            chosen = self._configuration(left)
            times = min(left[size] // n for size, n in chosen.items())
            base, self.sequences = self.sequences, self.sequences + times
            runs = [(base, times, 0)]  # sequences alike so far: first, number, tokens used
            for size, n in chosen.items():
                left[size] -= n * times
                if not left[size]:
                    del left[size]
                for _ in range(n):
                    runs = self._substitute(members[size], runs)
            for first, number, used in runs:
                self._leave(self.capacity - used, (first, number))

    def _configuration(self, left: dict[int, int]) -> dict[int, int]:
        """The longest size left, with the sizes that fill its sequence best.

        A bit set holds the sums that the sizes so far can make; going back
        through the sets gives the sizes of the largest sum.
        """
        longest = max(left)
        space = self.capacity - longest
        fits, sums = (1 << (space + 1)) - 1, [1]
        items = []
        for size in sorted(left, reverse=True):
            for _ in range(min(left[size] - (size == longest), space // size)):
                items.append(size)
                sums.append((sums[-1] | sums[-1] << size) & fits)
        best, chosen = sums[-1].bit_length() - 1, {longest: 1}
        for size, before in zip(reversed(items), reversed(sums[:-1])):
            if not before >> best & 1:
                best -= size
                chosen[size] = chosen.get(size, 0) + 1
        return chosen

    def _substitute(self, pieces: list[list[int]], runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Give each sequence of ``runs`` one piece of a group, the longest first."""
        out = []
        for first, number, used in runs:
            while number:
                length, count = pieces[0]
                n = min(count, number)
                self._put(length, n, first, 1, used)
                out.append((first, n, used + length))
                first, number = first + n, number - n
                pieces[0][1] -= n
                if not pieces[0][1]:
                    del pieces[0]
        return out

    def _place_best_fit(self, length: int, count: int) -> None:
        while count:
            at = bisect.bisect_left(self.spaces, length)
            if at == len(self.spaces):
                number = -(-count // (self.capacity // length))
                self._leave(self.capacity, (self.sequences, number))
                self.sequences += number
                continue
            space = self.spaces[at]
            first, number = self._take(space)
            each = min(space // length, count)
            n = min(number, count // each)
            self._put(length, n * each, first, each, self.capacity - space)
            count -= n * each
            self._leave(space, (first + n, number - n))
            self._leave(space - each * length, (first, n))

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        at = np.searchsorted((self.length << 48) + self.first, (length << 48) + rank, "right") - 1
        n = rank - self.first[at]
        return self.sequence[at] + n // self.each[at], self.offset[at] + n % self.each[at] * length


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of ``docs`` with its sequence and the offset where it starts there."""
    pieces = landed(cut_into_pieces(docs, tokenizer_path, capacity), "pieces")
    by_block = landed(pieces.groupBy("block", "length").agg(F.count(F.lit(1)).alias("pieces")), "piece-counts")
    counts = {r["length"]: r["n"] for r in by_block.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    plan = PackingPlan(counts, capacity)
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_block.select("block", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = plan.places(batch["length"].to_numpy(), batch["rank"].to_numpy())
            yield pa.RecordBatch.from_arrays(
                batch.columns[:5] + [pa.array(x) for x in places],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = pieces.join(firsts, ["block", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack(read_documents(spark, tables_dir), default_tokenizer())
