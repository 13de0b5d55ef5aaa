"""Byte-level BPE encoding and decoding of whole texts, by SQL inside each task.

The split pattern cuts a text into words.  Each task keeps the ids of words it
has met; new words are encoded together by a recursive DuckDB query over their
byte tokens: adjacent tokens join the merge table, every word contracts its
leftmost pair of lowest rank, and words leave the recursion once no pair is
left.  In a very long word, such as a text without spaces or an encoded file, one
pair at a time would take time by the square of its length.  There every pair
contracts that no other contraction can reach before it, which gives the same
ids (see ``ENCODE_LONG``).  Decoding selects the tokens of the ids from the
vocabulary and concatenates their bytes in order.

Rules: null text counts as empty and has no ids.  Special tokens do not exist:
their strings are ordinary text.  Repeated rows are encoded each time.
"""

from __future__ import annotations

import base64
import os
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftoff.llm.common import read_documents

#: Splits a text into the words that are encoded separately.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
REMEMBERED_WORDS = 300_000
LONG_WORD = 500  # characters from which a word is contracted at many places at once

ENCODE = """
WITH RECURSIVE state(word, tokens) USING KEY (word) AS (
    SELECT word, tokens FROM words
    UNION
    SELECT state.word, tokens[:place - 1] || [merged::INT] || tokens[place + 2:]
    FROM state JOIN (
        -- the lowest rank first, then the leftmost place
        SELECT word, min(merged::BIGINT << 32 | place) >> 32 AS merged,
               min(merged::BIGINT << 32 | place) & 4294967295 AS place
        FROM (SELECT word, unnest(tokens[:-2]) AS first, unnest(tokens[2:]) AS second,
                     generate_subscripts(tokens[2:], 1) AS place FROM state) AS pairs
        JOIN merges USING (first, second)
        GROUP BY word) AS best USING (word)
)
SELECT tokens FROM state ORDER BY word
"""

#: A contraction changes what happens at a pair only if it ends in a token that
#: covers both places, and none is longer than ``reach`` bytes.  So a pair is next
#: if no pair within reach has a lower rank, or the same one further left.  The
#: latter may contract together, every other one where they overlap, unless the
#: token they make can at once be part of one with a lower rank (``early``).
ENCODE_LONG = """
WITH RECURSIVE state(word, place, token) USING KEY (word, place) AS (
    SELECT word, place, token FROM letters
    UNION
    (WITH pairs AS (
        SELECT word, place, next, merged, early, row_number() OVER (PARTITION BY word ORDER BY place) AS number
        FROM (SELECT word, place, token AS first, lead(token) OVER following AS second, lead(place) OVER following AS next
              FROM recurring.state WHERE token >= 0 WINDOW following AS (PARTITION BY word ORDER BY place))
        LEFT JOIN merges USING (first, second)
    ), near AS (
        SELECT *, merged = min(merged) OVER (
                      PARTITION BY word ORDER BY place RANGE BETWEEN {reach} PRECEDING AND {reach} FOLLOWING) AS lowest,
               early AND merged = min(merged) OVER (
                      PARTITION BY word ORDER BY place RANGE BETWEEN {reach} PRECEDING AND 1 PRECEDING) AS waits,
               lag(merged) OVER (PARTITION BY word ORDER BY place) IS NOT DISTINCT FROM merged AS goes_on
        FROM pairs
    ), rows AS (
        -- where the row of overlapping pairs began, and whether its first pair is next
        SELECT *, max(CASE WHEN NOT goes_on THEN {{'at': number, 'next': lowest}} END) OVER (
            PARTITION BY word ORDER BY place ROWS UNBOUNDED PRECEDING) AS start
        FROM near
    ), chosen AS (
        SELECT word, place, next, merged FROM rows
        WHERE lowest AND start.next AND (number - start.at) % 2 = 0 AND NOT coalesce(waits, false)
    )
    SELECT word, place, merged FROM chosen UNION ALL SELECT word, next, -1 FROM chosen)
)
SELECT list(token ORDER BY place) AS tokens FROM state WHERE token >= 0 GROUP BY word ORDER BY word
"""

DECODE = """
SELECT array_to_string(list_select(tokens, list_transform(ids, lambda id: id + 1)), '') AS bytes
FROM texts, vocabulary ORDER BY text
"""


class ByteCodec:
    """Encodes and decodes with the ranks of one ``.tiktoken`` file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.db = duckdb.connect()
        spill = os.path.join(tempfile.gettempdir(), f"byte-codec-{os.getpid()}")
        self.db.execute(f"SET threads = 1; SET memory_limit = '250MB'; SET temp_directory = '{spill}'")
        # One character for each byte, as the engine joins text and not binary values.
        tokens = [""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token.decode("latin-1")
        self._table("vocabulary", pa.table({"tokens": pa.array([tokens], pa.list_(pa.string()))}))
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.words: dict[str, bytes] = {}
        self.merges = False  # whether the merge table exists, which decoding does without

    def _add_merges(self) -> None:
        merges = [(self.ranks[token[:cut]], self.ranks[token[cut:]], rank)
                  for token, rank in self.ranks.items() for cut in range(1, len(token))
                  if token[:cut] in self.ranks and token[cut:] in self.ranks]
        first, second, merged = map(np.array, zip(*merges))
        part_of = np.full(max(self.ranks.values()) + 1, np.iinfo(np.int64).max)  # the lowest token that each is part of
        np.minimum.at(part_of, np.r_[first, second], np.r_[merged, merged])
        self._table("merges", pa.table({"first": first, "second": second, "merged": merged,
                                        "early": part_of[merged] <= merged}))
        self.merges = True

    def _table(self, name: str, rows: pa.Table) -> None:
        self.db.register("incoming", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def _learn_long(self, word: str) -> None:
        data = word.encode()
        known = set(data)
        reach = max(len(token) for token in self.ranks if known.issuperset(token))
        self.db.register("letters", pa.table({
            "word": np.zeros(len(data), np.int32), "place": np.arange(len(data), dtype=np.int32),
            "token": self.bytes[np.frombuffer(data, np.uint8)]}))
        ids = self.db.sql(ENCODE_LONG.format(reach=reach)).to_arrow_table()["tokens"].combine_chunks()
        self.words[word] = ids.flatten().to_numpy().astype(np.int32).tobytes()

    def _learn(self, words: list[str]) -> None:
        if not self.merges:
            self._add_merges()
        for word in words:
            if len(word) > LONG_WORD:
                self._learn_long(word)
        words = [word for word in words if len(word) <= LONG_WORD]
        for at in range(0, len(words), 50_000):
            some = words[at:at + 50_000]
            data = [w.encode() for w in some]
            ends = np.cumsum([0, *map(len, data)], dtype=np.int32)
            tokens = self.bytes[np.frombuffer(b"".join(data), np.uint8)]
            self.db.register("words", pa.table({
                "word": np.arange(len(some), dtype=np.int32), "tokens": pa.ListArray.from_arrays(ends, tokens)}))
            ids = self.db.sql(ENCODE).to_arrow_table()["tokens"].combine_chunks()
            flat, cuts = ids.flatten().to_numpy().tobytes(), np.cumsum([0, *(4 * ids.value_lengths().to_numpy())]).tolist()
            self.words.update(zip(some, map(flat.__getitem__, map(slice, cuts, cuts[1:]))))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text."""
        split = [SPLIT.findall(text) for text in texts]
        if len(self.words) > REMEMBERED_WORDS:
            # The words met first are mostly the common ones.
            self.words = dict(islice(self.words.items(), REMEMBERED_WORDS // 2))
        found = [list(map(self.words.get, words)) for words in split]
        gaps = [[i for i, known in enumerate(ids) if known is None] for ids in found]
        if unseen := {words[i] for words, missing in zip(split, gaps) for i in missing}:
            self._learn(list(unseen))
        for words, ids, missing in zip(split, found, gaps):
            for i in missing:
                ids[i] = self.words[words[i]]
        joined = list(map(b"".join, found))
        ends = np.cumsum([0, *(len(i) // 4 for i in joined)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(joined), np.int32))

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """The bytes of each list of ids."""
        self.db.register("texts", pa.table({"text": np.arange(len(ids), dtype=np.int32), "ids": ids}))
        return [(text or "").encode("latin-1") for text in self.db.sql(DECODE).to_arrow_table()["bytes"].to_pylist()]


@lru_cache(maxsize=1)
def byte_codec(path: str) -> ByteCodec:
    return ByteCodec(path)


def _parts(batch: pa.RecordBatch, column: str, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of so many rows, for bounded memory."""
    yield from (batch.select(["doc_id", column]).slice(at, rows) for at in range(0, batch.num_rows, rows))


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_codec(ranks_path)
        for batch in batches:
            for part in _parts(batch, "text"):
                ids = codec.encode([text or "" for text in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``bytes`` that the ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_codec(ranks_path)
        for batch in batches:
            for part in _parts(batch, "ids"):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(codec.decode(part["ids"]), pa.binary())], names=["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, bytes binary")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoding_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of ids and bytes."""
    path = default_ranks()
    return decode(encode(read_documents(spark, tables_dir), path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
