"""Token ids of a corpus in ORC files, in ascending document order or in that of a mixture.

Each document is encoded whole and closed with an end id. Documents are range
partitioned by id, so every file holds one contiguous id range, sorted. ORC
stores the ids with integer run-length encoding; row indexes and a Bloom filter
on ``doc_id`` let a read of a few documents skip whole stripes, and a full read
takes stripes in parallel.

Documents with a null text are encoded as empty ones (the end id alone). Rows
that repeat a ``doc_id`` are all kept, ordered by text; a null id sorts first.
An empty table gives files without rows.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.tables import read_table
from tickwise.session import new_run_dir

END_ID = 1
WORD_TOKENIZER = "word_bpe_49k.json"
#: Words, runs of letters and runs of signs whose ids a Python worker remembers; beyond it, it starts afresh.
WORDS_KEPT = 600_000
#: Tells tokenizers that encode word by word from others: cases, accents, signs, digits and gaps.
_PROBE = "The Cat's  naïve,(ÉTÉ) -- 12ab.\nof ofof theThe  "

TOKEN_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("start_in_part", T.LongType()),
    T.StructField("n_tokens", T.LongType()),
    T.StructField("token_ids", T.ArrayType(T.IntegerType())),
])

# Letters that the tokenizer's normaliser only lower-cases, one by one, and
# signs that it leaves alone. A word of these splits into runs of either.
_LETTERS = "a-zA-ZÀ-ÖØ-öø-ÿ"
_SIGNS = re.escape(".,;:!?()#$%&*|-")
_PLAIN = re.compile(f"[{_LETTERS}{_SIGNS}]+")
_RUNS = re.compile(f"[{_LETTERS}]+|[{_SIGNS}]+")


class WordEncoder(dict):
    """Maps a word without spaces to its ids as little-endian 32-bit integers.

    The tokenizer drops white space and never joins text across it, so a
    document's ids are those of its space-separated words in order. Words recur,
    and looking one up is far cheaper than encoding it again. With a tokenizer
    that isn't like that, whole texts are encoded instead.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.byte_letters: dict[str, str] = {}
        self.by_word = True
        self.by_word = self.encode(_PROBE) == self._whole(_PROBE)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        if _PLAIN.fullmatch(word):
            ids = b"".join([self.get(run) or self._run(run) for run in _RUNS.findall(word.lower())])
        else:
            ids = self._whole(word)
        if len(word) < 100:
            self[word] = ids
        return ids

    def _run(self, run: str) -> bytes:
        """Ids of one run of lower-case letters or of signs: only the merges are left to do."""
        text = run if run.isascii() else "".join([self.byte_letters.get(c) or self._letter(c) for c in run])
        ids = self[run] = _packed([token.id for token in self.tokenizer.model.tokenize(text)])
        return ids

    def _letter(self, letter: str) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        found = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(letter)
        self.byte_letters[letter] = "".join(part for part, _ in found)
        return self.byte_letters[letter]

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_word:
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _packed(ids: list[int]) -> bytes:
    return np.asarray(ids, dtype="<u4").tobytes()


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """The Python worker's encoder, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def encoded(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID, by_id: bool = True) -> DataFrame:
    """Rows of ``TOKEN_SCHEMA`` in ascending ``doc_id`` order, one range of ids per partition.

    Without ``by_id``, documents stay in the order and partitions that they come in, such as
    the shuffled shards of a mixture.

    ``start_in_part`` counts the ids of all documents before this one in its
    partition. The tokenizer file is read here and its text sent to the tasks;
    a tokenizer's size doesn't depend on the corpus.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    end = _packed([end_id])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                piece = batch.slice(start, 500)
                ids = [encoder.encode(text.as_py()) + end for text in piece.column(1)]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays([
                    piece.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(before + ends[:-1]),
                    pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values),
                ], names=TOKEN_SCHEMA.names)
                before += int(ends[-1])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if by_id:
        rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return rows.mapInArrow(encode, TOKEN_SCHEMA)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, by_id: bool = True) -> None:
    """Encode ``docs`` and write the ids as ORC files under ``path``, which must not exist."""
    (encoded(docs, tokenizer_path, end_id, by_id).write
     .option("orc.create.index", "true").option("orc.bloom.filter.columns", "doc_id")
     .option("orc.bloom.filter.fpp", "0.01").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, n_tokens, token_ids and ``start``: the number of ids in all documents before.

    A filter on ``doc_id`` reaches the files, which skip stripes by their
    statistics and Bloom filters. The offsets of the parts come from the small
    count column alone; they are broadcast, being two numbers for each file.
    """
    rows = spark.read.schema(TOKEN_SCHEMA).orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
             .select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("before_part")))
    return (rows.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("before_part") + F.col("start_in_part")).alias("start"), "n_tokens", "token_ids"))


@F.arrow_udf(T.LongType())
def ids_crc32(token_ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""
    _encoders.clear()  # encoding is over when its files are read: free what the worker remembers
    ends, values = token_ids.offsets.to_numpy(), token_ids.values.to_numpy().astype("<i4", copy=False)
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def token_digests(docs: DataFrame, tokenizer_path: str, by_id: bool = True) -> DataFrame:
    """Write ``docs`` as token files, read them back and digest each document's ids.

    The files are in the folder token-files-.../orc under ``spark.checkpoint.dir``.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'token-files')}/orc"
    write_token_files(docs, path, tokenizer_path, by_id=by_id)
    return (read_token_files(spark, path)
            .select("doc_id", "start", "n_tokens", ids_crc32("token_ids").alias("ids_crc32")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of the ``documents`` table with the tokenizer file in ``TOKENIZER_DIR``."""
    return token_digests(read_table(spark, folder, "documents"),
                         os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
