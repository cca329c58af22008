"""Byte-pair encoding of a whole corpus through tables of distinct words.

White space separates words, and a word's ids do not depend on its neighbours, so equal
words need encoding only once.  Spark splits all texts and counts their distinct words;
the most frequent ones, up to a fixed number, are encoded once on the cluster and given
to every task.  A task encodes the other words as it meets them, keeps a bounded number of
these for later texts and puts all ids back by position.  Decoding looks each id up in
the list of pieces, which every task holds: the vocabulary is small and fixed.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table, stored
from tickframe.llm.words import slices
from tickframe.session import ship_package

VOCABULARY = "word_bpe_49k.json"
SHARED_WORDS = 1 << 16
PART = 4096
KEPT_WORDS = 1 << 16  # words of its own that a task keeps beside the shared ones
# White space as the tokenizer sees it; str.split() also splits at \x1c to \x1f.
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")


def split_words(text: str) -> list[str]:
    return [w for w in _SPACE.split(text) if w] if _SEPARATORS.search(text) else text.split()


class Encoder:
    """Encodes words with a tokenizer file's definition, without truncation or padding."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, words: list[str]) -> Iterator[bytes]:
        # An encoded word takes far more memory than its ids, so only a part is held at a time.
        for first in range(0, len(words), PART):
            for found in self.tokenizer.encode_batch_fast(words[first:first + PART], add_special_tokens=False):
                yield np.array(found.ids, "<u4").tobytes()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end in slices(batch.column(0), 16 << 20):
            counts = Counter()
            for text in batch.column(0).slice(row, end - row).to_pylist():
                counts.update(split_words(text or ""))
            # A word seen once here is left out: it could reach the shared table only by
            # being rare everywhere, and sharing such a word saves nothing.
            often = {w: n for w, n in counts.items() if n > 1}
            yield pa.RecordBatch.from_arrays(
                [pa.array(often, pa.string()), pa.array(often.values(), pa.int64())], names=["word", "n"])


def _encode_words(definition: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition)
        for batch in batches:
            ids = list(encoder.encode(batch.column(0).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["word", "ids"])

    return encode


def word_table(docs: DataFrame, definition: str, size: int = SHARED_WORDS) -> DataFrame:
    """(word, ids) of the ``size`` most frequent distinct words of all texts."""
    words = docs.select("text").mapInArrow(_count_words, "word string, n long")
    top = words.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return stored(top.select("word").mapInArrow(_encode_words(definition), "word string, ids binary"), "bpe-words")


def _encode_texts(definition: str, shared):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table, own = Encoder(definition), shared.value, {}
        for whole in batches:
            # Split words take many times the memory of their text, so slices are small.
            for row, end in slices(whole.column("text")):
                batch = whole.slice(row, end - row)
                texts = [split_words(t or "") for t in batch.column("text").to_pylist()]
                if not own or len(own) > len(table) + KEPT_WORDS:
                    own = dict(table)
                new = list(set().union(*texts) - own.keys())
                own.update(zip(new, encoder.encode(new), strict=True))
                ids = [b"".join(map(own.__getitem__, words)) for words in texts]
                names = [n for n in batch.schema.names if n != "token_ids"]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(n) for n in names), pa.array(ids, pa.binary())], names=[*names, "token_ids"])

    return encode


def encode(docs: DataFrame, tokenizer_file: str, shared_words: int = SHARED_WORDS) -> DataFrame:
    """Add ``token_ids``: the ids of each whole text as little-endian unsigned 32-bit integers.

    The ids are those of the tokenizer file without added special tokens; the strings of
    special tokens inside a text are encoded as those tokens.  A null text is an empty
    text and has no ids.  An input column named token_ids is replaced; the others stay.
    """
    docs = docs.drop("token_ids")
    return docs.mapInArrow(_encoding(docs, tokenizer_file, shared_words), docs.withColumn("token_ids", F.lit(b"")).schema)


def _encoding(docs: DataFrame, tokenizer_file: str, shared_words: int):
    """The step that encodes batches of ``docs``, with the shared word table built and sent out."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    table = word_table(docs, definition, shared_words)  # at most shared_words rows
    shared = spark.sparkContext.broadcast({r.word: bytes(r.ids) for r in table.toLocalIterator()})
    return _encode_texts(definition, shared)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, shared_words: int = SHARED_WORDS) -> DataFrame:
    """``encode`` and then ``decode`` in one step; the column text is left out of the result.

    Both run in the same Python worker, which saves the memory of a second one per task.
    """
    docs = docs.drop("token_ids", "decoded")
    encode_batches, decode_batches = _encoding(docs, tokenizer_file, shared_words), _decoding(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return decode_batches(b.drop_columns(["text"]) for b in encode_batches(batches))

    return docs.mapInArrow(run, docs.drop("text").withColumns({"token_ids": F.lit(b""), "decoded": F.lit("")}).schema)


def _decode_ids(definition: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Encoder(definition).tokenizer
        size = max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        pieces = [tokenizer.id_to_token(i) or "" for i in range(size)]
        del tokenizer  # only its pieces are needed from here on
        for whole in batches:
            for row, end in slices(whole.column("token_ids")):
                batch = whole.slice(row, end - row)
                texts = [" ".join(map(pieces.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
                         for ids in batch.column("token_ids").to_pylist()]
                names = [n for n in batch.schema.names if n != "decoded"]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(n) for n in names), pa.array(texts, pa.string())], names=[*names, "decoded"])

    return decode


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``: the pieces of ``token_ids``, special tokens included, joined by spaces.

    This is what a tokenizer file without a decoder decodes to.  Null ids give an empty text.
    """
    ship_package(encoded.sparkSession)
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(_decoding(tokenizer_file), encoded.withColumn("decoded", F.lit("")).schema)


def _decoding(tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        return _decode_ids(file.read())


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def bpe_job(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    path = tokenizer_file or tokenizer_path()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, path).select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
