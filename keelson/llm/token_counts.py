"""Token counts behind a cache keyed by content and tokenizer digests.

A count depends on the text and the tokenizer file alone.  Each run joins the
digests of its texts to the stored counts, encodes only distinct texts that
are missing, and appends those to the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import read_table, staged, text_or_empty
from keelson.llm.word_memo import WordMemo, in_slices
from keelson.session import fresh_path, path_exists

#: Words whose counts a task remembers at least.
REMEMBERED_WORDS = 400_000


@lru_cache(maxsize=2)
def _piece_processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


class PieceCounter:
    """Token counts of texts under a sentencepiece model.

    Where no piece holds a space after other characters, no merge crosses a
    single space, so a text's count is the sum over its words, and repeated
    words are encoded once.  Texts with spaces at an end or side by side, and
    models without that property, are encoded whole.
    """

    def __init__(self, model: bytes):
        self.encoder = _piece_processor(model)
        pieces = (self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size()))
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces) and self._keeps_spaces()
        self.known = WordMemo(lambda words: list(map(len, self.encoder.encode(words, num_threads=1))), REMEMBERED_WORDS)

    def _keeps_spaces(self) -> bool:
        return len(self.encoder.encode("a  b", out_type=str)) > len(self.encoder.encode("a b", out_type=str))

    def count(self, texts: list[str]) -> list[int]:
        counts = []
        for some in in_slices(texts):
            whole = [i for i, t in enumerate(some)
                     if not self.by_word or "  " in t or t[:1] == " " or t[-1:] == " " or "▁" in t]
            words = [t.split(" ") for t in some]
            for i in whole:
                words[i] = []
            known = self.known(words)
            found = [sum(map(known, w)) for w in words]
            for i, ids in zip(whole, self.encoder.encode([some[i] for i in whole], num_threads=1)):
                found[i] = len(ids)
            counts += found
        return counts


def count_tokens(docs: DataFrame, model_path: str, cache_path: str) -> DataFrame:
    """Every row of docs with n_bytes (UTF-8) and n_tokens; docs has a text column.

    Null texts count as empty, which has no tokens.  Columns of docs that share
    a name with the added ones are replaced.  The cache at cache_path is a
    Parquet folder with one subfolder per tokenizer digest; it is created when
    missing and only ever appended to.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as f:
        model = f.read()
    store = f"{cache_path}/tokenizer={hashlib.sha256(model).hexdigest()}"
    schema = "digest binary, n_tokens long"
    stored = lambda: spark.read.schema(schema).parquet(store)
    digest = F.unhex(F.sha2(text_or_empty().cast("binary"), 256))

    texts = docs.select(digest.alias("digest"), text_or_empty().alias("text"))
    if path_exists(spark, store):
        texts = texts.join(stored(), "digest", "left_anti")
    misses = texts.dropDuplicates(["digest"])
    shared = spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            yield pd.DataFrame({"digest": batch["digest"], "n_tokens": counter.count(batch["text"].tolist())})

    misses.mapInPandas(encode, schema).write.mode("append").parquet(store)
    # Written once more, so that the join reads it by a shuffle of its own and can split a text with many copies.
    known = staged(stored().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")), "known-counts")
    kept = [c for c in docs.columns if c not in ("text", "digest", "n_tokens", "n_bytes")]
    keyed = docs.select(*[F.col(f"`{c}`") for c in kept], digest.alias("digest"),
                        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"))
    return keyed.join(known, "digest").drop("digest")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(docs, model, fresh_path(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))
