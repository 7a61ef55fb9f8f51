"""Token counts of a corpus for every context limit, from one exact histogram of document lengths.

Documents are counted by their encoded length.  Sums from the longest length downwards then say
for any limit how many documents exceed it and how many tokens remain when they are cut.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import stage

#: How the vocabulary's text is split before its pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Lengths summed as one block before the blocks themselves are summed.
BLOCK = 4096


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-pair encoding whose ranks stand in the file ``path``; a process loads it once."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_count(text: str | Column = "text", vocabulary: str | None = None) -> Column:
    """Encoded length of a text; 0 for null and empty ones.

    ``vocabulary`` is a rank file that every executor can open, by default the one in the folder
    that the environment variable TOKENIZER_DIR names there.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = encoding(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).encode_ordinary
        return pa.array([len(encode(t.as_py() or "")) for t in texts], type=pa.int64())

    return count(F.col(text) if isinstance(text, str) else text)


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """``(n_tokens, documents)`` for each length that occurs; its size is bounded by the longest document."""
    return docs.select(length.alias("n_tokens")).groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps of the corpus, one row for each length that occurs.

    Columns: ``context_limit``, ``documents`` of just that length, ``documents_longer``,
    ``tokens_kept`` when longer ones are cut to the limit, ``tokens_cut``, and ``quantile``, the share
    of documents that fit.  Between two limits all sums are linear, see ``totals_at``.  An empty
    histogram gives an empty table.
    """
    histogram = stage(histogram, "tokens")  # read twice below; the texts are encoded once
    block = F.floor(F.col("n_tokens") / BLOCK)
    tokens = F.col("n_tokens") * F.col("documents")
    cells = histogram.withColumns({"block": block, "tokens": tokens})
    # Sums over all longer lengths: within a block, then over the blocks, of which there are few.
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = cells.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    blocks = blocks.select(
        "block",
        *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"later_{c}") for c in "dt"],
        *[F.sum(c).over(everything).alias(f"all_{c}") for c in "dt"],
    )
    within = lambda c: F.coalesce(F.sum(c).over(longer), F.lit(0))
    cells = cells.withColumns({"longer_d": within("documents"), "longer_t": within("tokens")}).join(blocks, "block")
    more, theirs = F.col("longer_d") + F.col("later_d"), F.col("longer_t") + F.col("later_t")
    cut = theirs - more * F.col("n_tokens")
    return cells.select(
        F.col("n_tokens").alias("context_limit"),
        "documents",
        more.alias("documents_longer"),
        (F.col("all_t") - cut).alias("tokens_kept"),
        cut.alias("tokens_cut"),
        (1 - more / F.col("all_d")).alias("quantile"),
    )


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``context_totals`` for any limits, such as 2048, whether or not a document has that length."""
    wanted = histogram.sparkSession.createDataFrame([(int(x),) for x in set(limits)], "n_tokens long").withColumn("documents", F.lit(0).cast("long"))
    known = histogram.unionByName(wanted).groupBy("n_tokens").agg(F.sum("documents").alias("documents"))
    return context_totals(known).where(F.col("context_limit").isin(list(set(limits))))
