"""From raw documents to a tokenised training corpus, in five stages.

``run(spark, sf_dir)`` reads ``documents`` from a folder and applies STAGES in
order. Every stage is written to the shared folder as Parquet and read again,
so a lost executor never repeats a finished stage.

All columns of ``documents`` and any further ones pass through unchanged, but
for text and n_chars where lines are cut. The last stage adds ids and n_tokens,
in place of columns of these names. Documents with a null or empty text fail
the quality rules; very long ones are treated whole; an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.bpe import encode_texts
from patronage.llm.line_dedup import drop_repeated_lines
from patronage.llm.mixing import mix_sources, with_domain
from patronage.llm.near_duplicates import link_duplicates
from patronage.llm.quality import score_quality
from patronage.llm.shared import WORD, read, settled

#: Target shares of domains and languages. Keeping documents comes first: the mix
#: leaves out a tenth of the words and repeats nothing, so a corpus far from these
#: shares moves only a little towards them.
MIX = ({"crawl": 4.0, "curated": 6.0}, {"en": 7.0, "de": 1.0, "fr": 1.0, "es": 1.0}, {})


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return score_quality(rows, carry=["doc"]).filter("kept").select("doc.*")


def drop_line_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs, and documents of which no word is left."""
    rows = docs.select(F.struct(*docs.drop("text").columns).alias("doc"), "doc_id", "text")
    cut = drop_repeated_lines(rows).filter((F.col("n_cut_lines") == 0) | F.col("text").rlike(WORD))
    changed = {"text": F.col("text"),
               "n_chars": F.when(F.col("n_cut_lines") > 0, F.char_length("text").cast("long"))
               .otherwise(F.col("doc.n_chars"))}
    return cut.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose word shingles are similar by 0.8 or more."""
    dropped = link_duplicates(docs, percent=80).filter(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw nine tenths of the words by domain, language and source, no document twice."""
    rows = with_domain(docs.select(F.struct("*").alias("doc"), "doc_id", "text", "lang", "source")).drop("text")
    mixed = mix_sources(rows, levels=["domain", "lang", "source"], weights=MIX,
                        tokens="n_words", share=0.9, epochs=1)
    return mixed.select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text (little-endian, 32 bits each) and their number."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_line_copies),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the encoded corpus."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir))
    return docs
