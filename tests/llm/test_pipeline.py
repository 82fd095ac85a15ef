"""Callers' columns survive the corpus operators, whatever they are called."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from llm.texts import SCHEMA, corpus
from patronage.llm import line_dedup, mixing, quality, sharding

#: Names that the operators might use themselves.
CLASHING = ["_text", "_id", "_doc", "_key", "_tokens", "_words", "row", "doc", "mark", "cut", "domain", "n"]


def marked(documents, names):
    return documents.withColumns({n: F.concat(F.lit(f"{n} of "), F.col("doc_id").cast("string")) for n in names})


def unchanged(df, names) -> bool:
    wrong = [~F.col(n).eqNullSafe(F.concat(F.lit(f"{n} of "), F.col("doc_id").cast("string"))) for n in names]
    return df.select(F.greatest(*[w.cast("int") for w in wrong]).alias("w")).filter("w = 1").isEmpty()


@pytest.fixture(scope="module")
def documents(spark):
    return marked(spark.createDataFrame(corpus(), SCHEMA), CLASHING)


@pytest.mark.parametrize("operator", [
    lambda df: sharding.assign_shards(df.withColumn("size", F.octet_length("text")), key=["doc_id"], size="size",
                                      limit=2000),
    lambda df: mixing.mix_sources(df, levels=["lang", "source"], weights=({}, {}), tokens="n_chars", share=1.0,
                                  epochs=1),
    line_dedup.drop_repeated_lines,
    quality.score_quality,
], ids=["shards", "mix", "lines", "quality"])
def test_operators_keep_the_callers_columns(documents, operator):
    result = operator(documents)
    assert set(documents.columns) <= set(result.columns)
    assert result.count() == documents.count() and unchanged(result, CLASHING)


@pytest.mark.parametrize("names", [[], [*CLASHING, "kept", "n_words", "n_lines", "epoch", "component_id"]],
                         ids=["plain", "clashing"])
def test_pipeline_keeps_columns(spark, odd, tmp_path, names):
    table = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    marked(table, names).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*table.columns, *names, "ids", "n_tokens"]
    assert 0 < result.count() <= table.count()
    assert not names or unchanged(result, names)
    assert result.filter("octet_length(ids) != 4 * n_tokens OR n_tokens = 0").isEmpty()


def test_pipeline_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
