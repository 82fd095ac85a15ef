"""Judge URLs by host rules and by association rules mined from labels.

Explicit rules come first: each names a host and the start of a path, fits
that host and all of its subdomains, and the longest fitting rule decides.
For every other URL the verdict comes from association rules: FP-growth
mines combinations of URL tokens that go with a bad label, and a URL that
holds all tokens of such a combination is blocked.

Rules are matched through an inverted index: each mined combination is filed
under its rarest token, so a URL meets only the combinations filed under one
of its own tokens.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.shared import read

#: (action, host, start of the path)
HOST_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

#: Item that stands for a bad label in a mined transaction. Tokens hold no
#: blank, so no URL can contain it.
BAD = "bad label"
#: Bad labelled pages that a mined combination must rest on, however many pages
#: are labelled. Fewer than this agree by chance too often.
MIN_BAD = 10


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0,
                  F.expr("substring({0}, instr({0}, '://') + 3)".format("_url")))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return host, path


def with_url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` and ``path``; columns of those names are replaced."""
    host, path = url_parts(F.col("_url"))
    return (pages.withColumn("_url", F.col(url))
            .withColumns({"host": host, "path": path}).drop("_url"))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: each domain suffix of the host and each path segment.

    Host suffixes carry an ``@``, so ``en`` in a host and in a path differ.
    Purely numeric segments are ids and tell nothing about other pages.
    """
    labels = F.filter(F.split(host, r"\."), lambda x: x != "")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels), F.lit(1))),
        lambda i: F.concat(F.lit("@"), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    segments = F.filter(F.split(F.lower(path), r"[/._ \-]+"),
                        lambda x: (x != "") & ~x.rlike("^[0-9]+$"))
    return F.array_distinct(F.concat(F.filter(suffixes, lambda x: x != "@"), segments))


def mine_block_rules(labelled: DataFrame, min_bad: int, min_confidence: float) -> DataFrame:
    """Token combinations that go with bad labels: tokens, key, confidence, support.

    ``labelled`` has columns tokens (array of distinct strings) and bad
    (boolean). A combination is kept when at least ``min_bad`` labelled rows
    hold it together with a bad label and at least ``min_confidence`` of the
    rows that hold it are bad. A combination that contains another kept one
    blocks nothing more and is dropped.
    """
    baskets = labelled.select(
        F.when(F.col("bad"), F.concat("tokens", F.array(F.lit(BAD)))).otherwise(F.col("tokens"))
        .alias("items")).filter(F.size("items") > 0)
    # Half a row less, so that rounding the share back to a count gives min_bad.
    share = (min_bad - 0.5) / max(1, baskets.count())
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, share),
                     minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules
             .filter(F.array_contains("consequent", BAD) & (F.col("support") >= share))
             .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"))
    frequency = model.freqItemsets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("token"), F.col("freq"))
    keyed = (rules.withColumn("token", F.explode("tokens")).join(frequency, "token")
             .groupBy("tokens").agg(F.min_by("token", F.struct("freq", "token")).alias("key"),
                                    F.first("confidence").alias("confidence"),
                                    F.first("support").alias("support")))
    smaller = keyed.select(F.col("tokens").alias("_small"), F.col("key").alias("_key"))
    contained = (keyed.withColumn("_key", F.explode("tokens")).join(smaller, "_key")
                 .filter((F.size("_small") < F.size("tokens"))
                         & (F.size(F.array_except("_small", "tokens")) == 0))
                 .select("tokens").distinct())
    return keyed.join(contained, "tokens", "left_anti")


def filter_urls(pages: DataFrame, labelled: DataFrame, *, id_column: str = "page_id",
                url: str = "url", host_rules=HOST_RULES, min_bad: int = MIN_BAD,
                min_confidence: float = 0.5) -> DataFrame:
    """Judge every row of ``pages`` by its URL.

    Returns id_column, host, path, rule, verdict (allow or block),
    mined_tokens and mined_confidence (the strongest mined combination that
    decided, else null). ``labelled`` holds url and bad (boolean) of judged
    URLs; rows with a null in either are left out. Without labelled rows only
    the host rules block. Null, empty and malformed URLs have empty host and
    path, fit no rule and are allowed. Repeated rows are judged alike, each
    on its own.
    """
    own = pages.select(F.col(id_column), F.col(url).alias("url"))
    parts = with_url_parts(own).withColumn("tokens", url_tokens(F.col("host"), F.col("path")))

    fitting = [F.when(((F.col("host") == host) | F.col("host").endswith("." + host))
                      & F.col("path").startswith(path),
                      F.struct(F.lit(len(host + path)).alias("n"), F.lit(host + path).alias("rule"),
                               F.lit(action).alias("action")))
               for action, host, path in host_rules]
    longest = (F.greatest(*fitting) if len(fitting) > 1
               else reduce(lambda a, b: a, fitting, F.lit(None).cast("struct<n:int,rule:string,action:string>")))
    judged = parts.withColumn("_rule", longest)

    known = with_url_parts(labelled.select("url", "bad").dropna()).select(
        url_tokens(F.col("host"), F.col("path")).alias("tokens"), "bad")
    mined = mine_block_rules(known, min_bad, min_confidence)

    # Verdicts depend on the URL's tokens alone, so each token set is matched once.
    sets = judged.filter(F.col("_rule").isNull()).select("tokens").distinct()
    index = mined.select(F.col("key"), F.col("tokens").alias("_need"), "confidence")
    hits = (sets.withColumn("key", F.explode("tokens")).join(index, "key")
            .filter(F.size(F.array_except("_need", "tokens")) == 0)
            .groupBy("tokens")
            .agg(F.max(F.struct("confidence", "_need")).alias("_hit")))
    out = judged.join(hits, "tokens", "left")
    decided = F.col("_rule").isNotNull()
    return out.select(
        id_column, "host", "path", F.col("_rule.rule").alias("rule"),
        F.when(decided, F.col("_rule.action"))
        .when(F.col("_hit").isNotNull(), "block").otherwise("allow").alias("verdict"),
        F.when(~decided, F.col("_hit._need")).alias("mined_tokens"),
        F.when(~decided, F.col("_hit.confidence")).alias("mined_confidence"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every page; labels come from the document that a page's URL numbers."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    labels = read(spark, folder, "labels").select(
        F.col("doc_id"), (F.col("quality") == 0).alias("bad"))
    number = F.regexp_extract("url", r"^[^?#]*/([0-9]{1,18})", 1)
    labelled = (pages.select("url", F.when(number != "", number.cast("long")).alias("doc_id"))
                .join(labels, "doc_id").select("url", "bad"))
    return filter_urls(pages, labelled)
