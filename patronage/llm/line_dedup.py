"""Remove later copies of repeated runs of lines.

Each document is a sequence of line ids. Runs of 1, 2, 4, 8 ... lines are
named by prefix doubling: a run's name comes from the names of its halves, so
equal names mean equal text. Two overlapping names then identify a run of any
length. For every line the shortest run of enough words that starts there,
and the shortest that ends there, are looked up among all documents. Suffixes
with such a prefix in common form an interval of the suffix array; its first
member stays and the run is deleted from the others. Together these shortest
runs cover every longer repeated run whole.

Only built-in functions are used, and no step gathers the copies of a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from patronage.llm.shared import WORD, read, settled

#: Words that a repeated run must have. Shorter ones, such as a heading, stay.
MIN_WORDS = 50


def lines_of(documents: DataFrame, text: str) -> DataFrame:
    """One row for each line that has a word: its number, id, word count and place.

    rank counts the document's lines with a word; before and after are the
    words ahead of the line and up to its end.
    """
    lines = documents.select("doc", "mark", F.posexplode(F.split(text, "\n")).alias("no", "line"))
    words = lines.select("doc", "mark", "no", F.xxhash64("line").alias("id"),
                         F.regexp_count("line", F.lit(WORD)).alias("words")).filter(F.col("words") > 0)
    order = W.partitionBy("doc", "mark").orderBy("no")
    after = F.sum("words").over(order.rowsBetween(W.unboundedPreceding, 0))
    return words.select("doc", "mark", "no", "id", F.row_number().over(order).alias("rank"),
                        (after - F.col("words")).alias("before"), after.alias("after"))


def _shortest_runs(min_words: int) -> Column:
    """All runs of a document that are the shortest from their first or up to their last line.

    Reads _lines (array of line structs in order) and _n1, _n2, ... (names of
    the runs of 1, 2, ... lines that start at each of them).
    """
    steps = []
    while (1 << len(steps)) <= min_words:
        steps.append(1 << len(steps))
    # A line has at least one word, so min_words lines always suffice.
    reach = F.array(*[F.lit(s) for s in reversed(steps)])
    line = lambda i: F.get("_lines", i)

    def too_short(first: Column, last: Column) -> Column:
        inside = (first >= 0) & (last < F.size("_lines"))
        return F.coalesce(inside & (line(last)["after"] - line(first)["before"] < min_words), F.lit(False))

    def run(first: Column, last: Column) -> Column:
        size = last - first + 1
        names = F.lit(None).cast("struct<x:bigint,y:bigint>")
        for step in steps:
            names = F.when(size >= step, F.struct(
                F.get(f"_n{step}", first).alias("x"), F.get(f"_n{step}", last - step + 1).alias("y"))
            ).otherwise(names)
        # Lines that are not neighbours in the document are no run.
        joined = line(last)["rank"] - line(first)["rank"] == last - first
        return F.when((first >= 0) & (last < F.size("_lines")) & joined, F.struct(
            size.alias("size"), names["x"].alias("x"), names["y"].alias("y"),
            line(first)["no"].alias("first"), line(last)["no"].alias("last")))

    ahead = lambda x, i: run(i, i + F.aggregate(
        reach, F.lit(0), lambda n, s: F.when(too_short(i, i + n + s - 1), n + s).otherwise(n)))
    back = lambda x, i: run(i - F.aggregate(
        reach, F.lit(0), lambda n, s: F.when(too_short(i - n - s + 1, i), n + s).otherwise(n)), i)
    return F.array_distinct(F.filter(F.concat(F.transform("_lines", ahead), F.transform("_lines", back)),
                                     lambda r: r.isNotNull()))


def repeated_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """doc, mark, first and last line number of every run that has an earlier copy."""
    often = lines.groupBy("id").agg(F.count("*").alias("n")).filter(F.col("n") > 1).select("id")
    own = (lines.join(often, "id").groupBy("doc", "mark")
           .agg(F.sort_array(F.collect_list(F.struct("no", "rank", "id", "before", "after"))).alias("_lines")))
    own = own.withColumn("_n1", F.transform("_lines", lambda x: x["id"]))
    half = 1
    doubled = lambda half: lambda x, i: F.xxhash64(x, F.get(f"_n{half}", i + half))
    while 2 * half <= min_words:
        own = own.withColumn(f"_n{2 * half}", F.transform(f"_n{half}", doubled(half)))
        half *= 2
    runs = settled(own.select("doc", "mark", F.explode(_shortest_runs(min_words)).alias("run"))
                   .select("doc", "mark", "run.*"))
    place = F.struct("doc", "mark", "first")
    earliest = (runs.groupBy("size", "x", "y").agg(F.min(place).alias("head"), F.max(place).alias("tail"))
                .filter(F.col("head") < F.col("tail")).drop("tail"))
    return (runs.join(earliest, ["size", "x", "y"]).filter(place > F.col("head"))
            .select("doc", "mark", "first", "last"))


def drop_repeated_lines(documents: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                        min_words: int = MIN_WORDS) -> DataFrame:
    """Delete every run of lines with ``min_words`` words or more that has an earlier copy.

    Returns all rows and columns with the text cut, plus n_lines and
    n_cut_lines. Earlier means a smaller id, or an earlier line of the same
    text. A row without an id comes before all others. Rows that repeat both
    id and text are one document and are cut alike. Null texts stay null and
    have no lines; an empty table stays empty. Columns named n_lines and
    n_cut_lines are replaced. Blank lines are deleted with the run around them.
    """
    # The caller's columns travel as one, so that their names cannot clash with those used here.
    marked = documents.drop("n_lines", "n_cut_lines").select(
        F.struct("*").alias("row"), F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.xxhash64(text).alias("mark"))
    own = F.col("row")[text]
    # Rows repeated in full would double their own lines.
    lines = settled(lines_of(marked.select("doc", "mark", own.alias("text")), "text").distinct())
    cuts = (repeated_runs(lines, min_words).groupBy("doc", "mark")
            .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("cut")))
    whole = marked.join(cuts, ["doc", "mark"], "left").withColumn("all", F.split(own, "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size("all") - 1), "cut")
    shortened = F.when(F.col("cut").isNull(), own).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("all", i)), "\n"))
    return whole.select(
        F.col("row").withField(text, shortened).alias("row"),
        F.when(own.isNull(), 0).otherwise(F.size("all")).cast("long").alias("n_lines"),
        F.coalesce(F.size("cut"), F.lit(0)).cast("long").alias("n_cut_lines")).select("row.*", "n_lines", "n_cut_lines")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with later copies of repeated line runs deleted."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents).select("doc_id", "n_lines", "n_cut_lines", "text")
