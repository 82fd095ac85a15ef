"""Document quality by weak supervision.

Cheap rules each vote good, vote bad or abstain. Expectation-maximisation over
the counts of all vote patterns estimates how often each rule is right, and a
document is kept when the posterior probability of good quality is at least
one half. Two base rules, too few words and too much repetition, reject a
document whatever the others say.

The documents are read once, by built-in functions alone. Only the counts of
distinct vote patterns, at most 3 to the power of the number of rules, reach
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.shared import read, settled, words_of

WINDOW = 8
MIN_WORDS = 20
SYMBOLS = r"[#*$%&|<>]"
GOOD, BAD, ABSTAIN = 1, -1, 0
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_loose_marks", "n_capital_runs")
ROUNDS = 50


def with_text_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that the rules read.

    n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal
    an earlier line), n_repeat_words (words inside 8-word windows that occur
    twice or more in the text), n_loose_marks (punctuation that follows no
    letter or digit) and n_capital_runs. A null text counts as empty. Columns
    of these names are replaced.
    """
    # The caller's columns travel as one, so that their names cannot clash with those used here.
    staged = documents.drop(*MEASURES).select(
        F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    staged = staged.withColumn("_words", words_of(F.col("_text")))
    paired = lambda step: lambda x, i: F.xxhash64(x, F.get("_names", i + step))
    # A window is named by doubling: hashes of 1, 2, 4 and then 8 words.
    staged = staged.withColumn("_names", F.transform("_words", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):
        staged = staged.withColumn("_names", F.transform("_names", paired(step)))
    staged = staged.withColumn("_windows", F.slice(
        "_names", F.lit(1), F.greatest(F.size("_names") - (WINDOW - 1), F.lit(0))))
    # Only texts with a repeated window need their windows sorted.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    staged = staged.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform(
        "_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    twice = F.filter("_sorted", lambda x, i: (
        ((i > 0) & (x["w"] == F.get("_sorted", i - 1)["w"]))
        | F.coalesce(x["w"] == F.get("_sorted", i + 1)["w"], F.lit(False))))
    staged = staged.withColumn("_starts", F.when(
        F.col("_sorted").isNotNull(), F.sort_array(F.transform(twice, lambda x: x["i"]))))
    covered = F.aggregate(
        "_starts", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, s: F.struct((s + WINDOW).alias("end"),
                              (a["n"] + s + WINDOW - F.greatest(a["end"], s)).alias("n")))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda pattern: F.regexp_count("_text", F.lit(pattern)).cast("long")
    return staged.withColumn("_lines", lines).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": count(SYMBOLS),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered["n"], F.lit(0)).cast("long"),
        "n_loose_marks": count(r"(?<![\p{L}\p{N}])[^\p{L}\p{N}\s]"),
        "n_capital_runs": count(r"\p{Lu}{2}"),
    }).select("row.*", *MEASURES)


def base_failed() -> Column:
    """Too short, or more than 30 % of the words in repeated windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN).cast("tinyint")


def quality_votes() -> dict[str, Column]:
    """The rules: each votes bad on a clear fault, good on clear soundness, else abstains."""
    words, chars = F.col("n_words"), F.col("word_chars")
    rare = lambda n, share: _vote(100 * F.col(n) > share * words, 100 * F.col(n) <= share / 5 * words)
    return {
        "symbols": rare("n_symbols", 10),
        "loose_marks": rare("n_loose_marks", 20),
        "capital_runs": rare("n_capital_runs", 30),
        "repeated_words": rare("n_repeat_words", 20),
        "word_length": _vote((chars < 2 * words) | (chars > 15 * words),
                             (chars >= 3 * words) & (chars <= 12 * words)),
    }


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and how likely each class casts each vote, by rule."""

    prior: float
    rules: tuple[str, ...]
    #: by rule: {vote: (probability if good, probability if bad)}
    votes: tuple[dict[int, tuple[float, float]], ...]

    def log_odds(self, pattern: tuple[int, ...]) -> float:
        """Log odds that a document with these votes is good."""
        return log(self.prior / (1 - self.prior)) + sum(
            log(table[v][0] / table[v][1]) for table, v in zip(self.votes, pattern, strict=True))


def fit_votes(patterns: dict[tuple[int, ...], int], rules: tuple[str, ...]) -> VoteModel:
    """Estimate the accuracy of each rule from how often every vote pattern occurs.

    Starts from the belief that rules are mostly right and that most
    documents are good, which also settles which of the two classes is which.
    """
    total = sum(patterns.values())
    start = {GOOD: (0.7, 0.3), BAD: (0.02, 0.4), ABSTAIN: (0.28, 0.3)}
    model = VoteModel(0.9, rules, tuple(start for _ in rules))
    for _ in range(ROUNDS if total else 0):
        good = {p: n / (1 + exp(-max(-500.0, min(500.0, model.log_odds(p)))))
                for p, n in patterns.items()}
        n_good = sum(good.values())
        tables = []
        for at in range(len(rules)):
            table = {}
            for vote in (GOOD, BAD, ABSTAIN):
                yes = sum(x for p, x in good.items() if p[at] == vote)
                both = sum(n for p, n in patterns.items() if p[at] == vote)
                # Smoothed by one document a vote, so that no vote is ever proof.
                table[vote] = ((yes + 1) / (n_good + 3), (both - yes + 1) / (total - n_good + 3))
            tables.append(table)
        model = VoteModel((n_good + 1) / (total + 2), rules, tuple(tables))
    return model


def score_quality(documents: DataFrame, text: str = "text",
                  carry: list[str] | None = None) -> DataFrame:
    """Add the text measures, base_failed, p_good and kept to every document.

    ``carry`` names the input columns to return, by default all of them.

    Works on all rows. Null and empty texts have no words and fail the base
    rules; repeated rows are judged alike; an empty table stays empty.
    Columns of the input with the names of the results are replaced.
    """
    votes = quality_votes()
    results = [*MEASURES, "base_failed", "p_good", "kept"]
    carried = [c for c in (documents.columns if carry is None else carry) if c not in results]
    rows = documents.select(F.struct(*carried).alias("row"), F.col(text).alias("text"))
    measured = settled(with_text_measures(rows).withColumn("base_failed", base_failed())
                       .withColumns({f"_vote_{name}": v for name, v in votes.items()}).drop("text"))
    names = [f"_vote_{name}" for name in votes]
    # Texts that fail the base rules would teach the model nothing but length.
    counts = measured.filter(~F.col("base_failed")).groupBy(*names).count().collect()
    model = fit_votes({tuple(r[n] for n in names): r["count"] for r in counts}, tuple(votes))
    odds = F.lit(log(model.prior / (1 - model.prior)))
    for name, table in zip(names, model.votes, strict=True):
        value = F.lit(0.0)
        for vote, (good, bad) in table.items():
            value = F.when(F.col(name) == vote, log(good / bad)).otherwise(value)
        odds = odds + value
    return (measured.withColumn("p_good", F.when(F.col("base_failed"), 0.0)
                                .otherwise(1 / (1 + F.exp(-odds))))
            .withColumn("kept", F.col("p_good") >= 0.5).select("row.*", *results))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return score_quality(documents, carry=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "p_good")
