"""Quality filtering by weak supervision.

Simple rules vote that a text is good or bad, or abstain. No rule decides alone: how far each can be
trusted is estimated from how the rules agree over all documents, by expectation-maximisation of a
two-class model, and a text is kept if its posterior probability of being good is at least one half.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.session import materialize

BLANK_RUN = r"[ \x09-\x0D]+"

# When each rule votes, and for what: 0 for bad, 1 for good. Otherwise it abstains.
RULES = {
    "short": (0, "n_words < 20"),
    "word_length": (0, "word_chars < 2.5 * n_words or word_chars > 15 * n_words"),
    "symbols": (0, "n_symbols > 0.2 * n_words"),
    "repeated_lines": (0, "n_dup_lines > 2 and n_dup_lines > 0.3 * n_lines"),
    "repeated_words": (0, "n_repeat_words > 0.3 * n_words"),
    "capitals": (0, "n_capitals > 0.4 * word_chars"),
    "shouting": (0, "n_exclamations > 0.2 * n_words"),
    "plain": (1, "n_symbols <= 0.05 * n_words and n_exclamations <= 0.05 * n_words and n_capitals <= 0.15 * word_chars"),
    "varied": (1, "n_words >= 50 and n_dup_lines <= 0.1 * n_lines and n_repeat_words <= 0.15 * n_words"),
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals",
          "n_exclamations")


@dataclass
class QualityModel:
    """Log odds of a good text: before any vote, and what each rule's vote adds."""

    prior: float
    weights: dict[str, float]


def _count(text: str, kind: str) -> Column:
    """Characters of a class, which is given as in a regular expression."""
    return F.length(F.regexp_replace(text, f"[^{kind}]+", "")).cast("long")


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add one column for each of COUNTS, over the whole text; null counts as empty."""
    filled = documents.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    split = (filled.withColumn("_words", F.array_remove(F.split("_text", BLANK_RUN), ""))
             .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))))
    # Repeated three-word windows: each window's hash, its last bits replaced by the window's place, sorted. Only
    # windows whose hash equals a neighbour's can be repeated. Their words are then sorted and compared likewise,
    # since the bits that are left of a hash in a very long text are few.
    placed = (split.withColumn("_bits", F.expr("length(bin(size(_words)))"))
              .withColumn("_placed", F.expr(
                  "if(size(_words) < 3, array(), sort_array(transform(sequence(0, size(_words) - 3), i -> shiftleft("
                  "shiftright(xxhash64(_words[i], _words[i + 1], _words[i + 2]), _bits), _bits) + i)))")))
    likely = placed.withColumn("_likely", F.expr(
        "sort_array(transform(filter(_placed, (w, k) -> shiftright(w, _bits) <=> shiftright(get(_placed, k - 1), _bits) "
        "or shiftright(w, _bits) <=> shiftright(get(_placed, k + 1), _bits)), w -> struct("
        "concat_ws(' ', slice(_words, int(w - shiftleft(shiftright(w, _bits), _bits)) + 1, 3)) as words, "
        "int(w - shiftleft(shiftright(w, _bits), _bits)) as place)))"))
    repeated = likely.withColumn("_repeated", F.expr(
        "sort_array(transform(filter(_likely, (w, k) -> w.words <=> get(_likely, k - 1).words or w.words <=> get(_likely, k + 1).words), "
        "w -> w.place))"))
    counts = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _count("_text", "#*$%&|<>").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("aggregate(transform(_repeated, (p, k) -> least(3, coalesce(get(_repeated, k + 1), p + 3) - p)), 0L, "
               "(sum, n) -> sum + n)").alias("n_repeat_words"),
        _count("_text", r"\p{Lu}").alias("n_capitals"),
        _count("_text", "!").alias("n_exclamations"))
    # As a generated row, the counts are worked out once. Filters on plain columns would be moved down to the
    # texts, with all that the columns are made of written out at each mention.
    return repeated.select(*documents.columns, F.inline(F.array(counts)))


def fit_quality(measured: DataFrame, belief: float = 0.95, rounds: int = 50) -> QualityModel:
    """Estimate from all documents that pass the base rules how far each rule's vote can be trusted.

    Expectation-maximisation starts from taking every text with a bad vote for bad. In each round, half of
    what counts for a rule is the ``belief`` that its votes are right, the other half what the other rules
    make of the texts it votes on; so a rule can lose weight but not change sides. Documents are counted by
    their pattern of votes, and only these counts, at most 2 ** rules, reach the driver.
    """
    votes = [F.coalesce(F.expr(condition), F.lit(False)).alias(rule) for rule, (_, condition) in RULES.items()]
    counts = measured.where(~base_failed()).groupBy(*votes).count().collect()
    patterns = [([rule for rule in RULES if row[rule]], row["count"]) for row in counts]
    good = [0.98 if all(RULES[rule][0] for rule in voted) else 0.02 for voted, _ in patterns]
    model = QualityModel(0.0, {})
    for _ in range(rounds):
        texts = [1.0 + sum(n * (1 - p) for (_, n), p in zip(patterns, good, strict=True)),
                 1.0 + sum(n * p for (_, n), p in zip(patterns, good, strict=True))]
        weights = {}
        for rule, (side, _) in RULES.items():
            own = [(n, p) for (voted, n), p in zip(patterns, good, strict=True) if rule in voted]
            total, found = sum(n for n, _ in own), sum(n * p for n, p in own)
            of_good = (found + total * (belief if side else 1 - belief)) / 2
            of_bad = (total - found + total * (1 - belief if side else belief)) / 2
            weights[rule] = log((of_good + 0.01) / texts[1]) - log((of_bad + 0.01) / texts[0])
            weights[rule] = max(0.0, weights[rule]) if side else min(0.0, weights[rule])
        model = QualityModel(log(texts[1] / texts[0]), weights)
        good = [1 / (1 + exp(-model.prior - sum(weights[rule] for rule in voted))) for voted, _ in patterns]
    return model


def quality_of(model: QualityModel) -> Column:
    """Posterior probability that a measured text is good."""
    odds = F.lit(model.prior)
    for rule, weight in model.weights.items():
        odds = odds + F.when(F.expr(RULES[rule][1]), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def base_failed() -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure and judge every document: its counts, ``base_failed``, ``quality`` (0 to 1) and ``kept``.

    Documents with null or empty text have no words and are not kept. Copies are judged alike. An empty
    table gives no rows.
    """
    narrow = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    measured = materialize(measure(narrow).drop("text"), "text-measures")
    judged = measured.withColumns({"base_failed": base_failed(), "quality": quality_of(fit_quality(measured))})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
