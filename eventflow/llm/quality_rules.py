"""Document quality from rules that vote or abstain, weighed by their estimated accuracy."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8  # words of a window that counts as repeated text
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"
GOOD, BAD, ABSTAIN = 1, 0, 2

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_distinct long, n_capitals long, n_exclaims long, n_lines long"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in an 8-word window found twice or more, the first one included.

    Windows are told apart by doubling: codes of two neighbouring codes, three times over.
    """
    if len(words) <= WINDOW:
        return 0
    code = np.unique(pd.factorize(np.array(words, dtype=object))[0], return_inverse=True)[1].astype(np.int64)
    for step in (1, 2, 4):
        code = np.unique(code[:-step] * (len(words) + 1) + code[step:], return_inverse=True)[1].astype(np.int64)
    again = np.bincount(code)[code] > 1
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[:-WINDOW][again] += 1
    edges[WINDOW:][again] -= 1
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def measure(text: str | None) -> tuple[int, ...]:
    """The figures of one text, in the order of ``MEASURES``; a null text counts as empty."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = Counter(line for line in raw.split(b"\n") if line.strip())
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        sum(lines.values()) - len(lines),
        repeated_words(words),
        len(set(words)),
        len(raw) - len(raw.translate(None, CAPITALS)),
        raw.count(b"!"),
        sum(lines.values()),
    )


def measure_all(texts: pd.Series) -> pd.DataFrame:
    names = [part.split()[0] for part in MEASURES.split(", ")]
    return pd.DataFrame([measure(t) for t in texts], columns=names)


def votes(m: str = "quality_measures") -> list[Column]:
    """Each rule's vote on a measured document: good, bad or abstain."""
    share = lambda name: F.col(f"{m}.{name}") / F.greatest(F.col(f"{m}.n_words"), F.lit(1))
    long_enough = F.col(f"{m}.n_words") >= 20

    def rule(bad: Column, good: Column) -> Column:
        return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)

    length = share("word_chars")
    return [
        rule(share("n_symbols") > 0.1, share("n_symbols") < 0.02),
        rule(F.col(f"{m}.n_capitals") > 0.3 * F.col(f"{m}.word_chars"), F.col(f"{m}.n_capitals") < 0.1 * F.col(f"{m}.word_chars")),
        rule(long_enough & (share("n_repeat_words") > 0.5), long_enough & (share("n_repeat_words") < 0.05)),
        rule((length < 2) | (length > 14), (length > 3) & (length < 10)),
        rule(long_enough & (share("n_distinct") < 0.2), share("n_distinct") > 0.3),
        rule(share("n_exclaims") > 0.1, share("n_exclaims") < 0.02),
        rule(F.col(f"{m}.n_dup_lines") > F.greatest(0.5 * F.col(f"{m}.n_lines"), F.lit(2)), long_enough & (F.col(f"{m}.n_dup_lines") == 0)),
    ]


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Posterior probability of good quality for each vote pattern, by expectation-maximisation.

    ``patterns`` has one row per pattern and one column per rule.  A document is good or has one of as
    many kinds of fault as there are rules.  Each of these hidden classes has its own probability of
    a bad or good vote of every rule, which says how far that vote can be trusted; abstaining says
    nothing.  The start takes a pattern
    without a bad vote for good, and any other for the fault that its first bad vote names.  Bad votes on
    good documents are held to be rare beforehand; otherwise votes that always come alone say nothing.
    """
    bad = patterns == BAD
    start = np.where(bad.any(axis=1), bad.argmax(axis=1) + 1, 0)
    chance = np.full((patterns.shape[1] + 1, len(patterns)), 0.01)
    chance[start, np.arange(len(patterns))] = 1
    chance /= chance.sum(axis=0)
    for _ in range(rounds):
        weights = counts * chance
        score = np.log(weights.sum(axis=1) + 0.5)[:, None] + np.zeros_like(weights)
        for column in patterns.T:
            votes_cast = np.stack([weights[:, column == v].sum(axis=1) + 0.1 for v in (BAD, GOOD)], axis=1)
            votes_cast[0, GOOD] += 0.1 * counts.sum()
            trust = np.log(votes_cast / votes_cast.sum(axis=1, keepdims=True))
            score += np.where(column == ABSTAIN, 0, trust[:, np.where(column == ABSTAIN, GOOD, column)])
        before, chance = chance, np.exp(score - score.max(axis=0))
        chance /= chance.sum(axis=0)
        if np.abs(chance - before).max() < 1e-9:
            break
    return chance[0]


def judge_quality(docs: DataFrame, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``quality_measures`` (a struct), ``quality`` (probability of good quality) and ``accepted``.

    The probabilities are fitted to the vote patterns of all rows, weighted by how often each occurs;
    at most 3 patterns to the power of the number of rules reach the driver.  Null texts are judged as
    empty ones, equal texts alike, rows are neither lost nor merged, an empty table gives an empty
    result, and input columns named like a result column are replaced.
    """
    voted = docs.withColumn("quality_measures", F.pandas_udf(measure_all, MEASURES)(F.col(text_column))).withColumn("quality_votes", F.array(*votes()))
    seen = voted.groupBy("quality_votes").count().collect()
    patterns = np.array([r["quality_votes"] for r in seen], dtype=int)
    good = fit_votes(patterns, np.array([r["count"] for r in seen], dtype=float)) if seen else []
    table = docs.sparkSession.createDataFrame(
        [([int(v) for v in p], float(g)) for p, g in zip(patterns, good)], "quality_votes array<int>, quality double"
    )
    return (
        voted.drop("quality", "accepted").join(F.broadcast(table), "quality_votes", "left").drop("quality_votes")
        .withColumn("accepted", F.col("quality") >= threshold)
    )
