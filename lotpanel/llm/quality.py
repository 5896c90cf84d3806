"""Judge document quality by weak supervision instead of all-must-pass filters.

Simple rules look at a text and vote good or bad, or abstain. How far each rule can be
trusted is estimated from how the rules agree over the whole corpus (expectation-
maximisation), and a document is kept if its votes make it more probably good than bad.
Everything that touches documents runs as built-in Spark expressions.
"""

from __future__ import annotations

from math import log
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpanel.llm.staging import stage

WORD_BREAK = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: name: (measure, votes good up to, votes bad from); a rule abstains in between. Measures rise as texts get worse.
RULES: dict[str, tuple[str, float, float]] = {
    "short": ("50 / greatest(n_words, 1)", 1.0, 2.5),
    "long_words": ("word_chars / greatest(n_words, 1)", 9.0, 14.0),
    "symbols": ("n_symbols / greatest(n_words, 1)", 0.02, 0.1),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.1, 0.3),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", 0.05, 0.15),
    "non_letters": ("1 - n_letters / greatest(word_chars, 1)", 0.15, 0.35),
    "capitals": ("n_capitals / greatest(n_letters, 1)", 0.15, 0.5),
}


def _removed(text: Column, pattern: str) -> Column:
    return F.char_length(F.regexp_replace(text, pattern, "")).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Counts per document over its whole text, null read as empty.

    n_repeat_words counts the words in ``WINDOW``-word windows that the text holds twice or
    more, the first one included. Windows are compared by a 64-bit hash; sorted (hash,
    position) pairs bring equal ones together in n log n steps, and only texts that have
    equal windows take that path.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", text.alias("text"), F.split(text, "\n", -1).alias("lines"),
                        F.filter(F.split(text, WORD_BREAK, -1), lambda w: w != "").alias("words"))
    lines = F.filter("lines", lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    windows = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])))
    counted = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _removed(F.col("text"), f"[^{SYMBOLS}]+").alias("n_symbols"),
        _removed(F.col("text"), "\\P{L}+").alias("n_letters"),
        _removed(F.col("text"), "\\P{Lu}+").alias("n_capitals"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"))
    return counted.withColumn("n_repeat_words", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), _covered(F.col("windows"))).otherwise(0)
        .cast("long")).drop("windows")


def _covered(windows: Column) -> Column:
    """Words covered by the windows whose hash occurs more than once."""
    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.aggregate(
        F.array(pairs), F.lit(0),
        lambda _, p: F.aggregate(
            F.array(F.array_sort(F.transform(F.filter(p, lambda x, i: (F.get(p, i - 1).h == x.h)
                                                      | (F.get(p, i + 1).h == x.h)), lambda x: x.i))),
            F.lit(0),
            lambda _, at: F.aggregate(
                F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0), lambda a, b: a + b)))


class Verdict(NamedTuple):
    """What the votes say of documents, kind by kind: first the good ones, then one kind of fault for each rule."""

    shares: np.ndarray  # of all documents, by kind
    rates: np.ndarray  # how often each rule votes bad where it votes, by kind and rule
    fault: np.ndarray  # whether a kind is believed to be a fault

    def p_good(self, votes: np.ndarray) -> np.ndarray:
        """Probability that documents with these votes (one row each) are good."""
        return _kinds(votes, self.shares, self.rates)[:, ~self.fault].sum(1)


def _kinds(votes: np.ndarray, shares: np.ndarray, rates: np.ndarray) -> np.ndarray:
    fit = np.log(shares) + (votes < 0) @ np.log(rates).T + (votes > 0) @ np.log(1 - rates).T
    weight = np.exp(fit - fit.max(1, keepdims=True))
    return weight / weight.sum(1, keepdims=True)


def fit_rules(votes: list[tuple[tuple[int, ...], int]], rounds: int = 100, false_alarms: float = 0.01,
              bear_out: float = 4.0, weight: float = 10.0) -> Verdict:
    """Learn from counted vote patterns, without labels, which bad votes to believe.

    ``votes`` holds (votes of all rules, documents with them), a vote being 1, -1 or 0. Texts are
    bad in different ways, so each rule has a kind of fault that it names, in which the other
    rules vote as they are found to. On good documents a rule votes bad at the rate
    ``false_alarms``. A kind is believed only if some other rule bears it out: beside the bad votes
    of the kind's own rule, that one's odds of a bad vote are ``bear_out`` times those in the whole
    corpus. A rule that votes on its own rejects nothing. ``weight`` documents that vote like the
    whole corpus steady rules that seldom vote.
    """
    patterns, n = np.array([p for p, _ in votes]), np.array([[count] for _, count in votes], float)
    bad, cast = patterns < 0, patterns != 0
    rules = patterns.shape[1]
    own = np.eye(rules, dtype=bool)
    overall = ((n * bad).sum(0) + weight * false_alarms) / ((n * cast).sum(0) + weight)
    start = np.vstack([np.full(rules, false_alarms), np.where(own, 0.9, overall)])
    shares, rates = np.full(rules + 1, 1 / (rules + 1)), start
    for _ in range(rounds):
        p = n * _kinds(patterns, shares, rates)
        shares = (p.sum(0) + 1) / (p.sum() + rules + 1)
        rates = (p.T @ bad + weight * start) / (p.T @ cast + weight)
        rates[0] = false_alarms
        rates[1:][own] = np.maximum(rates[1:][own], 0.5)
    odds = lambda rate: rate / (1 - rate)
    beside = ((n * bad).T @ bad + weight * overall) / ((n * bad).T @ cast + weight)
    borne_out = (odds(np.minimum(beside, 0.999)) >= bear_out * odds(np.minimum(overall, 0.999))) & ~own
    return Verdict(shares, rates, np.append(False, borne_out.any(1)))


def _probability(votes: list[Column], verdict: Verdict) -> Column:
    """``Verdict.p_good`` as an expression of the vote columns."""
    kinds = [F.exp(sum((F.when(vote == -1, log(rate)).when(vote == 1, log(1 - rate)).otherwise(0.0)
                        for vote, rate in zip(votes, rates)), F.lit(log(share))))
             for share, rates in zip(verdict.shares.tolist(), verdict.rates.tolist())]
    good = [kind for kind, fault in zip(kinds, verdict.fault) if not fault]
    return sum(good[1:], good[0]) / sum(kinds[1:], kinds[0])


def judge(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20, keep_from: float = 0.5) -> DataFrame:
    """Measure and judge every document; one row per input row.

    Returns doc_id, the counts of ``measure``, base_failed (fewer than ``min_words`` words, or
    over ``max_repeat_percent`` % of them repeated), p_good and kept: not base_failed and
    p_good at least ``keep_from``. Null and empty texts have no words and fail. Rows that
    repeat an id are judged one by one; an empty table gives an empty result. Other columns
    are not read.

    Only the counts of vote patterns reach the driver, 3 to the number of rules at most.
    """
    votes = [F.when(F.expr(rule) <= good, 1).when(F.expr(rule) >= bad, -1).otherwise(0).alias(name)
             for name, (rule, good, bad) in RULES.items()]
    measured = stage(measure(docs), "quality-measures")
    counted = [(tuple(r["votes"]), r["count"])
               for r in measured.groupBy(F.array(*votes).alias("votes")).count().orderBy("votes").collect()]
    p_good = _probability(votes, fit_rules(counted)) if counted else F.lit(1.0)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (measured.withColumn("base_failed", failed).withColumn("p_good", p_good)
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= keep_from)))
