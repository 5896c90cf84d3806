"""Score toxicity with a factorization machine over hashed terms.

Besides a weight for each term, the model learns a short vector per term; the product of two
vectors is the weight of their meeting in one text. So an insult next to the mention of a
group can count for more than both alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpanel.llm.words import WORD_LIKE, words_of
from lotpanel.llm.workers import map_batches

TERM_BITS = 20


class Machine(NamedTuple):
    """Bias, and for each of the sorted ``terms`` its weight and vector."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def probability(self, terms: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
        """Toxicity of ``n_rows`` texts; ``terms[i]`` is an index into the model, present in text ``rows[i]``."""
        v = self.vectors[terms]
        sums = np.stack([np.bincount(rows, v[:, f], n_rows) for f in range(v.shape[1])], 1)
        pairs = (sums ** 2).sum(1) - np.bincount(rows, (v ** 2).sum(1), n_rows)
        return _sigmoid(self.bias + np.bincount(rows, self.weights[terms], n_rows) + pairs / 2)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _distinct_terms(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of each text, once per text, and the text they are from."""
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    both = np.unique(rows << TERM_BITS | (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64))
    return both & (1 << TERM_BITS) - 1, both >> TERM_BITS


def fit(texts: list[np.ndarray], toxic: np.ndarray, factors: int = 4, min_texts: int = 3, min_deviation: float = 4.0,
        steps: int = 650, rate: float = 0.1, seed: int = 7) -> Machine:
    """Train on texts given as arrays of distinct hashed terms.

    Only terms count that occur in ``min_texts`` texts and whose share of toxic texts lies at
    least ``min_deviation`` standard errors from the overall one; the many other words of a
    long text would only add noise. Weights follow the log loss by AdaGrad.
    """
    share = min(max(float(np.mean(toxic)) if len(toxic) else 0.0, 1e-3), 1 - 1e-3)
    rng = np.random.default_rng(seed)
    found = np.bincount(np.concatenate(texts or [np.empty(0, np.int64)]), minlength=1 << TERM_BITS)
    bad = np.bincount(np.concatenate([t for t, y in zip(texts, toxic) if y] or [np.empty(0, np.int64)]),
                      minlength=1 << TERM_BITS)
    told = (found >= min_texts) & (np.abs(bad - found * share) >= min_deviation * np.sqrt(found * share * (1 - share)))
    terms = np.flatnonzero(told)
    bias = float(np.log(share / (1 - share)))
    model = Machine(bias, terms, np.zeros(len(terms)), rng.normal(0, 0.02, (len(terms), factors)))
    if not len(terms):
        return model
    texts = [np.searchsorted(terms, t[told[t]]) for t in texts]
    seen_w, seen_v = np.full(len(terms), 0.1), np.full((len(terms), factors), 0.1)
    batch = min(256, -(-len(texts) // 8))
    for _ in range(steps):
        chosen = rng.integers(0, len(texts), batch)
        index = np.concatenate([texts[i] for i in chosen])
        rows = np.repeat(np.arange(batch), [len(texts[i]) for i in chosen])
        off = (model.probability(index, rows, batch) - toxic[chosen])[rows]
        v = model.vectors[index]
        for f in range(factors):
            step = np.bincount(index, off * (np.bincount(rows, v[:, f], batch)[rows] - v[:, f]), len(terms))
            seen_v[:, f] += step ** 2
            model.vectors[:, f] -= rate * step / np.sqrt(seen_v[:, f])
        step = np.bincount(index, off, len(terms))
        seen_w += step ** 2
        model.weights[:] -= rate * step / np.sqrt(seen_w)
    return model


def learn_toxicity(labelled: DataFrame, max_texts: int = 20_000) -> Machine:
    """Fit a model to ``labelled`` (doc_id, text, toxic 0 or 1).

    At most about ``max_texts`` texts are used, chosen by a hash of doc_id; only their hashed
    terms reach the driver. Rows without a label or text teach nothing. Without any row, or
    with one label only, the model gives every text the same low or high score.
    """
    labelled = labelled.where("toxic is not null and text is not null").select("doc_id", "text", "toxic")
    part = max_texts / max(labelled.count(), 1)
    if part < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, done = batch.column(2).to_pylist(), 0
            for words in words_of(batch, WORD_LIKE):
                terms, rows = _distinct_terms(words.hashes, words.offsets)
                cuts = np.searchsorted(rows, np.arange(len(words.doc_ids) + 1))
                yield pa.RecordBatch.from_arrays([
                    pa.array(words.doc_ids, pa.int64()),
                    pa.array([terms[a:b].astype("<i4").tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    pa.array(labels[done:done + len(words.doc_ids)], pa.int32())], ["doc_id", "terms", "toxic"])
                done += len(words.doc_ids)

    rows = map_batches(labelled.select(labelled.doc_id.cast("long"), "text", labelled.toxic.cast("int")), run,
                       "doc_id long, terms binary, toxic int").collect()
    rows.sort(key=lambda r: (r.doc_id is None, r.doc_id or 0, bytes(r.terms)))
    return fit([np.frombuffer(r.terms, "<i4").astype(np.int64) for r in rows], np.array([r.toxic for r in rows], float))


def score_toxicity(docs: DataFrame, model: Machine) -> DataFrame:
    """Probability that each whole text is toxic: doc_id, score, one row per input row.

    Null and empty texts have no terms and get the score of the bias. Rows that repeat an id
    are scored one by one; an empty table gives an empty result. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch, WORD_LIKE):
                terms, rows = _distinct_terms(words.hashes, words.offsets)
                at = np.minimum(np.searchsorted(model.terms, terms), max(len(model.terms) - 1, 0))
                known = model.terms[at] == terms if len(model.terms) else np.zeros(len(terms), bool)
                score = model.probability(at[known], rows[known], len(words.doc_ids))
                yield pa.RecordBatch.from_arrays([pa.array(words.doc_ids, pa.int64()), pa.array(score)],
                                                 ["doc_id", "score"])

    return map_batches(docs.select(docs.doc_id.cast("long"), "text"), run, "doc_id long, score double")
