"""Find benchmark items that leaked into a corpus.

The test items go into a small inverted index with BM25 weights, long ones in sections that fit
into a passage. Every passage of every document is a query against it. Block-max WAND skips
sections that cannot reach the score asked for, and the items of what remains are verified word
by word: a leak must hold the item's question and its answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpanel.llm.words import WORD_LIKE, hash_words, mix, words_of
from lotpanel.llm.workers import map_batches

K1, B = 1.2, 0.75
BLOCKS = 64
SLACK = 1e-5  # for bounds kept in single precision
GRAM = 5
SHORT = 32  # up to so many words, a part is also compared word by word: few changed words break most of its runs
LEAK_SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
_ANSWER = re.compile(r"\n(?=[^\n]*\S[^\n]*\s*\Z)|(?<=[.?!])\s+(?=[^.?!]*[.?!]?\s*\Z)")


def split_item(text: str) -> tuple[str, str]:
    """Question and answer: the answer is the last line, or else the last sentence.

    A text of one sentence is a question without an answer.
    """
    parts = _ANSWER.split(text.strip(), maxsplit=1)
    return (parts[0], parts[1]) if len(parts) > 1 else (text, "")


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    n = len(words) - size + 1
    grams = words[:max(n, 0)]
    for k in range(1, size):
        grams = mix(grams) + words[k:k + n]
    return grams


def _in_order(part: np.ndarray, words: np.ndarray) -> float:
    """Share of the steps from word to word of ``part`` that a stretch of ``words`` takes in the same order.

    The stretch is about as long as the part, and words may be changed, missing or added. One
    word alone makes no step, so a part of two words must be there whole.
    """
    size, places = len(part), {}
    for i, word in enumerate(part.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    at = np.flatnonzero(np.isin(words, part))
    ends = np.searchsorted(at, at + size + size // 4 + 1)
    masks, full, most = [places[word] for word in words[at].tolist()], (1 << size) - 1, 0
    for begin, end in enumerate(ends.tolist()):
        if min(end - begin, size) > most:
            row = full  # longest common subsequence, one bit for each word of the part
            for mask in masks[begin:end]:
                row = (row + (row & mask) | row & ~mask) & full
            most = max(most, size - row.bit_count())
    return max(most - 1, 0) / (size - 1) if size > 1 else float(most)


class ItemIndex:
    """Inverted index of test items, in sections of up to ``span`` words; a section's own text would score 1."""

    def __init__(self, items: list[tuple[int, str]], span: int = 64):
        parts = [[hash_words([part.encode()], WORD_LIKE)[0] for part in split_item(text)] for _, text in items]
        self.parts = [p for p in parts if len(p[0]) + len(p[1])]
        self.item_ids = [item_id for (item_id, _), p in zip(items, parts) if len(p[0]) + len(p[1])]
        sections = [np.array_split(np.concatenate(p), -(-(len(p[0]) + len(p[1])) // span)) for p in self.parts]
        self.n_sections = [len(of_item) for of_item in sections]
        self.owners = [item for item, n in enumerate(self.n_sections) for _ in range(n)]
        counted = [np.unique(section, return_counts=True) for of_item in sections for section in of_item]
        self.terms, spread = np.unique(np.concatenate([t for t, _ in counted] or [np.empty(0, np.uint64)]),
                                       return_counts=True)
        rarity = np.log(1 + (len(counted) - spread + 0.5) / (spread + 0.5))
        mean = np.mean([c.sum() for _, c in counted]) if counted else 1
        self.items: list[list[int]] = [[] for _ in self.terms]
        self.impacts: list[list[float]] = [[] for _ in self.terms]
        self.block_size = -(-len(counted) // BLOCKS) or 1
        self.block_max = np.zeros((len(self.terms), BLOCKS), np.float32)
        for section, (terms, counts) in enumerate(counted):
            at = np.searchsorted(self.terms, terms)
            weight = rarity[at] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * counts.sum() / mean))
            impacts, block = weight / weight.sum(), section // self.block_size
            self.block_max[at, block] = np.maximum(self.block_max[at, block], impacts)
            for term, impact in zip(at.tolist(), impacts.tolist()):
                self.items[term].append(section)
                self.impacts[term].append(impact)

    def retrieve(self, terms: list[int], floor: float) -> list[tuple[int, float]]:
        """All sections that score at least ``floor`` for these distinct terms, by block-max WAND."""
        most, found = self.block_max[terms], []
        for block in np.flatnonzero(most.sum(0) >= floor - SLACK).tolist():
            begin, end = block * self.block_size, (block + 1) * self.block_size
            bound = dict(zip(terms, most[:, block].tolist()))
            at = {term: bisect_left(self.items[term], begin) for term in terms if bound[term]}
            while at:
                order = sorted((self.items[term][i], term) for term, i in at.items())
                reach, pivot = 0.0, None
                for item, term in order:
                    reach += bound[term]
                    if reach >= floor - SLACK:
                        pivot = item
                        break
                if pivot is None:
                    break
                score = 0.0
                for term in [term for item, term in order if item <= pivot]:
                    items = self.items[term]
                    i = bisect_left(items, pivot, at[term])
                    if i < len(items) and items[i] == pivot:
                        score += self.impacts[term][i]
                        i += 1
                    if i < len(items) and items[i] < end:
                        at[term] = i
                    else:
                        del at[term]
                if score >= floor:
                    found.append((pivot, score))
        return found

    def near_overlap(self, section: int, words: np.ndarray) -> tuple[float, float]:
        """Shares of a short question and a short answer that ``words`` holds in order; 0 where not compared.

        A question is compared where the item's first section was found, an answer at the last.
        """
        item = self.owners[section]
        ends = (section == 0 or self.owners[section - 1] != item,
                section == len(self.owners) - 1 or self.owners[section + 1] != item)
        question, answer = (_in_order(part, words) if here and 0 < len(part) <= SHORT else 0.0
                            for part, here in zip(self.parts[item], ends))
        return question, answer

    def overlap(self, item: int, words: np.ndarray) -> tuple[float, float]:
        """Shares of the question's and the answer's word runs that ``words`` holds; 1 for an empty part."""
        shares = []
        for part in self.parts[item]:
            size = min(GRAM, len(part))
            shares.append(float(np.isin(_grams(part, size), _grams(words, size)).mean()) if size else 1.0)
        return shares[0], shares[1]


def _search(index: ItemIndex, words: np.ndarray, passages: Iterator[tuple[int, int, int, int, list[int]]], span: int,
            floor: float, min_overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
    """Leaks in the given passages: document, item, score and overlaps.

    The stretch of text that an item is held against grows with the item, and has room for it on
    both sides of the section found. Neighbouring passages share the stretch of a long item.
    """
    overlaps: dict[tuple[int, int], tuple[float, float]] = {}
    for row, passage, begin, end, terms in passages:
        for section, score in index.retrieve(terms, floor):
            item = index.owners[section]
            length = index.n_sections[item] * span
            first = passage - (passage - begin) % length
            if (item, first) not in overlaps:
                stretch = words[max(begin, first + span - 2 * length):min(end, first + 3 * length)]
                overlaps[item, first] = index.overlap(item, stretch)
            question, answer = overlaps[item, first]
            if min(question, answer) < 1:
                near = index.near_overlap(section, words[max(begin, passage - span):min(end, passage + 3 * span)])
                question, answer = max(question, near[0]), max(answer, near[1])
            if question >= min_overlap and answer >= min_overlap:
                yield row, item, score, question, answer


def _passages(index: ItemIndex, hashes: np.ndarray, offsets: np.ndarray, span: int,
                floor: float) -> Iterator[tuple[int, int, int, int, list[int]]]:
    """Passages of 2 * ``span`` words, one starting every ``span``, whose terms could reach ``floor`` in some block."""
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    firsts = np.cumsum(-(-np.diff(offsets) // span)) - -(-np.diff(offsets) // span)
    stride = firsts[rows] + (np.arange(len(rows)) - offsets[rows]) // span
    at = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    known = index.terms[at] == hashes
    term, stride, owner = at[known], stride[known], rows[known]
    second = stride > firsts[owner]  # a word is also in the passage that began one stride earlier
    width = len(index.terms)
    both = np.unique(np.concatenate([stride * width + term, (stride[second] - 1) * width + term[second]]))
    passage, term = both // width, both % width
    cuts = np.flatnonzero(np.diff(passage, prepend=-1))
    if not len(cuts):
        return
    possible = np.add.reduceat(index.block_max[term], cuts).max(1) >= floor - SLACK
    ends = np.append(cuts[1:], len(passage))
    for a, b in zip(cuts[possible].tolist(), ends[possible].tolist()):
        row = int(np.searchsorted(firsts, passage[a], "right")) - 1
        while offsets[row] == offsets[row + 1]:
            row -= 1
        begin = int(offsets[row] + (passage[a] - firsts[row]) * span)
        yield row, begin, int(offsets[row]), int(offsets[row + 1]), term[a:b].tolist()


def find_leaks(docs: DataFrame, items: DataFrame, floor: float = 0.5, min_overlap: float = 0.5, span: int = 64,
               items_per_index: int = 20_000) -> DataFrame:
    """Benchmark items found in documents: one row per document and item.

    ``items`` has item_id and text. Passages of 2 * ``span`` words start every ``span`` words
    and cover every whole text. Items of more than ``span`` words are searched in sections. An
    item is retrieved if the passage reaches ``floor`` of the BM25 score of a section's own text,
    and is a leak if the text around the passage holds at least ``min_overlap`` of the word runs
    of its question and of its answer, or of their words in order if they are short. Returns
    doc_id, item_id, the best score of a section and both overlaps.

    The index is sent to all tasks. It holds about ``items_per_index`` items; a larger
    benchmark is searched in several passes. Null and empty texts, and items without a word,
    match nothing. Items that repeat a text are found each; rows that repeat a document or an
    item id are reported once. Empty tables give an empty result. Other columns are not read.
    """
    items = items.where("text is not null").select(items.item_id.cast("long"), "text")
    passes = -(-items.count() // items_per_index)
    found = docs.sparkSession.createDataFrame([], LEAK_SCHEMA)
    for i in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        index = ItemIndex(sorted(((r[0], r[1]) for r in some.collect()), key=lambda r: (r[0] is None, r)), span)
        if index.item_ids:
            found = found.unionByName(_leaks_of(docs, index, floor, min_overlap, span))
    return found.groupBy("doc_id", "item_id").agg(*[
        F.max(name).alias(name) for name in ("score", "question_overlap", "answer_overlap")])


def _leaks_of(docs: DataFrame, index: ItemIndex, floor: float, min_overlap: float, span: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch, WORD_LIKE):
                passages = _passages(index, words.hashes, words.offsets, span, floor)
                rows = [(words.doc_ids[row], index.item_ids[item], *scores) for row, item, *scores in
                        _search(index, words.hashes, passages, span, floor, min_overlap)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 2 + [pa.float64()] * 3)],
                        ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return map_batches(docs.select(docs.doc_id.cast("long"), "text"), run, LEAK_SCHEMA)
