"""Find passwords, keys and tokens in texts, by pattern and by how random they look.

Patterns find secrets that say what they are. For the rest, two Markov models of characters
are compared: one of random strings, one of ordinary words and identifiers. A string that the
first explains far better is reported too. All of it runs as built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: kind: (pattern, group that must be long enough, its least length)
PATTERNS: dict[str, tuple[str, int, int]] = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"(?<!AKIA)AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
_CHARS = "A-Za-z0-9+/_-"
_FIRST, _CODES = ord("+"), ord("z") - ord("+") + 1
_START = _CODES  # what comes before a string's first character
_SPAN = "array<struct<start: int, kind: int, end: int>>"


def _strings(text: Column, least: int) -> tuple[str, Column]:
    pattern = f"(?<![{_CHARS}])[{_CHARS}]{{{least},}}"
    return pattern, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _running(values: Column, size: Column, both: Callable[[Column, Column], Column]) -> Column:
    """Each of ``size`` values combined with all before it, in as many passes as ``size`` has binary digits."""
    steps = F.transform(F.sequence(F.lit(0), F.floor(F.log2(F.greatest(size, F.lit(1)))).cast("int")),
                        lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(steps, values, lambda now, step: F.transform(
        now, lambda x, i: F.when(i < step, x).otherwise(both(x, F.get(now, i - step)))))


def _spans(text: Column, pattern: str, matches: Column) -> Column:
    """(start, end) in code points of all matches of a pattern, from the text between them."""
    between = F.split(text, pattern, -1)
    widths = F.transform(F.arrays_zip(between.alias("before"), matches.alias("match")), lambda x: (
        F.char_length(x["before"]) + F.coalesce(F.char_length(x["match"]), F.lit(0))))
    ends = _running(widths, F.size(matches) + 1, lambda a, b: a + b)
    return F.when(matches.isNotNull(), F.transform(F.arrays_zip(ends.alias("end"), matches.alias("match")), lambda x: F.struct(
        (x["end"] - F.char_length(x["match"])).alias("start"), x["end"].alias("end"))))


def _codes(string: Column) -> Column:
    """The characters of a string as numbers; a character repeated in a row counts once."""
    return F.transform(F.split(F.regexp_replace(string, r"(.)\1+", "$1"), ""), lambda c: F.ascii(c) - _FIRST)


def sample_strings(docs: DataFrame, max_texts: int = 20_000, least: int = 8) -> DataFrame:
    """Labelled strings to learn from: string, is_random.

    Words and identifiers of at least ``least`` characters are ordinary, unless a pattern takes
    them for a secret. For every text, its digest in three usual spellings is random. About
    ``max_texts`` texts are used, chosen by a hash.
    """
    part = max_texts / max(docs.count(), 1)
    chosen = docs.where("text is not null").where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(int(min(part, 1) * 1_000_000)))
    text = F.col("text")
    for pattern, _, _ in PATTERNS.values():
        text = F.regexp_replace(text, pattern, " ")
    digest = F.unhex(F.sha2("text", 256))
    random = F.array(F.lower(F.hex(digest)), F.regexp_replace(F.base64(digest), "=", ""), F.upper(
        F.regexp_replace(F.base64(F.unhex(F.sha2(F.reverse("text"), 256))), "[=+/]", "")))
    return chosen.select(F.explode(_strings(text, least)[1]).alias("string"), F.lit(False).alias("is_random")).unionByName(
        chosen.select(F.explode(random).alias("string"), F.lit(True).alias("is_random")))


def learn_randomness(samples: DataFrame, weight: float = 10.0) -> list[float]:
    """Log-likelihood ratio of every pair of neighbouring characters, from labelled strings.

    Positive values speak for a random string. After a character that was seldom seen, the
    overall shares of characters count, as much as ``weight`` observations. Only counts of pairs
    reach the driver. A null string teaches nothing; without samples of a kind, all characters
    are equally likely there.
    """
    codes = samples.where("string is not null").select(_codes(F.col("string")).alias("codes"), "is_random")
    pairs = codes.select("is_random", F.explode(F.transform("codes", lambda c, i: (
        F.when(i == 0, _START).otherwise(F.get("codes", i - 1)) * _CODES + c))).alias("pair"))
    counts = {(r["is_random"], r["pair"]): r["count"] for r in pairs.groupBy("is_random", "pair").count().collect()}

    def chances(label: bool) -> list[float]:
        rows = [[counts.get((label, before * _CODES + c), 0) for c in range(_CODES)] for before in range(_START + 1)]
        found = [sum(column) + 0.5 for column in zip(*rows)]
        return [log((n + weight * share / sum(found)) / (sum(row) + weight)) for row in rows for n, share in zip(row, found)]
    return [a - b for a, b in zip(chances(True), chances(False))]


def _randomness(string: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of a whole string."""
    table = F.split(F.lit(",".join(f"{x:.3f}" for x in model)), ",").cast("array<double>")
    return F.aggregate(_codes(string), F.struct(F.lit(_START).alias("before"), F.lit(0.0).alias("sum")), lambda s, c: F.struct(
        c.alias("before"), (s["sum"] + F.get(table, s["before"] * _CODES + c)).alias("sum")), lambda s: s["sum"])


def _apart(found: Column, base: Column) -> Column:
    """The spans of ``found`` that overlap none of ``base``."""
    both = F.array_sort(F.concat(base, found))
    is_found, size = len(PATTERNS), F.size(base) + F.size(found)
    reach = _running(F.transform(both, lambda x: F.when(x["kind"] < is_found, x["end"]).otherwise(0)), size, F.greatest)
    ahead = F.reverse(_running(F.reverse(F.transform(both, lambda x: F.when(
        x["kind"] < is_found, x["start"]).otherwise(2 ** 31 - 1))), size, F.least))
    free = F.filter(F.arrays_zip(both.alias("span"), reach.alias("reach"), ahead.alias("ahead")), lambda x: (
        (x["span"]["kind"] == is_found) & (x["reach"] <= x["span"]["start"]) & (x["ahead"] >= x["span"]["end"])))
    return F.when((F.size(base) == 0) | (F.size(found) == 0), found).otherwise(F.transform(free, lambda x: x["span"]))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, [*PATTERNS, RANDOM]))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, model: list[float], least: int = 16, min_ratio: float = 20.0) -> DataFrame:
    """Spans of the secrets in every whole text: doc_id, base (found by pattern) and added.

    A span is (start, kind, end) in code points, end exclusive; kind is the place in ``PATTERNS``,
    or comes after them for a random string. Spans ascend by start, then kind. A string of
    ``least`` letters, digits or + / _ - is added if its log-likelihood ratio in ``model`` reaches
    ``min_ratio`` and no pattern found a part of it.

    One row per input row. Null and empty texts have no spans. Rows that repeat an id are searched
    one by one; an empty table gives an empty result. Other columns are not read.
    """
    text, none = F.col("text"), F.array().cast(_SPAN)
    searched = docs.select("doc_id", "text")
    for kind, (pattern, group, _) in PATTERNS.items():
        for part in {0, group}:
            searched = searched.withColumn(f"{kind}_{part}", F.when(
                text.rlike(pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(part))))
    pattern, strings = _strings(text, least)
    searched = searched.withColumn("strings", F.when(text.rlike(pattern), strings))

    def kept(kind: int, spans: Column, tested: Column, test: Callable[[Column], Column]) -> Column:
        passed = F.filter(F.arrays_zip(spans.alias("span"), tested.alias("tested")), lambda x: test(x["tested"]))
        return F.coalesce(F.transform(passed, lambda x: F.struct(
            x["span"]["start"].alias("start"), F.lit(kind).alias("kind"), x["span"]["end"].alias("end"))), none)

    base = [kept(i, _spans(text, p, F.col(f"{kind}_0")), F.col(f"{kind}_{group}"), lambda s, least=least: F.char_length(s) >= least)
            for i, (kind, (p, group, least)) in enumerate(PATTERNS.items())]
    added = kept(len(PATTERNS), _spans(text, pattern, F.col("strings")), F.col("strings"),
                 lambda s: _randomness(s, model) >= min_ratio)
    found = searched.select("doc_id", F.array_sort(F.concat(*base)).alias("base"), added.alias("added"))
    return found.select("doc_id", "base", _apart(F.col("added"), F.col("base")).alias("added"))
