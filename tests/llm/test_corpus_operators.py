"""Corpus operators against plain Python versions, over small rows made up for the tests."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lotpanel.llm import (decontamination, language, line_dedup, near_duplicates, packing, passages, quality, rans,
                          shards, token_files, toxicity)
from lotpanel.llm.components import components
from lotpanel.llm.tokens import TextEncoder
from lotpanel.llm.tokens import encoder as shared_encoder
from lotpanel.session import new_work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SHARED = "This line stands in several made-up documents, once or more."
STORY = " ".join(f"word{i % 97}x{i}" for i in range(120))
TEXTS = [
    None, "", " ", "short", f"{SHARED}\nfirst\n\n", f"  {SHARED.upper()}\t\nsecond\n{SHARED}", f"{SHARED}\nthird é à",
    STORY, STORY, STORY.replace("word5x5 ", "other "), STORY + " end", f"before {STORY[200:600]} after", "x" * 70_000,
    "a b c d e a b c d e f", "日本語 の 文章　です。", "one two three four", "ONE two three  four", "\r\n\x0b \x1c x\xa0 y",
]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns bear names that the operators use themselves.
    rows = [(i, t, "en", 1, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, size int, gone string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))


def test_shared_lines(docs, empty):
    held = defaultdict(set)
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    got = by_id(line_dedup.drop_shared_lines(docs))
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3 or max(held[key(x)]) == i]
        assert (got[i].kept_text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert got[5].n_dropped == 2 and got[6].n_dropped == 0
    assert line_dedup.drop_shared_lines(empty).count() == 0


def test_passages(docs, empty):
    seen, got = set(), by_id(passages.drop_repeated_passages(docs))
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        own = [data[j:j + 50] for j in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for j in [j for j, s in enumerate(own) if s in seen]:
            gone[j:j + 50] = True
        seen.update(own)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        assert (bytes(got[i].kept), got[i].n_bytes, got[i].n_removed) == (kept, len(data), gone.sum())
        assert got[i].n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()
    assert got[8].n_removed == len(STORY)
    assert passages.drop_repeated_passages(empty).count() == 0


def test_near_duplicates(docs, empty):
    sets = []
    for text in TEXTS:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[j:j + 5]) for j in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(TEXTS)))
    for a in range(len(TEXTS)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = by_id(near_duplicates.group_near_duplicates(docs))
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(TEXTS))] == list(zip(map(len, sets), group))
    assert group[10] == 7 and group[16] == 15
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (70, 70)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {90: 80}


def test_rans_round_trip_and_damage():
    tokens = np.random.default_rng(1).zipf(1.3, 70_001).astype(np.uint32) % 50_000
    table, blocks = rans.encode(tokens)
    assert (rans.decode(rans.Frequencies.from_bytes(table.to_bytes()), blocks, len(tokens)) == tokens).all()
    blocks[0].payload = b"\0" + blocks[0].payload[1:]
    with pytest.raises(ValueError):
        rans.decode(table, blocks, len(tokens))


def plain_ids(end):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4").tobytes() for t in TEXTS]


def test_token_files(spark, docs, empty):
    path = new_work_dir(spark, "tokens")
    token_files.write_tokens(docs, path, TOKENIZER)
    got, start = by_id(token_files.read_tokens(spark, path)), 0
    for i, ids in enumerate(plain_ids(0)):
        assert (got[i].start, bytes(got[i].ids)) == (start, ids)
        start += len(ids) // 4
    path = new_work_dir(spark, "tokens")
    token_files.write_tokens(empty, path, TOKENIZER)
    assert token_files.read_tokens(spark, path).count() == 0


def test_packing(docs, empty):
    pieces, fill = defaultdict(dict), defaultdict(list)
    for r in packing.pack(docs, TOKENIZER, length=64).collect():
        pieces[r.doc_id][r.start] = bytes(r.ids)
        fill[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for i, ids in enumerate(plain_ids(1)):
        assert b"".join(pieces[i][s] for s in sorted(pieces[i])) == ids
    for parts in fill.values():
        size = 0
        for offset, length in sorted(parts):
            assert offset == size
            size += length
        assert size <= 64 and size & size - 1 == 0
    assert packing.pack(empty, TOKENIZER).count() == 0


def test_byte_shards(spark, empty):
    rows = [(i, "copy" * 50 if i % 3 else f"text {i}" * (i % 40)) for i in range(3000)] + [(None, None), (5, "again")]
    got = shards.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), shards=4, runs=3).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((i or -1, t or "") for i, t in rows)
    sizes = Counter()
    for r in got:
        assert r.size == len((r.text or "").encode()) + 1
        sizes[r.shard] += r.size
    assert len(sizes) == 4 and max(sizes.values()) < 1.02 * min(sizes.values())
    for shard in sizes:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert shards.shard_by_bytes(empty).count() == 0


def test_quality_counts(docs, empty):
    got = by_id(quality.judge(docs))
    for i, text in enumerate(TEXTS):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[j:j + 5]) for j in range(len(words) - 4)]
        covered = {k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(j, j + 5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(covered))
    assert got[13].n_repeat_words == 10 and got[13].base_failed and not got[0].kept
    assert quality.judge(empty).count() == 0


def test_rules_that_agree_are_trusted():
    # Two rules that agree, and one that votes at random.
    votes = [((1, 1, 1), 400), ((1, 1, -1), 400), ((-1, -1, 1), 100), ((-1, -1, -1), 100)]
    verdict = quality.fit_rules(votes)
    assert verdict.fault.tolist() == [False, True, True, False]
    trusted, doubted, good = verdict.p_good(np.array([(-1, -1, 1), (1, 1, -1), (1, 1, 1)]))
    assert trusted < 0.1 and doubted > 0.9 and good > 0.9


def test_votes_reject_what_the_base_rule_keeps(spark):
    # Made-up texts: clean ones, some with symbols strewn in, and short clean ones.
    clean = [" ".join(f"word{chr(97 + i % 26)}{chr(97 + k // 8)}{chr(97 + k % 8)}" for k in range(60)) for i in range(300)]
    strewn = [text.replace(" ", " $$$ ## ") for text in clean[:30]]
    brief = [" ".join(text.split()[:12]) for text in clean[:30]]
    rows = [(i, text) for i, text in enumerate(clean + strewn + brief)]
    got = by_id(quality.judge(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [i for i, r in sorted(got.items()) if not r.base_failed and not r.kept] == list(range(300, 330))


def test_languages(spark, docs, empty):
    say = {"en": "the cat and the dog are in the house with the other animals",
           "de": "der Hund und die Katze sind in dem Haus mit den anderen Tieren"}
    rows = [(i, f"{say[lang]} {i}", lang) for i, lang in enumerate(["en", "de"] * 20)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert language.closest("the dog and the house", profiles)[0] == "en"
    assert language.closest("Der Hund und das Haus", profiles)[0] == "de"
    got = by_id(language.identify(docs, profiles))
    assert len(got) == len(TEXTS) and {got[i].lang_pred for i in (0, 1, 2)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language.learn_profiles(empty)
    assert language.closest("text", nothing) == (None, 0.0) and language.closest("12", nothing) == ("und", 0.0)


def test_toxicity_learns_terms_and_pairs(spark, docs, empty):
    # Made-up labels: "grub" is an insult; "they" and "vermin" are toxic only together.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(1200):
        words = [f"w{n}" for n in rng.integers(0, 300, 30)] + [w for w in ("grub", "they", "vermin") if rng.random() < 0.3]
        rows.append((i, " ".join(words), int("grub" in words or {"they", "vermin"} <= set(words))))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table.where("doc_id < 900"))
    got = by_id(toxicity.score_toxicity(table, model))
    assert np.mean([(got[i].score >= 0.5) == toxic for i, _, toxic in rows[900:]]) > 0.97
    assert toxicity.score_toxicity(docs, model).count() == len(TEXTS)
    assert toxicity.learn_toxicity(table.limit(0)).terms.size == 0 and toxicity.score_toxicity(empty, model).count() == 0


def test_leaks(spark, docs, empty):
    question = "Which of the seven made-up rivers runs north of the old stone bridge?\n"
    items = spark.createDataFrame([(1, question + "The river Arn runs there."), (2, "Unrelated item of some ten words that never occurs."),
                                   (3, None), (4, " ")], "item_id long, text string")
    filler = " ".join(f"fill{i}" for i in range(500))
    leaked = [(100, f"{filler} {question.upper()} the river arn runs there {filler}"), (101, f"{question} {filler}"), (102, filler)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(leaked, "doc_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(table, items).collect()] == [(100, 1)]
    assert decontamination.find_leaks(empty, items).count() == 0
    assert decontamination.find_leaks(table, items.limit(0)).count() == 0


@pytest.mark.parametrize("size", [65, 300, 700, 3000])
def test_leaks_of_long_items(spark, size):
    body = " ".join(f"made{i}" for i in range(size))
    items = spark.createDataFrame([(1, f"{body}\nThe answer to this is number forty two.")], "item_id long, text string")
    filler = " ".join(f"fill{i}" for i in range(777))
    docs = spark.createDataFrame([(1, f"{filler} {body} the answer to this is number forty two {filler}"),
                                  (2, f"{filler} {body} {filler}"), (3, filler)], "doc_id long, text string")
    assert [tuple(r) for r in decontamination.find_leaks(docs, items).select(
        "doc_id", "item_id", "question_overlap", "answer_overlap").collect()] == [(1, 1, 1.0, 1.0)]


@pytest.mark.parametrize("size", [3, 4, 5, 6, 9, 13, 20])
def test_leaks_with_a_changed_word_in_the_answer(size):
    # Made-up item; the copy differs in the middle word of its answer.
    question, answer = [f"ask{i}" for i in range(30)], [f"say{i}" for i in range(size)]
    index = decontamination.ItemIndex([(1, " ".join(question) + "\n" + " ".join(answer))])
    changed = answer[:size // 2] + ["other"] + answer[size // 2 + 1:]

    def found(words):
        hashes, offsets = decontamination.hash_words([" ".join(words).encode()], decontamination.WORD_LIKE)
        passages = decontamination._passages(index, hashes, offsets, 64, 0.5)
        return bool(list(decontamination._search(index, hashes, passages, 64, 0.5, 0.5)))

    filler = [f"fill{i}" for i in range(100)]
    assert found(filler + question + changed + filler)
    assert not found(filler + question + filler)
    assert not found(filler + question + [w for word in answer for w in (word, *filler[:size])])


def test_retrieval_finds_all_items_over_the_floor():
    rng = np.random.default_rng(5)
    index = decontamination.ItemIndex([(i, " ".join(f"w{n}" for n in rng.integers(0, 80, 12))) for i in range(300)])
    for _ in range(30):
        terms = sorted(set(rng.integers(0, len(index.terms), 25).tolist()))
        score = Counter()
        for t in terms:
            score.update(dict(zip(index.items[t], index.impacts[t])))
        want = {i for i, s in score.items() if s >= 0.4}
        assert {i for i, _ in index.retrieve(terms, 0.4)} == want


def test_short_texts_in_a_large_alphabet_are_kept(spark):
    # Made-up texts: random Chinese characters, frequent ones more often.
    rng = np.random.default_rng(11)
    rows = [(i, "".join(chr(0x4E00 + int(n)) for n in 3000 * rng.random(40) ** 3), "zh") for i in range(300)]
    table = spark.createDataFrame([*rows, (300, "12 + 34 = 46", "zh")], "doc_id long, text string, lang string")
    scores = [r.score for r in language.identify(table, language.learn_profiles(table)).where("doc_id < 300").collect()]
    assert min(scores) < 0.25
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()} == set(range(300))


def test_corpus_without_language_labels_keeps_its_texts(spark):
    rows = [(1, "Some text.", None), (2, "日本語", None), (3, "12 + 3", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for table in (docs, docs.drop("lang")):
        kept = corpus_pipeline.keep_known_languages(spark, table, "")
        assert {r.doc_id for r in kept.collect()} == {1, 2} and kept.columns == table.columns


def test_pipeline_on_an_empty_corpus(spark, docs, tmp_path):
    table = docs.select("doc_id", "text", "lang").limit(0)
    spark.createDataFrame([(1, "An item.")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, step in corpus_pipeline.STAGES:
        table = step(spark, table, str(tmp_path))
    assert table.count() == 0


def test_ids_are_those_of_the_library():
    """Also for texts with the strings of special tokens, odd white space and the mark used inside."""
    plain = Tokenizer.from_file(TOKENIZER)
    letters, rng = list("ab \n\t'1.é日\u3000\xa0\x1c\x01"), np.random.default_rng(3)
    texts = ["a <|endoftext|> b", "<|endoftext|>", "it's  don't 12 345", None, "", "x\r\n\r\n y,  z"]
    texts += ["".join(rng.choice(letters, rng.integers(0, 20))) for _ in range(3000)]
    for memo in (10, 400_000):
        encoder = TextEncoder(TOKENIZER, memo)
        for _ in range(2):
            got = encoder.encode(pa.array(texts, pa.string()), 7)
            assert [ids.tolist() for ids in got] == [
                [*plain.encode(t or "", add_special_tokens=False).ids, 7] for t in texts]


def test_pieces_that_come_again_stay_known():
    """Rare words push out each other, not the words of every batch; tasks of a worker share one encoder."""
    encoder = TextEncoder(TOKENIZER, memo=4)
    for i in range(6):
        encoder.encode(pa.array([f"common rare{i}word other{i}word"]), 0)
        assert i == 0 or "common" in encoder.known
    assert len(encoder.known) < 10 and " rare0word" not in encoder.known
    assert shared_encoder(TOKENIZER) is shared_encoder(TOKENIZER)


def test_window_that_keeps_the_sum_of_squares_smallest():
    rng, length = np.random.default_rng(4), 16
    packer = packing.Packer(length)
    for _ in range(3000):
        size = int(rng.integers(1, length + 1))
        before = packer.count.copy()

        def after(level):
            count = before.copy()
            count[level] -= level > 0
            count[level + size] += level + size < length
            return (count ** 2).sum()
        best = min(after(level) for level in range(length - size + 1) if level == 0 or before[level])
        packer.add(1, np.zeros(size, "<u4"))
        assert (packer.count ** 2).sum() == best


def test_pipeline_steps_keep_clean_documents(spark, docs, tmp_path):
    spark.createDataFrame([(1, "An item that no text holds, at least not here.")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    table = docs.select("doc_id", "text", "lang")
    for _, step in corpus_pipeline.STAGES[:-1]:
        table = step(spark, table, str(tmp_path))
        assert table.columns == ["doc_id", "text", "lang"]
    left = {r.doc_id for r in table.collect()}
    assert not left & {0, 1, 2, 8} and {4, 5, 6, 7, 11} <= left
    assert corpus_pipeline.STAGES[-1][1](spark, table, str(tmp_path)).count() > 0
