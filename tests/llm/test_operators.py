"""Each corpus operator against a brute-force version, a round trip or held-out
texts, on small tables with odd rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reglens.llm import (decontaminate, languages, mixing, privacy, quality, simhash, suffix_tree, token_counts,
                         toxicity, warc)
from tests.llm.conftest import ODD_TEXTS, prose


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


# -- web archives ----------------------------------------------------------

def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/ 1", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "u", None), (5, "u", ""),
             (4, "u", "é\r\n\r\nWARC/1.1\r\n" * 100_000), (6, "u", "<p>same</p>")]
    got = by_id(warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    last = {html or "": i for i, _, html in sorted(pages, key=lambda p: p[0])}
    assert len(got) == len(pages)
    for i, _, html in pages:
        body, r = (html or "").encode(), got[i]
        assert r.payload_bytes == len(body)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if last[html or ""] == i else ("revisit", last[html or ""]))
    r = got[4]  # one record can be read without the rest of its file
    with open(r.file.removeprefix("file:"), "rb") as f:
        f.seek(r.offset)
        assert gzip.decompress(f.read(r.length)).endswith(pages[4][2].encode() + b"\r\n\r\n")


def test_archive_cut_off_or_empty(spark, tmp_path):
    record = warc.warc_record("1", None, b"body" * 1000, "D")
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record)[:-40])
    (tmp_path / "none.warc.gz").write_bytes(gzip.compress(b""))
    files = spark.createDataFrame([(f"{tmp_path}/none.warc.gz",)], "file string")
    assert warc.read_archives(warc.normalise_archives(files, f"{tmp_path}/out")).count() == 0
    with pytest.raises(Exception, match="EOFError"):
        warc.normalise_archives(spark.createDataFrame([(f"{tmp_path}/cut.warc.gz",)], "file string"), f"{tmp_path}/out")
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


# -- benchmark decontamination ---------------------------------------------

def windows_found(text, items):
    words, hit, found = decontaminate.words_of(text), set(), set()
    for item, passage in items:
        w = decontaminate.words_of(passage)
        for a in range(max(1, len(w) - 9) if w else 0):
            window = w[a:a + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [1_000_000, 30])
def test_decontamination_matches_brute_force(spark, docs_of, monkeypatch, block_words):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
    items = [(1, prose(1, 25)), (2, prose(2, 10)), (3, "Short One"), (4, None), (5, "..."), (6, "ja ja ja ja ja ja"),
             (7, prose(1, 25)), (8, "é")]
    a, b = items[0][1], items[1][1]
    texts = [*ODD_TEXTS, f"x {a.upper()} y", " ".join(a.split()[3:14]), " ".join(a.split()[:9]), f"{b}-{b}",
             "short, one! short", "ja " * 9, f"{b} short one {a}", *[prose(s, 60, 5) for s in range(20)]]
    got = by_id(decontaminate.contamination(docs_of(texts), spark.createDataFrame(items, "item_id long, text string")))
    for i, text in enumerate(texts):
        n, hit, found = windows_found(text, items)
        r = got[i]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(found), hit > 0), text
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()


def test_decontamination_of_empty_tables(spark, docs_of):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in decontaminate.contamination(docs_of(["a b"]), none).collect()] == [0]
    assert decontaminate.contamination(docs_of([]), none).count() == 0


# -- near-duplicates -------------------------------------------------------

def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(docs_of):
    rng, texts = random.Random(3), [*ODD_TEXTS]
    for seed in range(12):
        words = prose(seed, 150).split()
        for _ in range(8):
            words[rng.randrange(150)] = "changed"
            texts.append(" ".join(words))
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = by_id(simhash.near_duplicates(docs_of(texts)))
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert len(set(group)) < len(set(prints))
    assert simhash.near_duplicates(docs_of([])).count() == 0


@pytest.mark.parametrize("distance, list_members", [(0, 9), (1, 1000), (3, 1000), (3, 4), (4, 4), (5, 1000)])
def test_fingerprint_links_connect_all_close_pairs(spark, distance, list_members):
    """Also where posting lists are so long that they are split."""
    rng = np.random.default_rng(distance)
    base = rng.integers(-2**63, 2**63 - 1, 6)
    values = {int(b) ^ int(f) for b in base for f in (1 << rng.integers(0, 63, (40, 2))).sum(axis=1)}
    values = sorted(v for v in values if -2**63 <= v < 2**63)
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for r in simhash.fingerprint_links(df, distance, list_members).collect():
        assert ((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= distance
        parent[root(r.a)] = root(r.b)
    for a, b in combinations(values, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance:
            assert root(a) == root(b)


# -- source mixing ---------------------------------------------------------

def test_mixing_reaches_weights_and_repeats(spark):
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("x" * 9).alias("text"), F.when(
        F.col("id") % 3 == 0, "rare").when(F.col("id") < 8000, "hot").alias("source"), F.lit(1).alias("copy"))
    weights = spark.createDataFrame([("rare", 6.0), ("hot", 1.0), (None, 1.0), ("unknown", 5.0), ("hot2", -1.0)],
                                    "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, total=2.0, seed=3)
    assert mixed.columns == docs.columns
    n = Counter(r.source for r in mixed.collect())
    assert set(n) == {"rare", "hot", None}
    for source, share in (("rare", 6 / 8), ("hot", 1 / 8), (None, 1 / 8)):
        assert abs(n[source] - 18_000 * share) < 5 * math.sqrt(18_000 * share)
    again = mixing.mix_sources(docs.repartition(3), weights, total=2.0, seed=3)
    assert mixed.exceptAll(again).isEmpty()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("mean", [0.3, 1.0, 20.0])
def test_repetitions_follow_a_poisson_distribution(spark, mean):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit("s").alias("source"))
    counts = [r["count"] for r in mixing.mix_sources(docs, total=mean).groupBy("doc_id").count().collect()]
    counts += [0] * (20_000 - len(counts))
    assert abs(np.mean(counts) - mean) < 5 * math.sqrt(mean / 20_000)
    assert abs(np.var(counts) / mean - 1) < 0.06


def test_documents_without_ids_are_drawn_one_by_one(spark):
    rows = [(None, f"text {i}", "a") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(4):
        assert 1800 < mixing.mix_sources(docs, total=0.5, seed=seed).count() < 2200


# -- suffix tree -----------------------------------------------------------

def test_suffix_tree_scores(docs_of):
    texts = [*ODD_TEXTS, *[" ".join(prose(s, 80, 12).split()) for s in range(150)]]
    docs = docs_of(texts)
    train = docs.where("doc_id % 4 != 0")
    got = by_id(suffix_tree.score_texts(docs, train))
    tokens = [(t or "").encode().lower().split() + [b"\n"] for t in texts]
    known = Counter(w for i, ws in enumerate(tokens) if i % 4 for w in ws)
    n, v = sum(known.values()), len(known)
    for i, ws in enumerate(tokens):
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in known for w in ws), n)
        assert math.isclose(r.base_score, sum(math.log10((known[w] + 1) / (n + v + 1)) for w in ws), rel_tol=1e-9)
    held = [got[i] for i in range(12, len(texts), 4)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    bare = suffix_tree.score_texts(docs, docs.limit(0)).collect()
    assert len(bare) == len(texts) and all(r.n_known == 0 for r in bare)


def test_suffix_tree_distributions_sum_to_one(docs_of):
    counts = suffix_tree.corpus_counts(docs_of([prose(s, 200, 9) for s in range(30)]))
    tree = suffix_tree.fit_suffix_tree(counts)
    assert any(len(level[0]) for level in tree.levels)
    for context in (b"\n\n\n\n\n", b" ba", b"zzzzz", b"a l", b"5 kan"):
        past = int.from_bytes(context, "big") << 8
        assert math.isclose((10 ** tree.log10(past | np.arange(256))).sum(), 1, rel_tol=1e-9)


def test_suffix_tree_keeps_contexts_however_large_the_corpus(spark):
    """After "q" always comes "u", in a few of very many bytes."""
    grams = [(b"aaaaaa", 10**10), (b"aaaaaq", 50), (b"aaaaqu", 50), (b"aaaaau", 10**6)]
    counts = spark.createDataFrame([(False, int.from_bytes(g, "big"), n) for g, n in grams], "is_word boolean, key long, n long")
    after_q = np.array([int.from_bytes(b"aaaaqu", "big")])
    assert 10 ** suffix_tree.fit_suffix_tree(counts).log10(after_q)[0] > 0.9


def test_suffix_tree_scores_in_blocks(docs_of, monkeypatch):
    docs = docs_of([*ODD_TEXTS, *[prose(s, 80, 12) for s in range(60)]])
    whole = by_id(suffix_tree.score_texts(docs, docs))
    monkeypatch.setattr(suffix_tree, "BLOCK_STATES", 100)
    assert len(suffix_tree.blocks_of(suffix_tree.kept_states(suffix_tree.corpus_counts(docs)))) > 2
    blocks = by_id(suffix_tree.score_texts(docs, docs))
    assert len(blocks) == len(whole)
    assert all(math.isclose(blocks[i].score, whole[i].score, rel_tol=1e-9) for i in whole)


# -- languages and toxicity ------------------------------------------------

LEXICON = {"aa": "taro kimu sato nari".split(), "bb": "blenk schturm grond vleck".split(), "cc": "ouille tréeau çane".split()}


def speech(lang, seed, n=30):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(rng.choice(LEXICON[lang]) + rng.choice(["", "n", "ra", "!"]) for _ in range(n))


def test_languages_of_held_out_and_mixed_texts(docs_of):
    train = [(speech(lang, s), lang) for s in range(40) for lang in LEXICON]
    model = languages.fit([t for t, _ in train], [x for _, x in train])
    texts = [*ODD_TEXTS, *[speech(lang, 1000 + s) for s in range(5) for lang in LEXICON], speech("aa", 7, 10) + " " + speech("bb", 7, 40)]
    got = by_id(languages.with_languages(docs_of(texts), model))
    assert [got[i].lang_pred for i in range(5)] == ["und"] * 5 and got[5].lang_pred != "und"
    assert [got[10 + i].lang_pred for i in range(15)] == list(LEXICON) * 5
    assert got[25].lang_pred == "bb" and 0.7 < got[25].score < 0.9
    from reglens.llm.word_features import cut_words
    switching = model.marginals(*cut_words([texts[-1]])).argmax(axis=1)
    assert (switching == [0] * 10 + [1] * 40).mean() > 0.95


def test_language_marginals_match_enumeration():
    from itertools import product

    from reglens.llm.word_features import cut_words
    model = languages.fit([speech(x, s) for s in range(5) for x in LEXICON], list(LEXICON) * 5, rounds=2)
    words, first = cut_words(["taro grond ouille sato", "blenk"])
    own, step = model.emissions(words).astype(float), model.transitions
    paths = {p: math.exp(sum(own[i, k] for i, k in enumerate(p)) + sum(step[a, b] for a, b in zip(p, p[1:])))
             for p in product(range(3), repeat=4)}
    want = [[sum(v for p, v in paths.items() if p[i] == k) / sum(paths.values()) for k in range(3)] for i in range(4)]
    assert np.allclose(model.marginals(words, first)[:4], want, atol=1e-4)


def test_models_without_labelled_rows(docs_of):
    docs = docs_of(ODD_TEXTS)
    none = docs.limit(0)
    assert {r.lang_pred for r in languages.with_languages(docs, languages.fit_languages(none)).collect()} == {"und"}
    labels = none.select("doc_id", F.lit(1).alias("toxic"))
    assert {r.predicted for r in toxicity.with_toxicity(docs, toxicity.fit_toxicity(none, labels)).collect()} == {0}


def test_toxicity_ignores_whom_a_text_names(docs_of):
    """The made-up insults are toxic; one group is named mostly beside them."""
    rng, texts, labels = random.Random(8), [], []
    for s in range(400):
        bad = s % 4 == 0
        words = prose(s, 40).split()
        if bad:
            words[rng.randrange(40)] = rng.choice(["grubnik", "grubnar", "vloshed"])
        if rng.random() < (0.6 if bad else 0.02):
            words[rng.randrange(40)] = "muslim"
        texts.append(" ".join(words))
        labels.append(int(bad))
    fair, plain = toxicity.fit(texts, labels, penalty=3.0), toxicity.fit(texts, labels, penalty=0.0)
    neutral = [f"{prose(1000 + s, 30)} muslim" for s in range(30)]
    other = [t.replace("muslim", "christian") for t in neutral]
    gap = [np.abs(np.log(m.scores(neutral)) - np.log(m.scores(other))).mean() for m in (fair, plain)]
    assert gap[0] < gap[1] / 2
    held = [*neutral, *[f"{prose(2000 + s, 300)} grubnos" for s in range(30)], *ODD_TEXTS]
    got = by_id(toxicity.with_toxicity(docs_of(held), fair))
    assert [got[i].predicted for i in range(len(held))] == [0] * 30 + [1] * 30 + [0] * len(ODD_TEXTS)


# -- personal data ---------------------------------------------------------

def test_personal_data_by_form(docs_of):
    texts = [*ODD_TEXTS, "é a.b@x.example.org_c@y.example, z@no", "4111 1111 1111 1111 and 4111 1111 1111 1112",
             "1.2.3.4.5.6.7.8 999.1.1.1 001.02.3.4", "+1 (555) 010-9999 ext +12 34", "7" * 60_000, "a" * 60_000 + "@"]
    got = by_id(privacy.personal_data(docs_of(texts)))
    spans = {i: got[i].spans for i in range(len(texts)) if got[i].spans}
    assert spans == {10: "email:2:19,email:19:31", 11: "card:0:19", 12: "ip:0:7,ip:8:15,ip:26:36", 13: "phone:0:17"}
    assert privacy.personal_data(docs_of([])).count() == 0


def test_terms_that_disclose_are_generalised(docs_of):
    """The made-up owner's name always stands by the address; other words don't."""
    texts = [f"{prose(s, 40)} the Wobblesnatch x@mail.example the {prose(s + 50, 5)}" for s in range(6)]
    texts += ["the end of the tale and the rest " * 20, None]
    clean = by_id(privacy.sanitise(docs_of(texts)))
    assert all("the [TERM] [EMAIL] the" in clean[i].text for i in range(6))
    assert clean[6].text == texts[6] and clean[7].text is None and clean[0].score == "x"


# -- quality ---------------------------------------------------------------

def test_quality_measures_and_limits(docs_of):
    repeated = "a b c d e f a b c d e x a b c d e"
    normal = [prose(s, 120) + "." for s in range(300)]
    noisy = " ".join(f"{w}%%%" for w in prose(999, 120).split())
    texts = [*ODD_TEXTS, repeated, "l 1\nl 2\nl 1\n \n \nl 1", noisy, *normal]
    got = by_id(quality.judge_quality(docs_of(texts, [None if i % 2 else "s" for i in range(len(texts))])))
    assert (got[10].n_words, got[10].n_repeat_words, got[10].base_failed) == (17, 15, True)
    assert (got[11].n_dup_lines, got[12].n_symbols, got[12].kept, got[12].base_failed) == (2, 360, False, False)
    assert all(got[i].base_failed and not got[i].kept for i in range(10))
    assert all(got[13 + i].kept for i in range(300))
    assert quality.judge_quality(docs_of([])).count() == 0


def test_quality_limits_take_effect_below_the_fixed_rule(docs_of):
    """Some repetition is unusual among clean texts, but no repetition never is."""
    def repeating(seed):  # of 100 words
        return lambda n: f"{prose(seed, 100 - n)} {' '.join(prose(seed, 100 - n).split()[:n])}"
    texts = [prose(s, 100) for s in range(250)] + [repeating(900)(8)]
    boilerplate = [repeating(1000 + s)(15) for s in range(250)] + [prose(2000 + s, 100) for s in range(20)]
    got = by_id(quality.judge_quality(docs_of(texts + boilerplate, ["clean"] * 251 + ["copies"] * 270)))
    assert (got[250].n_repeat_words, got[250].base_failed, got[250].kept) == (16, False, False)
    assert all(got[i].kept for i in [*range(250), *range(501, 521)])


def test_short_texts_may_exceed_limits_by_chance(docs_of):
    """The same share of marks is chance among 12 words and unusual among 600."""
    def marked(seed, n):
        return " ".join(w + "," * (i % 3 == 0) for i, w in enumerate(prose(seed, n).split()))
    usual = [" ".join(w + "." * (i % 10 == 9) for i, w in enumerate(prose(s, 120).split())) for s in range(250)]
    got = by_id(quality.judge_quality(docs_of([marked(500, 12), marked(501, 600), *usual])))
    assert (got[0].kept, got[1].kept, got[1].base_failed) == (True, False, False)
    assert all(got[2 + i].kept for i in range(250))


# -- token counts ----------------------------------------------------------

@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(docs_of, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    texts = [*ODD_TEXTS[:6], "x" * 3000, " a  b ", "don't, stop!! \n now", "x <|endoftext|> y<|endoftext|>.", "日本 語。\xa0 1",
             "naïve Straße, ñ!", "a\x85 b", " ".join(map(str, range(3000))), *[prose(s, 50) for s in range(20)]]
    if file.endswith(".json"):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        want = [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]
    else:
        from sentencepiece import SentencePieceProcessor
        want = [len(SentencePieceProcessor(model_file=path).encode(t or "")) for t in texts]
    got = by_id(token_counts.token_counts(docs_of(texts), path, limit=20))
    assert [got[i].n_tokens for i in range(len(texts))] == want
    assert all(got[i].over_limit == (n > 20) and got[i].n_bytes == len((texts[i] or "").encode()) for i, n in enumerate(want))
