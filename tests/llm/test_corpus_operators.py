"""Each corpus operator on small tables made up for the tests, odd rows included."""

import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (
    components,
    exact_dedup,
    main_text,
    ngram_join,
    pii_surrogates,
    quality_classifier,
    quality_rules,
    source_mix,
    token_codec,
    token_counts,
    toxicity,
)
from tidemark.llm.bpe_vocabulary import read_json, read_ranks
from tidemark.llm.text_buffers import text_slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Names that the operators use themselves must not clash with columns of the input.
SCHEMA = "doc_id bigint, text string, lang string, source string, id int, n int, size string, words string, keys string"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, "en" if i % 5 else None, sources[i % len(sources)], 1, 2, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentences(count, seed=1, words=60):
    chance = random.Random(seed)
    stock = ["".join(chance.choices("abcdefghij", k=chance.randint(2, 7))) for _ in range(400)]
    return [" ".join(chance.choices(stock, k=chance.randint(30, words))) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_texts():
    texts = sentences(30)
    long = " ".join(sentences(200, seed=2))
    return [None, "", " \n\t ", "One", "it's 'tis we'll  go\n\n", "日本語 ééé 　 12³ ::: <|endoftext|> x", long, long, *texts, *texts[:5]]


def operators(labels):
    return {
        "counts": lambda d: token_counts.count_tokens(d, vocabulary("byte_bpe_50k.json")),
        "codec": lambda d: token_codec.encode_texts(d, vocabulary("byte_bpe_multi_50k.tiktoken")),
        "mix": source_mix.mix_sources,
        "near": ngram_join.near_duplicates,
        "exact": exact_dedup.exact_duplicates,
        "rules": quality_rules.judge_documents,
        "quality": lambda d: quality_classifier.score_quality(d, labels),
        "toxicity": lambda d: toxicity.score_toxicity(d, labels),
        "surrogates": lambda d: pii_surrogates.replace_personal_data(d, "key"),
    }


@pytest.mark.parametrize("name", list(operators(None)))
def test_odd_and_empty_tables(spark, odd_texts, name):
    labels = spark.createDataFrame([(i, i % 2, i % 3 % 2) for i in range(40)], "doc_id bigint, quality int, toxic int")
    operator = operators(labels)[name]
    docs = table(spark, odd_texts)
    assert sorted(r.doc_id for r in operator(docs).select("doc_id").collect()) == list(range(len(odd_texts)))
    assert operator(docs.limit(0)).count() == 0
    assert operator(docs.limit(3).union(docs.limit(3))).count() == 6


def test_tokens_equal_the_libraries(spark, odd_texts):
    import tiktoken
    from tokenizers import Tokenizer

    docs = table(spark, odd_texts)
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    for r in token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json"), budget=20).collect():
        text = odd_texts[r.doc_id] or ""
        assert r.n_tokens == len(library.encode(text, add_special_tokens=False).ids) and r.n_bytes == len(text.encode())
        assert len(library.encode(text.encode()[: r.budget_bytes].decode(), add_special_tokens=False).ids) <= 20
    ranks = read_ranks(open(vocabulary("byte_bpe_multi_50k.tiktoken"), "rb").read()).ids
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = token_codec.encode_texts(docs, vocabulary("byte_bpe_multi_50k.tiktoken"))
    for r in encoded.collect():
        text = odd_texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and r.decoded == text
    decoded = token_codec.decode_ids(encoded, vocabulary("byte_bpe_multi_50k.tiktoken")).collect()
    assert all(r.text == (odd_texts[r.doc_id] or "") for r in decoded)


@pytest.fixture(scope="module")
def codec():
    ranks = read_ranks(open(vocabulary("byte_bpe_multi_50k.tiktoken"), "rb").read())
    return token_codec.Codec(token_codec.compiled(ranks)), ranks.ids


def test_long_words_have_the_tokens_of_the_library(codec):
    import tiktoken

    codec, ranks = codec
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    letters = "".join(random.Random(4).choices("acgt", k=30_000))
    texts = [letters, "a" * 20_001, "abcdefghijk" * 700, "=" * 5_040, "日本" * 2_000, "", "b " + letters[:5_041]]
    (part,) = text_slices(pa.array(texts))
    ids, offsets = codec.encode(part)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [library.encode_ordinary(t) for t in texts]
    assert codec.decode(ids, offsets).to_pylist() == texts


def test_encoding_keeps_no_more_memory_for_more_words(codec):
    chance = random.Random(6)
    tracemalloc.start()
    try:
        for _ in range(4):
            text = " ".join("".join(chance.choices("abcdefghijklmnop", k=9)) for _ in range(40_000))
            for part in text_slices(pa.array([text])):
                codec[0].encode(part)
            del text, part
        assert tracemalloc.get_traced_memory()[0] < 2_000_000
    finally:
        tracemalloc.stop()


def test_every_prefix_has_its_count():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    counts = token_counts.PrefixCounts(read_json(open(vocabulary("byte_bpe_50k.json")).read()))
    chance = random.Random(5)
    parts = ["a", "'", "re", "'ll", " ", "  ", "\n", "é", "1", "!", "the", "<|endoftext|>", "<|", "\xa0"]
    for _ in range(300):
        text = "".join(chance.choices(parts, k=chance.randint(0, 8)))
        expected = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        assert counts.of_prefixes(text) == expected


def test_kept_prefix_counts_answer_any_budget(spark, odd_texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    texts = [t and t[:200] for t in odd_texts]
    kept = token_counts.prefix_counts(table(spark, texts), vocabulary("byte_bpe_50k.json")).cache()
    expected = [
        [len(library.encode((t or "")[:k], add_special_tokens=False).ids) for k in range(len(t or "") + 1)] for t in texts
    ]
    assert {r.doc_id: r.counts for r in kept.collect()} == dict(enumerate(expected))
    for budget in (0, 1, 7, 1000):
        for r in kept.select("doc_id", token_counts.longest_within(F.col("counts"), budget).alias("chars")).collect():
            assert r.chars == max(k for k, n in enumerate(expected[r.doc_id]) if n <= budget)


def test_mix_meets_targets(spark):
    docs = table(spark, sentences(300), sources=("a", "a", "a", "a", "b", "c", None))
    rows = source_mix.mix_sources(docs).collect()
    again = source_mix.mix_sources(docs.repartition(7)).collect()
    assert {r.doc_id: r.taken for r in rows} == {r.doc_id: r.taken for r in again}
    targets = {r.source: r.target for r in rows}
    sizes = {r.source: r.source_size for r in rows}
    # Weights 3, 1, 2, 3 for a, b, c and null; shared out step by step.
    left, open_, expected = 1.5 * sum(sizes.values()), dict(zip(["a", "b", "c", None], (3, 1, 2, 3))), {}
    while full := [s for s, w in open_.items() if left * w / sum(open_.values()) > 2 * sizes[s]]:
        expected |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ = {s: w for s, w in open_.items() if s not in full}
    expected |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    assert targets == pytest.approx(expected)
    for source, target in targets.items():
        assert sum(r.taken for r in rows if r.source == source) == pytest.approx(target, rel=0.01)
    assert all(r.taken <= 2 * r.size for r in rows)


def test_near_duplicates_equal_brute_force(spark):
    chance = random.Random(3)
    texts = [None, "", "One two", "one TWO", *sentences(40)]
    for text in sentences(12, seed=9):
        for _ in range(12):
            words = text.split()
            for _ in range(chance.randint(0, 3)):
                words[chance.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    common = " ".join(sentences(1, seed=4))
    texts += [f"{common} {' '.join(chance.choices('pqrstuvw', k=chance.randint(3, 30)))}" for _ in range(40)]

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(table(spark, texts)).collect()}
    assert found == {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_texts_are_compared_without_being_shuffled(spark, monkeypatch):
    plans = []

    def written(rows, name):
        if name == "sets":
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(rows, name)

    write = ngram_join.written
    monkeypatch.setattr(ngram_join, "written", written)
    texts = sentences(20)
    texts += [f"{text} more" for text in texts]
    found = ngram_join.near_duplicates(table(spark, texts)).collect()
    assert all(r.component_id == r.doc_id % 20 for r in found)
    assert plans and not any("Exchange" in plan[plan.rindex("MapInArrow") :] for plan in plans)


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(200)] + [(500, 501)], "a bigint, b bigint")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {501: 500}


def test_exact_duplicates(spark):
    texts = ["a", "b", "a", None, "", "a ", "a"]
    for r in exact_dedup.exact_duplicates(table(spark, texts)).collect():
        same = [i for i, t in enumerate(texts) if (t or "") == (texts[r.doc_id] or "")]
        sha = hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(same), len(same), r.doc_id == max(same), sha)


@pytest.mark.parametrize("fan_in, rounds", [(2, 4), (3, 2), (1, 1), (None, 2)])
def test_runs_merge_to_one_row_for_each_text(spark, fan_in, rounds):
    chance = random.Random(3)
    texts = ["common" if chance.random() < 0.4 else str(chance.randrange(300)) for _ in range(2000)]
    rows = exact_dedup.digests(table(spark, texts).repartition(11))
    merged = exact_dedup.merge_runs(rows, fan_in, rounds).collect()
    expected = sorted((max(i for i, t in enumerate(texts) if t == text), texts.count(text)) for text in set(texts))
    assert sorted((r.keep_id, r.group_size) for r in merged) == expected


def test_copies_are_merged_across_batches():
    import pyarrow as pa

    fields = [pa.field("digest", pa.binary()), *(pa.field(n, pa.int64()) for n in ("n_bytes", "second", "keep_id"))]
    schema = pa.schema([*fields, pa.field("group_size", pa.int64(), nullable=False)])
    run = [(b"a", 1), (b"a", 2), (b"a", 3), (b"b", 1), (b"b", 4), (b"c", 2), (b"d", 0), (b"d", 5)]
    for size in range(1, 9):
        parts = [run[i : i + size] for i in range(0, 8, size)] + [[]]
        batches = [
            pa.record_batch([[d for d, _ in p], [1] * len(p), [7] * len(p), [i for _, i in p], [1] * len(p)], schema=schema)
            for p in parts
        ]
        merged = [r for batch in exact_dedup.merge_equal(iter(batches)) for r in batch.to_pylist()]
        found = [(r["digest"], r["keep_id"], r["group_size"]) for r in merged]
        assert found == [(b"a", 3, 3), (b"b", 4, 2), (b"c", 2, 1), (b"d", 5, 2)]


def test_copies_without_a_key(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (4, "a"), (None, "b")], "doc_id bigint, text string")
    found = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 0, 1, True), (0, 4, 3, False), (0, 4, 3, False), (4, 4, 3, True),
    ]


def test_stages_take_repeated_rows_once_and_keep_rows_without_id(spark):
    import corpus_pipeline as stages

    a, b, c, d, e = sentences(5, seed=9)
    rows = [(1, a), (1, a), (1, a), (2, b), (2, c), (None, d), (None, d), (None, e), (3, e), (4, a + " more")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, source string")
    once = stages.without_copies(spark, docs, "")
    expected = {(1, a), (2, b), (2, c), (None, d), (3, e), (4, a + " more")}
    kept = [(r.doc_id, r.text) for r in once.collect()]
    assert len(kept) == 6 and set(kept) == expected
    far = [(r.doc_id, r.text) for r in stages.without_near_copies(spark, once, "").collect()]
    assert len(far) == 5 and set(far) == expected - {(4, a + " more")}
    mixed = [(r.doc_id, r.text) for r in stages.mixed_sources(spark, docs, "").collect()]
    assert mixed and max(map(mixed.count, mixed)) <= 2


def test_toxic_rows_go_with_or_without_id(spark, monkeypatch):
    import corpus_pipeline as stages

    texts = [t + " scoundrel" * (i % 3 == 0) for i, t in enumerate(sentences(600))]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id bigint, toxic int")
    monkeypatch.setattr(stages, "read_table", lambda *_: labels)
    without_id = [(None, "A kind text"), (None, texts[0])]
    docs = spark.createDataFrame([*enumerate(texts), *without_id], "doc_id bigint, text string")
    kept = stages.without_toxic(spark, docs, "")
    assert [r.text for r in kept.where("doc_id is null").collect()] == ["A kind text"] and kept.columns == docs.columns


def test_text_statistics(spark):
    run = "a b c d e f g h"
    texts = [f"{run} i {run}\n{run}", "x\n\nx\n \n x", "#a *b |c|", None]
    rows = {r.doc_id: r for r in quality_rules.judge_documents(table(spark, texts)).collect()}
    assert [rows[i].n_repeat_words for i in range(4)] == [24, 0, 0, 0]
    assert [rows[i].n_dup_lines for i in range(4)] == [0, 1, 0, 0]
    assert [(rows[i].n_words, rows[i].word_chars, rows[i].n_symbols) for i in (2, 3)] == [(3, 7, 4), (0, 0, 0)]


def test_outliers_are_rejected_and_ordinary_texts_kept(spark):
    texts = [" ".join(w + "###" for w in t.split()) if i % 10 == 1 else t for i, t in enumerate(sentences(400))]
    rows = quality_rules.judge_documents(table(spark, texts, sources=("a",))).collect()
    assert {r.doc_id for r in rows if not r.kept} == set(range(1, 400, 10))


def test_usual_texts_have_the_least_determinant_of_all_choices(spark):
    chance = random.Random(8)
    axes = ("symbols", "word_size", "repetition")
    points = [[chance.gauss(0, 1) for _ in axes] for _ in range(9)] + [[chance.gauss(9, 3) for _ in axes] for _ in range(3)]
    rows = spark.createDataFrame([("x", *p) for p in points], "peers string, " + ", ".join(f"{x} double" for x in axes))
    found = quality_rules.usual_texts(quality_rules.statistic_cells(rows, ["peers"]), ["peers"]).first()
    choices = (np.array(c) for c in itertools.combinations(points, 9))
    best = min(choices, key=lambda c: np.linalg.det(np.cov(c.T, bias=True)))
    assert list(found.centre) == pytest.approx(best.mean(axis=0).tolist())


def test_one_more_text_of_a_small_source_hardly_moves_its_measure(spark):
    texts = sentences(260)
    distances = []
    for small in (49, 50, 51):
        docs = table(spark, texts[: 200 + small]).withColumn("lang", F.lit("en"))
        docs = docs.withColumn("source", F.when(F.col("doc_id") < 200, "large").otherwise("small"))
        distances.append({r.doc_id: r.distance for r in quality_rules.judge_documents(docs).collect()})
    for before, after in zip(distances, distances[1:]):
        assert all(abs(after[i] - before[i]) < 1 + 0.2 * before[i] for i in before if before[i] is not None)


def test_classifiers_on_texts_they_have_not_seen(spark):
    chance = random.Random(6)
    texts, labels = [], []
    for i, text in enumerate(sentences(900)):
        words, toxic, good = text.split(), int(chance.random() < 0.3), int(chance.random() < 0.7)
        if toxic:
            words[chance.randrange(len(words))] = chance.choice(["vilest", "rotter", "scoundrel"])
        texts.append(" ".join(w if good else w.upper() + "!!" for w in words))
        labels.append((i, good, toxic))
    docs, known = table(spark, texts), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    for scored, column in ((quality_classifier.score_quality(docs, known), 1), (toxicity.score_toxicity(docs, known), 2)):
        held_out = [r for r in scored.collect() if r.held_out]
        assert len(held_out) > 100 and all(0 <= r.score <= 1 for r in held_out)
        assert sum(r.predicted == labels[r.doc_id][column] for r in held_out) / len(held_out) > 0.95


def kneser_ney_leads(texts, discount):
    """Each word's lead under two Kneser-Ney models of letter groups, from their definition."""

    def groups(word):
        return word[:4], word[4:7], word[7:]

    seen = {kind: {} for kind in (0, 1)}  # texts by context and group
    for i, (label, text) in enumerate(texts):
        for word in (text or "").split():
            a, b, c = groups(word)
            for context, group in (((), a), ((a,), b), ((a, b), c)):
                seen[label].setdefault(context, {}).setdefault(group, set()).add(i)
    follows = {}  # what a group follows, by its context without the oldest group
    for kind in seen:
        for context, found in seen[kind].items():
            for group, held in found.items():
                shorter = (len(context), *context[1:])
                follows.setdefault(shorter, {}).setdefault(group, set()).update([context[0]] if context else held)

    def probability(kind, context, group):
        counts = {g: len(held) for g, held in seen[kind].get(context, {}).items()}
        shared = follows.get((len(context), *context[1:]), {})
        backoff = len(shared.get(group, ())) / (sum(map(len, shared.values())) or 1)
        if not counts:
            return backoff
        all_ = sum(counts.values())
        won = sum(min(n, discount) for n in counts.values())
        return (max(counts.get(group, 0) - discount, 0) + won * backoff) / all_

    def lead(word):
        a, b, c = groups(word)
        steps = [((), a), ((a,), b), ((a, b), c)]
        return sum(math.log(probability(1, *s) / probability(0, *s)) for s in steps)

    return lead


def test_toxicity_is_kneser_ney(spark):
    chance = random.Random(12)
    stems, ends = ["calm", "vile", "word", "viler", "trashcan", "reading"], ["", "s", "ing", "ingly", "ment", "mentless"]
    texts = []
    for i in range(120):
        words = [chance.choice(stems[: 5 + i % 2]) + chance.choice(ends) for _ in range(chance.randint(0, 9))]
        texts.append((int("vile" in " ".join(words) and i % 3 > 0), " ".join(words) or None))
    rows = spark.createDataFrame(texts, "label int, text string")
    leads = toxicity.fit_leads(rows)
    lead = kneser_ney_leads(texts, toxicity.DISCOUNT)
    sent, joined = (toxicity.compare_texts(rows, leads, n).collect() for n in (10**6, 0))
    assert sorted(map(str, sent)) == sorted(map(str, joined))
    for r in sent:
        words = (r.text or "").split()
        assert r.leads[0] == pytest.approx(sum(map(lead, words)) / max(len(words), 1), abs=1e-9)
        assert r.leads[1] == pytest.approx(max(map(lead, words), default=0.0), abs=1e-9)


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><ul><li><a href="/">Home</a>
      <li><a href="/b">More</a></ul></nav><div class="ad">Buy this.</div><article><h1>A heading here</h1><p>First &amp; longer
      paragraph,&nbsp;with <b>bold</b> text in it.<p>Second paragraph<br>of the article.</p></article>
      <footer>&copy; Somebody</footer></body></html>"""
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x")], "page_id int, url string, html string, text string")
    rows = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    expected = ["A heading here", "First & longer paragraph, with bold text in it.", "Second paragraph of the article."]
    assert rows == {1: "\n\n".join(expected), 2: "", 3: ""}


def test_surrogates_are_distinct_and_consistent(spark):
    # Made-up people and numbers.
    texts = [f"Mail u{i}@site.example.com or 10.0.{i}.7; Mrs Anna Weber{'x' * (i % 3)} called +1 (555) 555-0{i:03}." for i in range(200)]
    texts += [texts[0], "Nothing private here."]
    rows = {r.doc_id: r for r in pii_surrogates.replace_personal_data(table(spark, texts), "key").collect()}
    assert rows[200].text == rows[0].text and rows[201].text == texts[201] and rows[5].n_replaced == 5
    pairs = set()
    for i, text in enumerate(texts):
        old, new = ([(k, t[a:b]) for a, b, k in pii_surrogates.find_personal_data(t)] for t in (text, rows[i].text))
        assert [k for k, _ in old] == [k for k, _ in new]
        pairs |= set(zip(old, new))
    assert len({old for old, _ in pairs}) == len({new for _, new in pairs}) == len(pairs)
    assert not {old for old, _ in pairs} & {new for _, new in pairs}


def test_each_form_of_personal_data_is_found():
    # Made-up secrets and numbers.
    labels = ["password", "passwd", "pwd", "secret", "token", "api_key", "api-key", "apikey"]
    for label in [form for name in labels for form in (name, name.upper(), name.capitalize())]:
        text = f'{label} = "x9Kq27LmPz"'
        assert [(text[a:b], kind) for a, b, kind in pii_surrogates.find_personal_data(text)] == [("x9Kq27LmPz", "secret")]
    phones = ["555-123-4567", "555.123.4567", "555 123 4567", "1-555-123-4567", "(555) 123-4567", "+1 555-123-4567"]
    cards = ["2221 0000 0000 0009", "2720990000000007", "4111-1111-1111-1111", "3782 822463 10005", "3782-822463-10005"]
    for kind, value in [("phone", v) for v in phones] + [("card", v) for v in cards]:
        for text in (f"Take {value}.", f"TAKE:{value}, please"):
            assert [(text[a:b], k) for a, b, k in pii_surrogates.find_personal_data(text)] == [(value, kind)]
        made = pii_surrogates.surrogate(b"key", kind, value, 0)
        assert made != value and [k for *_, k in pii_surrogates.find_personal_data(made)] == [kind]
    assert not list(pii_surrogates.find_personal_data("In 2220 0000 0000 0000 or 12-555-123-45678 steps, token by token"))


def test_a_person_keeps_one_surrogate_without_the_title(spark):
    # Made-up people.
    text = (
        "Weber came. Mrs Anna Weber called a@b.example. Anna Weber said: ask ANNA or Weber's son, not Weberin or an anna. "
        "Mr Martin Olsen met Mrs Martin. Martin Olsen left."
    )
    row = pii_surrogates.replace_personal_data(table(spark, [text]), "key").first()
    family, anna, *_ = re.fullmatch(r"(\w+) came. Mrs (\w+) .*", row.text).groups()
    assert f". {anna} {family} said: ask {anna.upper()} or {family}'s son, not Weberin or an anna. " in row.text
    martin, olsen, other = re.search(r"Mr (\w+) (\w+) met Mrs (\w+)\.", row.text).groups()
    assert row.text.endswith(f". {martin} {olsen} left.") and row.n_replaced == 13
    assert len({family, anna, martin, olsen, other, "Weber", "Anna", "Martin", "Olsen"}) == 9


def test_no_operator_needs_the_session_to_name_its_columns_alike(spark):
    docs = table(spark, sentences(5)).select(F.col("doc_id").alias("key"), F.col("text").alias("body"))
    assert exact_dedup.exact_duplicates(docs, text="body", key="key").count() == 5
