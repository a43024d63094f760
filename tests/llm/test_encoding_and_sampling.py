"""Piece ids, fill-in-the-middle texts and resampling, each against a plain version on small tables."""

import hashlib
import io
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import zstandard

from tidemark.llm import (
    fill_in_middle,
    importance_resampling,
    main_text,
    pii_surrogates,
    sentencepiece_codec,
    text_buffers,
    token_codec,
    token_counts,
)

SCHEMA = "doc_id bigint, text string, n int, form string, frames int, ids string, weight string, rank int, text_ string"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts, ids=None):
    rows = [(i, t, 1, "x", 2, "y", "z", 3, "w") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(3)
    parts = ["a", "the", " ", "  ", "▁", "\n", "\t", "é", "日本", "🙂", "1,000", "<s>", "<unk>", "<0x0A>", "\0", "word", "'s", "#"]
    made = ["".join(chance.choices(parts, k=chance.randint(1, 40))) for _ in range(150)]
    long = " ".join(chance.choices(["alpha", "beta", "gamma", "δέλτα", "x" * 90], k=40_000))
    return [None, "", " ", "  ", "▁", "a ", " a", long, "x" * 200_000, *made, *made[:5]]


def mirrored_texts():
    """Two texts of 1,024 letters that every polynomial hash modulo 2**64 takes for equal."""
    bits = [bin(i).count("1") % 2 for i in range(1024)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


def test_spans_that_defeat_a_simple_hash_are_told_apart(spark):
    a, b = mirrored_texts()
    data = np.frombuffer((a + b).encode(), np.uint8)
    first, second = text_buffers.span_hashes(data, np.array([0, 1024]), np.array([1024, 2048]))
    assert first != second
    docs = table(spark, [a, b])
    decoded = token_codec.encode_texts(docs, vocabulary("byte_bpe_multi_50k.tiktoken")).collect()
    assert {r.doc_id: r.decoded for r in decoded} == {0: a, 1: b}
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    counted = token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json")).collect()
    assert {r.doc_id: r.n_tokens for r in counted} == {i: len(library.encode(t).ids) for i, t in enumerate((a, b))}


def test_token_digests_equal_the_library(spark, texts, tmp_path):
    import tiktoken

    from tidemark.llm.queries import token_round_trip_of_documents

    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = token_codec.read_ranks(open(vocabulary("byte_bpe_multi_50k.tiktoken"), "rb").read()).ids
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for r in token_round_trip_of_documents(spark, str(tmp_path)).collect():
        text = texts[r.doc_id] or ""
        if len(set(text)) > 1:  # one long run of a letter takes the library minutes
            ids = library.encode_ordinary(text)
            assert r.n_tokens == len(ids)
            assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_piece_ids_equal_the_library(spark, texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    docs = table(spark, texts)
    encoded = sentencepiece_codec.encode_pieces(docs, vocabulary("piece_bpe_32k.model"))
    rows = encoded.collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids)
    decoded = sentencepiece_codec.decode_pieces(encoded, vocabulary("piece_bpe_32k.model")).collect()
    assert {r.doc_id: r.text for r in decoded} == {r.doc_id: r.decoded for r in rows}
    assert sentencepiece_codec.encode_pieces(docs.limit(0), vocabulary("piece_bpe_32k.model")).count() == 0


def test_models_whose_pieces_cross_markers_get_whole_texts(texts):
    from sentencepiece import sentencepiece_model_pb2

    model = open(vocabulary("piece_bpe_32k.model"), "rb").read()
    assert sentencepiece_codec.chunks_stand_alone(model)
    crossing = sentencepiece_model_pb2.ModelProto.FromString(model)
    crossing.pieces.add(piece="of▁the", score=0.0)
    model = crossing.SerializeToString()
    table = sentencepiece_codec.ChunkTable(model)
    data = " one of the many".encode()
    ids, borders = table.encode(text_buffers.TextSlice(0, np.frombuffer(data, np.uint8), np.array([0, len(data)])))
    assert ids.tolist() == table.library.encode("one of the many") and borders.tolist() == [0, len(ids)]


def middle_of(doc_id, text):
    """The form, cuts and output of a text, straight from their definition."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_equal_their_definition(spark, texts, monkeypatch):
    texts = [*texts, "has <M> in it", "<P", "P><S", "<" * 9, *["ab<", "c"] * 40]
    ids = [None, *range(1, len(texts) - 1), 3]
    outputs = fill_in_middle.fill_in_middle(fill_in_middle.store_frames(table(spark, texts, ids))).collect()
    expected = sorted((str(i), *map(str, middle_of(i, t or ""))) for i, t in zip(ids, texts))
    found = []
    for r in outputs:
        text = "".join(map(fill_in_middle.unpacked, r.frames))
        assert hashlib.sha256(text.encode()).hexdigest() == r.sha256
        found.append(tuple(map(str, (r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, text))))
    assert sorted(found) == expected
    # One after the other, the frames are a file that any Zstandard reader takes.
    r = max(outputs, key=lambda r: len(r.frames))
    reader = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(b"".join(r.frames)), read_across_frames=True)
    assert len(r.frames) > 5 and hashlib.sha256(reader.read()).hexdigest() == r.sha256


def test_middles_are_undone(spark, texts, tmp_path):
    from tidemark.llm.queries import middles_of_documents

    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = middles_of_documents(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert fill_in_middle.store_frames(table(spark, texts).limit(0)).count() == 0


def test_any_frame_size_gives_the_same_text(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "FRAME_CHARS", 3)
    text = "abcdefé日本🙂<xyz"
    for first in range(len(text) + 1):
        for second in range(first, len(text) + 1):
            for form in ("psm", "spm", "plain"):
                output = fill_in_middle.arranged(fill_in_middle.frames_of(text), form, first, second)
                # The output as other frames, which cut through its markers.
                again = fill_in_middle.frames_of("".join(output.chunks(0, output.ends[-1])))
                assert "".join(fill_in_middle.restored(again, form)) == text


def drawn_plainly(docs, target, runs, percent=10):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [" ".join(words[i : i + k]) for k in range(1, runs + 1) for i in range(len(words) - k + 1)]

    def bucket(feature):
        return zlib.crc32(feature.encode()) % 10_000

    corpus, wanted = np.zeros(10_000), np.zeros(10_000)
    for counts, rows in ((corpus, (t for _, t in docs)), (wanted, target)):
        for text in rows:
            for feature in features(text)[1]:
                counts[bucket(feature)] += 1
    all_s, all_t = corpus.sum() + 10_000, wanted.sum() + 10_000
    scored = []
    for doc_id, text in docs:
        words, found = features(text)
        weight = sum(
            math.floor(1000 * math.log((wanted[b] + 1) * all_s / ((corpus[b] + 1) * all_t))) for b in map(bucket, found)
        )
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((-r[4], math.inf if r[0] is None else r[0]) for r in scored if r[1] >= 20)
    taken = able[: percent * len(able) // 100]
    rows = []
    for doc_id, words, n, weight, score in scored:
        place = (-score, math.inf if doc_id is None else doc_id)
        rows.append((doc_id, n, weight, score, taken.index(place) + 1 if words >= 20 and place in taken else None))
    return rows


@pytest.mark.parametrize("runs", [1, 3])
def test_draw_equals_its_definition(spark, runs, monkeypatch):
    monkeypatch.setattr(importance_resampling, "THRESHOLDS", 3)
    chance = random.Random(8)
    stock = ["Alpha", "beta", "Γάμμα", "x1", "ÉTÉ", "don't", "end."]
    docs = [(i, " ".join(chance.choices(stock, k=chance.randint(0, 60)))) for i in range(300)]
    docs += [(None, " ".join(["beta"] * 30)), (301, None), (302, ""), (1 << 40, "x1 " * 5000)]
    target = ["beta beta x1", None, "", "Beta-x1 beta"]
    frame = table(spark, [t for _, t in docs], [i for i, _ in docs])
    rows = importance_resampling.resample(frame, table(spark, target), percent=37, longest_run=runs).collect()
    found = [(r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in rows]
    assert sorted(found, key=str) == sorted(drawn_plainly(docs, target, runs, percent=37), key=str)


def test_draws_from_ties_repeated_rows_and_empty_tables(spark):
    text = " ".join(["same"] * 25)
    repeated = table(spark, [text] * 40, [7] * 40)
    ranks = [r["rank"] for r in importance_resampling.resample(repeated, repeated.limit(0)).collect()]
    assert sorted(filter(None, ranks)) == [1, 2, 3, 4] and len(ranks) == 40
    assert importance_resampling.resample(repeated.limit(0), repeated).count() == 0
    short = importance_resampling.resample(table(spark, ["a b", None]), repeated).collect()
    assert [r["rank"] for r in short] == [None, None]


def test_surrogates_reach_rows_without_an_id(spark):
    # The address and the secret are made up for the test.
    text = "Write to anna.weber@example.org, password: hunter2hunter2"
    rows = pii_surrogates.replace_personal_data(table(spark, [text, text, None, "clean"], [None, None, None, 4]), "key").collect()
    changed = [r for r in rows if r.n_replaced]
    assert len(rows) == 4 and len(changed) == 2 and len({r.text for r in changed}) == 1
    assert "anna" not in changed[0].text and "hunter2" not in changed[0].text


def test_formulas_are_part_of_the_text():
    page = "<article><p>So <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x{=}1</annotation></math> holds.</p></article>"
    assert any("So x=1 holds." in block.text for block in main_text.leaf_blocks(page))
