"""Corpus operators against brute force, exact round trips and held-out rows.

All texts, credentials and vectors are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from array import array

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from actseq.llm import (
    credentials,
    language,
    packing,
    pieces,
    quality,
    segments,
    sharding,
    simhash,
    tokenfiles,
    vectors,
    winnowing,
)
from actseq.llm.components import connected_components
from actseq.session import new_run_folder

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = [
    None, "", " ", "\n", "  a  b ", "a\n b\t c\n\nd", "▁x ▁ y\n▁z", "x y z\x85", "a\x00b c\x1cd", "日本 𝒳 é é",
    "<|endoftext|> a<|endoftext|>b </s> <0x41>", "don't I'LL 's 12 345 ½²", "Straße ΣΑΣ İ ﬁ", "A" * 5000, "word " * 3000,
]


def _words(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a repeated row, a row without an id and columns named like results."""
    rows = [(i, t, "s", "x", 1.0) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], (None, "no id", None, None, None), (50, _words(random.Random(5), 400), None, "y", 2.0)]
    kinds = "doc_id long, text string, source string, fingerprint string, score double"
    return spark.createDataFrame(rows, kinds)


def _components(close: np.ndarray) -> list[int]:
    label = list(range(len(close)))
    while True:
        new = [min([label[i], *(label[j] for j in np.flatnonzero(close[i]))]) for i in range(len(close))]
        if new == label:
            return label
        label = new


def test_components_of_chain_and_star(spark):
    chain = [(i + 1, i) for i in range(0, 60)] + [(i, 100) for i in range(101, 160)]
    links = spark.createDataFrame(chain, "high long, low long")
    want = {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 160)}
    assert {r.node: r.root for r in connected_components(links).collect()} == want
    assert connected_components(links.limit(0)).count() == 0


def test_masks_cover_every_choice_of_positions():
    masks = simhash.covering_masks(4)
    for _ in range(3000):
        chosen = random.sample(range(64), 4)
        assert any(not any(m >> p & 1 for p in chosen) for m in masks)


@pytest.mark.parametrize("crowd", [4096, 3])
def test_simhash_groups_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "PAIRWISE", crowd)
    rng = np.random.default_rng(1)
    values = [int(v) for v in rng.integers(0, 1 << 63, 60)]
    for _ in range(240):
        near = values[rng.integers(0, len(values))]
        for p in rng.integers(0, 64, rng.integers(1, 6)):
            near ^= 1 << int(p)
        values.append(near)
    signed = np.unique(np.array(values, np.uint64)).view(np.int64)
    bits = signed.view(np.uint64)
    roots = {r.node: r.root for r in simhash.linked_fingerprints(spark.createDataFrame(pd.DataFrame({"bits": signed}))).collect()}
    got = pd.factorize(np.array([roots.get(int(v), int(v)) for v in signed]))[0]
    want = pd.factorize(np.array(_components(np.bitwise_count(bits[:, None] ^ bits) <= 4)))[0]
    assert got.tolist() == want.tolist()


def test_simhash_of_odd_rows(odd):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == odd.count()
    empty = {r.component_id for r in rows if r.fingerprint == "0" * 16}
    assert empty == {0}
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_quality_and_language_on_held_out_rows(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        good = i % 4 > 0
        text = _words(rng, 60, "abcdefgh" if i % 2 else "mnopqrst")
        rows.append((i, text if good else text.upper().replace(" ", "$$ "), len(text), int(good), "xx" if i % 2 else "yy"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, quality int, lang string")
    train, test = docs.where("doc_id % 5 > 0"), docs.where("doc_id % 5 = 0")
    score = quality.scorer(quality.learn(train))
    found = test.select("quality", score("text", "n_chars").alias("p")).toPandas()
    assert ((found.p >= 0.3) == found.quality).mean() > 0.97
    identify = language.identifier(language.learn(train))
    found = test.select("lang", identify("text").alias("f")).select("lang", "f.*").toPandas()
    assert (found.iloc[:, 0] == found.iloc[:, 1]).mean() > 0.97 and found.accepted.all()


def test_models_on_odd_and_missing_rows(spark, odd):
    none = spark.createDataFrame([], "doc_id long, text string, n_chars long, quality int, lang string")
    score, identify = quality.scorer(quality.learn(none)), language.identifier(language.learn(none))
    docs = odd.withColumnRenamed("score", "n_chars")
    rows = docs.select(score("text", "n_chars").alias("p"), identify("text").alias("f"), "text").collect()
    assert all(0 <= r.p <= 1 for r in rows)
    assert all(r.f.lang == "und" and not r.f.accepted for r in rows if not any(map(str.isalpha, r.text or "")))


@pytest.mark.parametrize("block", [2048, 20])
def test_embedding_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 48))
    rows = [b + rng.normal(size=48) * rng.choice([0.1, 0.3]) for b in base for _ in range(12)]
    rows += [rows[0]] * 4
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    odd = [None, [], [0.0] * 48, [float("nan")] * 48, [None, 1.0], [float("inf")] + [1.0] * 47]
    data = [(i, list(map(float, r))) for i, r in enumerate(rows)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = vectors.near_duplicates(spark.createDataFrame(data, "vec_id long, embedding array<double>"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}
    components = _components(close)
    want = {i: (int(close[i].sum()), components[i], components[i] == i) for i in range(len(rows))}
    assert got == want | {1000 + i: (0, 1000 + i, True) for i in range(len(odd))}


def test_packing_covers_every_token_once(odd):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"])
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    rows = packing.pack(docs, path, capacity=128).orderBy("doc_id", "start").toPandas()
    for doc, own in rows.groupby("doc_id"):
        assert b"".join(own.ids) == array("I", ids[doc]).tobytes()
    filled = rows.groupby("sequence_id").length.sum()
    assert filled.max() == 128 and (filled < 128).sum() <= 1
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
    assert packing.pack(odd, path).select("doc_id").distinct().count() == odd.select("doc_id").distinct().count()
    assert packing.pack(odd.limit(0), path).count() == 0


def test_first_fit_takes_the_first_bin_with_room():
    sizes = [random.Random(4).randint(1, 100) for _ in range(300)]
    bins: list[list[int]] = []
    for item in sorted(range(300), key=lambda i: (-sizes[i], i)):
        fit = next((b for b in bins if sum(sizes[j] for j in b) + sizes[item] <= 100), None)
        bins.append([item]) if fit is None else fit.append(item)
    assert packing.first_fit_decreasing(sizes, 100) == bins


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_segment_ids_equal_whole_text_ids(name):
    from tokenizers import Tokenizer

    tokenizer, encode = Tokenizer.from_file(f"{TOKENIZERS}/{name}"), segments.word_encoder(f"{TOKENIZERS}/{name}").text_ids
    for text in filter(None, ODD_TEXTS):
        assert encode(text) == array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes(), text[:40]


def test_pieces_equal_the_library(spark, odd):
    from sentencepiece import SentencePieceProcessor

    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    model = SentencePieceProcessor(model_file=path)
    merge = pieces.MergeEncoder(model)
    for text in filter(None, ODD_TEXTS):
        assert merge(model.normalize(text)) == model.encode(text), text[:40]
    both = odd.select("text", pieces.encode_and_decode(odd.text, path).alias("b")).select("text", "b.ids", "b.text").collect()
    for text, ids, decoded in both:
        want = model.encode(text or "", add_bos=True, add_eos=True)
        assert (bytes(ids), decoded) == (array("I", want).tobytes(), model.decode(want))


def test_secrets_and_linked_parts():
    strong, spans = credentials.find_spans("token=abcdefghijkl AKIA" + "B" * 16 + " short token=abc 0123456789abcdef")
    assert [credentials.KINDS[k] for _, k, _ in strong] == ["assign", "access", "hex"] and set(strong) <= set(spans)
    value = "Zx9" * 8
    assert credentials.find_spans(f"{value} alone") == ([], [])
    linked = credentials.find_spans(f"user=alice {value} https://db.example.org/x")[1]
    assert [credentials.KINDS[k] for _, k, _ in linked] == ["identifier", "value", "endpoint"]
    assert credentials.find_spans(f"user=alice\n\n{value}")[1] == []  # another paragraph
    assert credentials.find_spans(f"user=alice {'word ' * 60}{value}")[1] == []  # too far
    assert credentials._masked("a token=abcdefghijkl b", "#") == "a # b"
    assert credentials.find_spans(None) == ([], []) and re.fullmatch("x*", credentials._masked("x" * 9, "#"))


@pytest.mark.parametrize(
    ("text", "secret"),
    [  # made up for the test
        ("aws_access_key_id=AKIA" + "Q7" * 8 + "\naws_secret_access_key={}", "wJ4/b+Xk9Z" * 4),
        ("SECRET_KEY={}\nDB_USER=alice", "Zx9" * 8),
        ("AccountName=shop;AccountKey={};EndpointSuffix=example.net", "aB3/" * 21 + "aQ=="),
        ("user=alice pass={} host=10.0.0.7", "hunter-22"),
    ],
)
def test_secrets_written_as_name_and_value(spark, text, secret):
    text = text.format(secret)
    at = text.index(secret)
    assert (at, credentials.KINDS.index("value"), at + len(secret)) in credentials.find_spans(text)[1]
    masked = spark.createDataFrame([(text,)], "text string").select(credentials.redacted(F.col("text"))).first()[0]
    assert secret not in masked and "[secret]" in masked


def test_parts_at_both_ends_of_a_settings_block_belong_together():
    lines = [f"option_{i} = {i}" for i in range(40)]
    value = "Zx9" * 8  # made up for the test
    spans = credentials.find_spans("\n".join(["user = alice", *lines, f'key = "{value}"']))[1]
    assert [credentials.KINDS[k] for _, k, _ in spans] == ["identifier", "value"]
    assert credentials.find_spans("\n".join(["user = alice", *lines, "", f'key = "{value}"']))[1] == []
    prose = ["and so the story went on, as stories do"] * 40
    assert credentials.find_spans("\n".join(["user = alice", *prose, f'key = "{value}"']))[1] == []


def test_checksums_confirm_no_other_part():
    text = "See https://example.org/notes for commit 0123456789abcdef0123 by jane@example.org"  # made up for the test
    assert [credentials.KINDS[k] for _, k, _ in credentials.find_spans(text)[1]] == ["hex"]


def test_a_long_identifier_is_not_its_own_secret():
    assert credentials.find_spans("client_id=" + "Zx9" * 8)[1] == []


def test_winnowing_keeps_rightmost_minima(monkeypatch):
    monkeypatch.setattr(winnowing, "PIECE", 100)
    for text in ["", "a", "ab" * 300, "x" * 90, _words(random.Random(6), 200)]:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        want = []
        if text:
            hashes = winnowing._gram_hashes(codes, min(winnowing.GRAM, len(codes)))
            width = min(winnowing.WINDOW, len(hashes))
            for i in range(len(hashes) - width + 1):
                window = hashes[i : i + width]
                at = i + int(np.flatnonzero(window == window.min())[-1])
                want += [at] if not want or want[-1] != at else []
        winnowing.winnow.cache_clear()
        assert winnowing.winnow(text)[1].tolist() == want


def test_positions_say_where_texts_match(spark, odd):
    shared, rng = _words(random.Random(9), 40), random.Random(10)
    texts = [_words(rng, 30) + shared, _words(rng, 50) + shared]
    one, other = winnowing.fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).sort("doc_id").collect()
    places = dict(zip(other.hashes, other.positions, strict=True))
    both = [(p, places[h]) for h, p in zip(one.hashes, one.positions, strict=True) if h in places]
    assert both and all(texts[0][a : a + winnowing.GRAM] == texts[1][b : b + winnowing.GRAM] for a, b in both)
    rows = winnowing.fingerprints(odd).collect()
    assert len(rows) == odd.count() and all(len(r.hashes) == len(r.positions) for r in rows)


def test_fingerprints_compare_with_the_next_document(spark, odd):
    rng = random.Random(7)
    texts = {3 * i: _words(rng, rng.randint(0, 80)) for i in range(60)}
    rows = winnowing.compare_with_edited(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    order = sorted(texts)
    following = dict(zip(order, order[1:] + order[:1], strict=True))
    assert len(rows) == len(texts)
    for r in rows:
        edited = winnowing.half_replaced(texts[r.doc_id], texts[following[r.doc_id]])
        assert r.edited_sha256 == winnowing.sha256(edited.encode()).hexdigest()
    assert winnowing.compare_with_edited(odd).count() == odd.count()
    assert winnowing.compare_with_edited(odd.limit(0)).count() == 0


def test_shards_hold_the_mixture(spark, monkeypatch, odd):
    monkeypatch.setattr(sharding, "CELL", 50)
    rows = [(i, "hot" if i % 3 else f"s{i % 7}") for i in range(1000)]
    found = sharding.interleaved_shards(spark.createDataFrame(rows, "doc_id long, source string"), 7).toPandas()
    sizes = found.groupby("shard").size()
    assert sorted(found.doc_id) == list(range(1000)) and sizes.max() - sizes.min() <= 1 and len(sizes) == 7
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    mixture = pd.crosstab(found.shard, found.source)
    spread = mixture.max() - mixture.min()
    assert spread.drop("hot").max() <= 2 and spread["hot"] <= 8  # roundings of all sources can add up
    assert sharding.interleaved_shards(odd, 3).count() == odd.count()
    assert sharding.interleaved_shards(odd.limit(0), 3).count() == 0


def test_token_files_round_trip(spark, odd):
    from tokenizers import Tokenizer

    path, name = new_run_folder(spark, "test-token-files"), f"{TOKENIZERS}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(name)
    tokenfiles.write_token_files(odd, path, name, 2)
    rows = tokenfiles.read_token_files(spark, path).orderBy("start").collect()
    texts = sorted(((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in odd.collect()))
    at = 0
    for (doc, text), row in zip(texts, rows, strict=True):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert (row.doc_id if row.doc_id is not None else -1, row.start, row.ids) == (doc, at, ids)
        at += len(ids)
    import pyarrow as pa

    assert tokenfiles.ids_checksum(pa.array([[1, 2]], pa.list_(pa.int32()))).to_pylist() == [zlib.crc32(array("I", [1, 2]))]


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    rng = random.Random(8)
    rows = []
    for i in range(200):
        text = _words(rng, 80)
        rows.append((i, text if i % 5 else text.upper().replace(" ", "$$ "), "xx", "s", len(text)))
    rows += [(500, rows[1][1], "xx", "s", 1), (501, None, None, None, None), (502, "password=abcdefghijklmnop " + _words(rng, 80), "xx", "s", 9)]
    root = new_run_folder(spark, "test-corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i % 5 > 0), 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns
        docs = kept
    ids = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(200)) - set(range(0, 200, 5)) <= set(ids) and 500 not in ids and 501 not in ids
    assert "password" not in ids[502]
    assert corpus_pipeline.run(spark, root).count() > 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    one, two, three, four = (_words(random.Random(i), 80) for i in range(4))
    rows = [(1, one, "a"), (1, one, "a"), (1, one, "b"), (2, one, "a"), (None, one, "a")]  # made up for the test
    rows += [(None, two, "a"), (None, two, "a"), (2, three, "a"), (3, four, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("number", F.lit(77))
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.number for r in kept.collect()} == {77}
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(found) == 4 and set(found) == {(1, one), (None, two), (2, three), (3, four)}


def test_language_scores_do_not_depend_on_other_rows_and_unknown_texts_are_rejected(monkeypatch):
    import pyarrow as pa

    rng = random.Random(11)
    texts = [_words(rng, 50, "abcdefgh" if i % 2 else "mnopqrst") for i in range(400)]
    model = language.train(pd.Series(texts), pd.Series(["xx", "yy"] * 200))
    rows = [*texts[:20], "", None, "ab", "deadbeef" * 40, _words(rng, 40, "uvwxyz"), "Ж" * 90, "a" * 5000]
    alone = np.concatenate([model.judge(pa.array([t], pa.string()))[0] for t in rows])
    for piece in (1 << 18, 1000):
        monkeypatch.setattr(language, "PIECE", piece)
        assert np.allclose(model.judge(pa.array(rows))[0], alone, atol=1e-6)
        assert np.allclose(model.judge(pa.array(rows[::-1]))[0][::-1], alone, atol=1e-6)
    chances, common = model.judge(pa.array(rows))
    accepted = (chances.max(1) >= model.threshold) & (common >= model.common)
    assert accepted[:20].all() and not accepted[24:26].any()
