"""The ready-made queries against plain Python over a small table with missing and odd values."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from actseq.llm import queries

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def texts():
    """Text per document in ascending order of ids, empty where it is missing."""
    documents = pd.read_parquet(f"{ODD}/documents.parquet").sort_values("doc_id")
    return {int(i): t if isinstance(t, str) else "" for i, t in zip(documents.doc_id, documents.text, strict=True)}


def _by_id(df, *columns):
    return {row.doc_id: tuple(row[c] for c in columns) for row in df.select("doc_id", *columns).collect()}


def _ids(texts, name, end_id):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(name))
    return {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, end_id], "<u4") for i, t in texts.items()}


def _sha(data):
    return hashlib.sha256(data).hexdigest()


def test_simhash_near_duplicates(spark, texts):
    prints = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, min(len(words), 1)))]
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        ones = np.array([int((hashes >> np.uint64(b) & np.uint64(1)).sum()) for b in range(64)])
        prints[i] = sum(1 << b for b in range(64) if 2 * ones[b] > len(hashes))
    values = np.array(list(prints.values()), np.uint64)
    component = np.array(list(prints))
    close = [np.flatnonzero(np.bitwise_count(values ^ v) <= 4) for v in values]
    while True:
        smallest = np.array([component[near].min() for near in close])
        if (smallest == component).all():
            break
        component = smallest
    want = {i: (f"{v:016x}", int(c)) for (i, v), c in zip(prints.items(), component, strict=True)}
    assert _by_id(queries.simhash_near_duplicates(spark, ODD), "fingerprint", "component_id") == want


def test_packed_sequences(spark, texts):
    ids = _ids(texts, "byte_bpe_50k.json", 0)
    packed = queries.packed_sequences(spark, ODD).toPandas()
    for doc_id, pieces in packed.sort_values("start").groupby("doc_id"):
        own = ids.pop(doc_id)
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() == len(own)
        assert (pieces.doc_tokens == len(own)).all()
        for piece in pieces.itertuples():
            assert piece.ids_crc32 == zlib.crc32(own[piece.start : piece.start + piece.length].tobytes())
    assert not ids
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() <= 1024


def test_document_secrets(spark, texts):
    name = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    kinds = {"assign": (name, 1, 12), "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}
    want = {}
    for i, text in texts.items():
        found = {k: [m.span() for m in re.finditer(p, text) if len(m[g]) >= n] for k, (p, g, n) in kinds.items()}
        spans = sorted((s, list(kinds).index(k), f"{k}:{s}:{e}") for k, all_ in found.items() for s, e in all_)
        want[i] = (*map(len, found.values()), _sha(",".join(s[2] for s in spans).encode()))
    assert _by_id(queries.document_secrets(spark, ODD), "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_piece_roundtrip(spark, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    ids = {i: model.encode(t, add_bos=True, add_eos=True) for i, t in texts.items()}
    want = {i: (len(x), _sha(np.array(x, "<u4").tobytes()), _sha(model.decode(x).encode())) for i, x in ids.items()}
    assert _by_id(queries.piece_roundtrip(spark, ODD), "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_document_fingerprints(spark, texts):
    following = dict(pairwise([*texts, next(iter(texts))]))
    want = {}
    for i, text in texts.items():
        half = len(text) // 2
        want[i] = (len(text), _sha((text[: len(text) - half] + texts[following[i]][:half]).encode()))
    found = queries.document_fingerprints(spark, ODD)
    assert _by_id(found, "n_chars", "edited_sha256") == want
    prints = _by_id(found, "fingerprint", "near_edited", "near_next")
    assert all(0 <= x <= 1 for row in prints.values() for x in row[1:])
    same = {}
    assert all(same.setdefault(text, prints[i][0]) == prints[i][0] for i, text in texts.items())


def test_document_shards(spark, texts):
    found = queries.document_shards(spark, ODD)
    want = {i: (len(t.encode()) + 16, zlib.crc32(t.encode()), "rows", None) for i, t in texts.items()}
    assert _by_id(found, "size", "text_crc32", "law", "grown_shard") == want
    slots = found.toPandas().groupby("shard").slot.apply(sorted)
    assert slots.index.tolist() == list(range(40)) and slots.map(len).max() - slots.map(len).min() <= 1
    assert all(s == list(range(len(s))) for s in slots)


def test_token_file_roundtrip(spark, texts):
    want, start = {}, 0
    for i, ids in _ids(texts, "word_bpe_49k.json", 2).items():
        want[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert _by_id(queries.token_file_roundtrip(spark, ODD), "start", "n_tokens", "ids_crc32") == want


@pytest.mark.parametrize(("query", "folds", "held_out"), [("document_quality", 5, 0), ("document_languages", 3, 1)])
def test_folds_and_bounds_of_scores(spark, texts, query, folds, held_out):
    found = _by_id(getattr(queries, query)(spark, ODD), "held_out", "score")
    assert {i: row[0] for i, row in found.items()} == {i: zlib.crc32(str(i).encode()) % folds == held_out for i in texts}
    assert all(0 <= score <= 1 for _, score in found.values())
