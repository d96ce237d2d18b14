"""Near duplicates, mixing, token counts, classifier, archives and repeated passages.

All documents and pages here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwright.llm import arc, quality_classifier, simhash
from tripwright.llm.mixing import capped_targets, mix_sources, sainte_lague
from tripwright.llm.substring_dedup import _digest, _judge, remove_repeats
from tripwright.llm.token_counts import MARK, TokenCounter, UnigramVocabulary, count_tokens

SCHEMA = "doc_id long, text string, source string"


def _components(prints, reach):
    ids, parent = sorted(prints), {i: i for i in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in ids:
        for b in ids:
            if a < b and bin(prints[a] ^ prints[b]).count("1") <= reach:
                ra, rb = root(a), root(b)
                parent[max(ra, rb)] = min(ra, rb)
    return {i: root(i) for i in ids}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(400)) for _ in range(6)]
    texts = [b.replace(" ", "  ", k) + " end" * (k % 2) for b in base for k in range(5)] + ["", None, "one", "ONE"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    want = _components({i: simhash.fingerprint(t) for i, t in enumerate(texts)}, 3)
    assert {i: r.component_id for i, r in got.items()} == want
    kept = simhash.drop_near_duplicates(docs).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(want.values()))


def test_shards_stay_small_at_any_size():
    for rows in (0, 10**4, 10**7, 10**10, 10**12):
        slices, lead = simhash._shard_shape(rows, 3)
        assert slices * lead <= 64 and rows / 2 ** (lead * (slices - 3)) <= 2 * 4_096


@pytest.mark.parametrize(("shard_rows", "shard_target"), [(50_000, 4_096), (40, 4_096), (50_000, 2**-10)])
def test_search_links_all_near_fingerprints(spark, monkeypatch, shard_rows, shard_target):
    # The tiny target gives the shards of a table four million times as large.
    monkeypatch.setattr(simhash, "_SHARD_TARGET", shard_target)
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 30, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (30, 20, 2), dtype=np.uint64)
    points = np.unique(np.concatenate([centres, (centres[:, None] ^ flips[..., 0] ^ flips[..., 1]).ravel()]))
    links = simhash.near_links(
        spark.createDataFrame([(int(x),) for x in points.view(np.int64)], "fingerprint long"), shard_rows=shard_rows
    ).collect()
    parent = {int(x): int(x) for x in points.view(np.int64)}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in links:
        assert bin((r.a ^ r.b) & (2**64 - 1)).count("1") <= 3
        parent[root(r.a)] = root(r.b)
    near = np.argwhere(np.bitwise_count(points[:, None] ^ points) <= 3)
    ids = points.view(np.int64).tolist()
    assert all(root(ids[a]) == root(ids[b]) for a, b in near)


def test_apportionment():
    assert sainte_lague([53_000, 24_000, 23_000], 7, [9, 9, 9]).tolist() == [3, 2, 2]
    assert sainte_lague([10, 10], 5, [1, 9]).tolist() == [1, 4]
    assert sainte_lague([0, 0], 3, [5, 5]).tolist() == [0, 0]
    assert capped_targets([10, 45, 45], [8, 1, 1]).tolist() == [30, 35, 35]


def test_mix_reaches_targets_and_repeats(spark):
    rows = [(i, "w " * (i % 40), ["a", "b", None][i % 3]) for i in range(900)] + [(5000, None, "tiny"), (5001, "x y", "tiny")]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, shard_docs=70)
    got = {r.doc_id: r for r in mixed.collect()}
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in got.values())
    for source in ("a", "b", None, "tiny"):
        mine = [r for r in got.values() if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 16 * 6
    again = mix_sources(docs.repartition(13), shard_docs=70).select("doc_id", "taken").collect()
    assert {r.doc_id: r.taken for r in again} == {i: r.taken for i, r in got.items()}
    assert mix_sources(docs.limit(0)).count() == 0


def test_token_counts_match_the_tokenizer(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers

    rng = random.Random(11)
    pieces = {c: -5.0 - i for i, c in enumerate("abcd" + MARK)}
    while len(pieces) < 60:
        pieces["".join(rng.choice("abcd") for _ in range(rng.randint(2, 4)))] = -float(rng.randint(3, 9))
    pieces |= {MARK + p: s - 1 for p, s in list(pieces.items()) if MARK not in p}
    table = [("<unk>", 0.0), *pieces.items(), *[(f"<0x{b:02X}>", 0.0) for b in range(256)]]
    tokenizer = Tokenizer(models.Unigram(table, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    texts = ["".join(rng.choice("abcd  é\n") for _ in range(rng.randint(1, 60))) for _ in range(300)]
    counter = TokenCounter(UnigramVocabulary(pieces))
    assert [counter.count(t) for t in texts] == [len(tokenizer.encode(t).ids) for t in texts]
    docs = spark.createDataFrame([(1, "ab", ""), (2, None, ""), (3, "", "")], SCHEMA)
    assert {r.doc_id: r.n_tokens > 0 for r in count_tokens(docs, UnigramVocabulary(pieces)).collect()} == {1: True, 2: False, 3: False}


def test_quality_on_held_out_documents(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality_classifier.train(docs, labels.where(~held))
    scored = quality_classifier.score(docs, model)
    assert scored.count() == docs.count() and scored.where("score < 0 OR score > 1 OR score IS NULL").isEmpty()
    rows = scored.join(labels.where(held), "doc_id").collect()
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in rows]) >= 0.9


def test_archives_round_trip(spark):
    html = "<p>" + "same page " * 20
    pages = [("http://a.example/", html.encode()), ("http://b.example/x y", b"\xff\xfe raw"), ("http://c.example/", html.encode()), ("http://d.example/", b"")]
    folder = tempfile.mkdtemp(prefix="tripwright-arc-")
    for version in (1, 2):
        extra = b" 200 - - 0 f" if version == 2 else b""
        block = f"{version} 0 test\nfields\n".encode()
        out = b"filedesc://f 0.0.0.0 20010101000000 text/plain" + extra + b" %d\n%b\n" % (len(block), block)
        for k, (url, body) in enumerate(pages):
            body = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n" + body
            out += url.encode() + b" 192.0.2.1 2001010100%02d%02d text/html" % (version, k) + extra + b" %d\n%b\n" % (len(body), body)
        with open(os.path.join(folder, f"v{version}.arc.gz"), "wb") as file:
            file.write(gzip.compress(out))
    target = f"{folder}/warc"
    arc.convert_to_warc(arc.read_arc(spark, f"{folder}/*.gz"), target)
    back = {(r.url, r.date): r for r in arc.read_warc(spark, target).collect()}
    assert len(back) == 8
    first = back["http://a.example/", "2001-01-01T00:01:00Z"]
    for version in (1, 2):
        for k, (url, body) in enumerate(pages):
            r = back[url, f"2001-01-01T00:{version:02d}:{k:02d}Z"]
            assert r.payload_digest == hashlib.sha256(body).hexdigest()
            if len(body) < 100 or r.record_id == first.record_id:
                assert (r.record_type, bytes(r.payload)) == ("response", body)
            else:
                assert (r.record_type, r.refers_to, r.payload) == ("revisit", first.record_id, None)


def test_a_cut_archive_is_an_error():
    with pytest.raises(ValueError, match="declares 99 bytes"):
        list(arc.parse_arc(b"http://a.example/ 192.0.2.1 20010101000000 text/html 99\nshort"))


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(8)
    pool = [[f"w{rng.randint(0, 400)}" for _ in range(rng.randint(15, 60))] for _ in range(12)]
    texts = [" \n".join(" ".join(rng.choice(pool)) for _ in range(rng.randint(0, 5))) for _ in range(60)]
    texts += [None, "", "x " * 100, texts[0], " ".join(pool[3][:20])]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA).repartition(7)
    got, seen = {r.doc_id: r for r in remove_repeats(docs).collect()}, set()
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words), len(gone), kept)


def test_repeated_passages_in_rows_that_share_or_lack_an_id(spark):
    first, second = (" ".join(f"{c}{i}" for i in range(30)) for c in "pq")
    own = [" ".join(f"{c}{i}" for i in range(30)) for c in "abc"]
    # Rows of one ID repeat different passages at different places.
    rows = [(1, first), (1, second), (2, f"{first} {own[0]}"), (2, f"{own[1]} {second}"), (None, first), (None, f"{own[2]} {second}")]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], SCHEMA).repartition(5)
    got = sorted((r.doc_id or 0, r.n_removed, r.kept) for r in remove_repeats(docs).collect())
    assert got == sorted([(1, 0, first), (1, 0, second), (2, 30, own[0]), (2, 30, own[1]), (0, 30, ""), (0, 30, own[2])])


def test_no_words_go_unless_they_equal_their_source():
    here = [f"w{i}".encode() for i in range(50)]
    source = [*here[:25], b"other", *here[26:]]
    assert _judge(here, 20, [(0, 31, _digest(source, 0, 50))]) == (0, b" ".join(here))
    assert _judge(here, 20, [(0, 6, _digest(source, 0, 25))]) == (25, b" ".join(here[25:]))
