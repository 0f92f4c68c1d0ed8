"""Duplicates, repeated passages, archives, token files and packing, against brute force and round trips on rows made here."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reportlens.llm import near_duplicates, packing, repeated_passages, token_files, tokens, web_archive
from reportlens.session import new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n", "one", "ONE", "one two", "x " * 6000]


def shingle_set(text, k):
    found = WORD.findall((text or "").lower())
    return {tuple(found[i : i + k]) for i in range(max(1, len(found) - k + 1))} if found else set()


def groups(rows, k, percent):
    sets, parent = [(i, shingle_set(t, k)) for i, t in rows], {i: i for i, _ in rows}

    def top(x):
        return x if parent[x] == x else top(parent[x])

    for i, a in sets:
        for j, b in sets:
            if a and j < i and 100 * len(a & b) >= percent * len(a | b):
                parent[max(top(i), top(j))] = min(top(i), top(j))
    return {i: top(i) for i, _ in rows}


@pytest.mark.parametrize(("k", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates(spark, monkeypatch, k, percent):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 20)  # long lists are cut into blocks
    draw = random.Random(k)
    bases = [[f"w{draw.randrange(400)}" for _ in range(n)] for n in (12, 60, 60, 200)]
    rows = list(enumerate(ODD + ODD))
    for i in range(len(rows), 300):
        base = list(draw.choice(bases))
        for _ in range(draw.choice((0, 0, 1, 2, 3, 6))):
            base[draw.randrange(len(base))] = f"new{draw.randrange(10**6)}"
        rows.append((i, " ".join(base)))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, size int")
    got, want = near_duplicates.near_duplicate_groups(docs, k, percent).collect(), groups(rows, k, percent)
    assert {r.doc_id: r.component_id for r in got} == want and len(got) == len(rows)
    assert all(r.n_shingles == len(shingle_set(rows[r.doc_id][1], k)) and r.kept == (r.component_id == r.doc_id) for r in got)
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def without_repeats(rows, window):
    first = {}
    for i, text in rows:
        found = WORD.findall(text or "")
        for at in range(len(found) - window + 1):
            first.setdefault(tuple(found[at : at + window]), i)
    for i, text in rows:
        found = WORD.findall(text or "")
        gone = {at + k for at in range(len(found) - window + 1) if first[tuple(found[at : at + window])] < i for k in range(window)}
        yield i, (len(found), len(gone), hashlib.sha256(" ".join(w for k, w in enumerate(found) if k not in gone).encode()).hexdigest())


def test_repeated_passages(spark):
    draw = random.Random(1)
    passages = [[draw.choice("abcdefg") for _ in range(60)] for _ in range(4)] + [["x"] * 80, ["p", "q"] * 50, ["p", "q", "r"] * 40]  # periodic ones too
    rows = list(enumerate(ODD + ODD))
    for i in range(len(rows), 200):
        words = []
        for _ in range(draw.randint(0, 4)):
            passage = draw.choice(passages)
            start = draw.randint(0, 15)
            words += [draw.choice("abcdefghijk") for _ in range(draw.randint(0, 9))] + passage[start : draw.randint(start, len(passage))]
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, mark string")
    got = {r.doc_id: r for r in repeated_passages.repeated_passages(docs).collect()}
    for i, want in without_repeats(rows, 50):
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == want
        assert sum(s.stop - s.start for s in got[i].removed) == want[1]
    assert repeated_passages.repeated_passages(docs.limit(0)).count() == 0


def test_web_archive_round_trip(spark):
    long = "é" * 600
    pages = [(1, "http://a/1", long), (2, "http://a/\r\n2", long), (3, None, long), (4, "http://a/4", "short"), (5, "http://a/5", "short"), (-6, "u", None), (7, "u", "\r\n\r\n"), (None, "n", long)]
    index = web_archive.write_archives(spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, offset long"), new_work_dir(spark, "test"))
    got = {r.page_id: r for r in web_archive.read_records(index, with_html=True).collect()}
    assert len(got) == len(pages)
    for page_id, url, html in pages:
        data, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to, r.html) == (("revisit", 3, None) if page_id in (1, 2) else ("response", None, html or ""))
        assert r.url == (url and url.replace("\r\n", "%0D%0A"))
    assert [r.page_id for r in web_archive.read_records(index.where("page_id = 4")).collect()] == [4]


TOKEN_TEXTS = [*ODD, "a<|endoftext|> b", "Σας ΣΑΣ\x1cb́ ́x\ńe", "don't 's 'll\t'd 12 345\r\nx\x0b\x85y\xa0z　w", "한글 각", "ß×÷ Ab,.' x_y É,&&", "ther.&&& x|y THE!!"]


@pytest.fixture(scope="module")
def encoded(spark):
    content = tokens.tokenizer_json()
    plain = Tokenizer.from_str(content)
    rows = list(enumerate(TOKEN_TEXTS * 3))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, tokens int").repartition(3)
    return content, docs, {i: plain.encode(t or "", add_special_tokens=False).ids for i, t in rows}


def test_token_files(spark, encoded):
    content, docs, want = encoded
    path = new_work_dir(spark, "test")
    token_files.write_token_files(docs, path, content, end_id=1)
    start = 0
    for r in sorted(token_files.token_positions(spark, path).collect()):
        ids = np.array([*want[r.doc_id], 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    some = token_files.read_tokens(spark, path, 3, 5).collect()
    assert {r.doc_id: r.tokens for r in some} == {i: [*want[i], 1] for i in (3, 4, 5)}


def test_packing(encoded):
    content, docs, want = encoded
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, content, end_id=2, size=256).collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, ids in want.items():
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in pieces) == np.array([*ids, 2], "<u4").tobytes()
        assert {r.doc_tokens for r in pieces} == {len(ids) + 1}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        total = sum(r.length for r in pieces)
        assert total <= 256 and total & (total - 1) == 0


def test_sum_of_squares_choice():
    packer = packing.Packer(10, 0)
    packer.count[[3, 6, 7]] = [1, 4, 1]
    assert packer.level_for(3) == 6  # 16 + 1 + 1 becomes 9 + 1 + 1 + 1
    packer.count[6] = 1
    assert packer.level_for(3) == 7  # 1 + 1 + 1 becomes 1 + 1, as this one is full
    assert packing.Packer(10, 0).level_for(4) == 0
