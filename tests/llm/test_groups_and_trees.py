"""Fingerprint groups, spelling variants and conversation trees, against brute force on rows made here."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reportlens.llm import conversation_tree, fingerprints, spelling

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n", "one", "ONE", "one two", "É é", "x " * 3000]


def test_fingerprint_is_the_majority_of_the_shingle_hashes():
    for text in [*ODD, "a b c d a b c", "A\tb\x0bC d\xa0e"]:
        found = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert fingerprints.fingerprint(fingerprints.shingle_hashes(text, 3)) % 2**64 == want


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 6, 7])
def test_close_pairs_are_all_pairs_within_the_radius(radius):
    draw = random.Random(radius)
    bases = [draw.getrandbits(64) for _ in range(30)]
    prints = [draw.choice(bases) ^ sum(1 << draw.randrange(64) for _ in range(draw.randrange(6))) & (2**64 - 1) for _ in range(700)]
    prints = np.array([*prints, 0, 2**64 - 1], np.uint64)
    got = {(int(a), int(b)) for i, j in fingerprints.close_pairs(prints, radius) for a, b in zip(i, j, strict=True)}
    far = np.bitwise_count(prints[:, None] ^ prints)
    assert got == {(int(a), int(b)) for a, b in zip(*np.nonzero(np.triu(far <= radius, 1)), strict=True)}


def test_fingerprint_links_join_what_is_close(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "CELL", 40)  # long lists are cut into blocks
    draw = random.Random(2)
    bases = [draw.getrandbits(60) for _ in range(8)]
    prints = list({draw.choice(bases) ^ (1 << draw.randrange(60)) ^ (1 << draw.randrange(60)) for _ in range(600)})
    classes = spark.createDataFrame(list(enumerate(prints)), "class_id long, fingerprint long")
    label = np.arange(len(prints))
    links = fingerprints.fingerprint_links(classes, 3).collect()
    label = fingerprints.joined(label, np.array([r.a for r in links]), np.array([r.b for r in links]))
    i, j = np.nonzero(np.bitwise_count(np.array(prints, np.uint64)[:, None] ^ np.array(prints, np.uint64)) <= 3)
    assert (label == fingerprints.joined(np.arange(len(prints)), i, j)).all() and len(set(label)) < len(prints)


def test_fingerprint_groups_of_odd_rows(spark):
    long = [f"w{i}" for i in range(400)]
    rows = [*enumerate(ODD), (20, " ".join(long)), (21, " ".join([*long[:399], "new"])), (22, " ".join(reversed(long))), (None, "one"), (30, "one"), (30, " ".join(long))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = fingerprints.fingerprint_groups(docs, 3).collect()
    group = defaultdict(set)
    for r in got:
        group[r.doc_id].add(r.component_id)
    assert len(got) == len(rows) and group[None] == {None}
    assert group[0] == group[1] == group[2] == {0} and group[22] == {22}
    assert group[3] == group[4] == group[30] == group[20] == group[21] == {3}  # both texts of document 30 link their groups
    assert fingerprints.fingerprint_groups(docs.limit(0)).count() == 0


def variants(texts):
    count = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")))
    words = {w: n for w, n in count.items() if n >= 3 and len(w) >= 5}

    def one_edit(a, b):
        if len(a) > len(b):
            a, b = b, a
        return a != b and len(b) - len(a) < 2 and any(a[:i] + a[i + (len(a) == len(b)) :] == b[:i] + b[i + 1 :] for i in range(len(b)))

    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 2 * words[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_spelling_variants(spark):
    draw = random.Random(3)
    words = ["aaaaa", "ababab", "abcabcabc", "straße", "ÉCOLE", "letters", "z" * 3000]
    for _ in range(400):
        word = list(draw.choice(words[-60:] if len(words) > 60 else words))
        at = draw.randrange(len(word))
        word[at : at + draw.randrange(2)] = draw.choices("abcé", k=draw.randrange(2))
        words.append("".join(word))
    texts = [None, "", "1 2", *(" ".join([w] * draw.choice((1, 3, 4, 9, 20))) for w in words)]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    want = variants(texts)
    assert {r[0]: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()} == want
    assert sum(bool(w[0]) for w in want.values()) > 50 and any(w[0] != w[1] for w in want.values() if w[0])
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_subtree_totals(spark):
    draw = random.Random(4)
    parent = {0: None, 500: None} | {i: i - 1 if i % 90 else draw.randrange(i) for i in range(1, 400)} | {i: 500 for i in range(501, 540)}
    tree = spark.createDataFrame([(i, p, 1, i) for i, p in parent.items()], "node long, parent long, size long, sum long")
    want = {i: [1, i] for i in parent}
    for i in sorted(parent, reverse=True):
        if parent[i] is not None:
            want[parent[i]] = [a + b for a, b in zip(want[parent[i]], want[i], strict=True)]
    assert {r.node: [r.size, r.sum] for r in conversation_tree.subtree_totals(tree, ["size", "sum"]).collect()} == want


def tree_of(turns, others):
    talks = {c: [] for c in others}
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in talks.items()}
    members = defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[talks[c][:d]].append(c)
    out, leaves, saves, children = {}, Counter(), Counter(), Counter(p[:-1] for p in members if p)
    for p, who in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saves[p[:d]] += (len(who) - 1) * len(p[-1][1].encode()) if p else 0
    for p, who in members.items():
        ends = ",".join(str(c) for c in who if talks[c] == p)
        out[who[0], len(p)] = (members[p[:-1]][0] if p else None, len(who), children[p], leaves[p], saves[p], hashlib.sha256(ends.encode()).hexdigest())
    return out


def test_prefix_tree(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "SEGMENT_BITS", 2)  # long conversations are taken by segments
    monkeypatch.setattr(conversation_tree, "ID_BITS", 3)
    draw = random.Random(5)
    turns = [(None, 0, "user", "lost")]  # made-up chat turns
    for c in range(-5, 60):
        turns += [(c, t, draw.choice(["user", "user", None]), draw.choice(["hé", "hé", "hé", "", None, "yes"])) for t in range(draw.randrange(1, 12))]
    turns += [(70, t, "user", "hé") for t in range(50)] + [(71, t, "user", "hé") for t in range(0, 400, 9)] + [(72, None, "user", "hé"), (72, 0, "user", "a"), (72, 0, "user", "a")]
    rows = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, depth int")
    others = spark.createDataFrame([(3,), (80,), (81,), (None,)], "conv_id long")
    for more, ids in ((others, [80, 81]), (None, [])):
        got = conversation_tree.summarized_tree(rows, more)
        assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == tree_of(turns, ids)
    assert conversation_tree.summarized_tree(rows.where(F.lit(False))).count() == 0
