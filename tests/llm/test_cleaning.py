"""Quality rules, secrets, licences, personal data and benchmark items, against plain Python on rows made here."""

import math
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reportlens.llm import decontamination, licenses, personal_data, quality, secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LINE = "the quick brown fox jumps over the lazy dog near a quiet river bank"
# Credentials and personal data below are made up for these tests.
TEXTS = [
    None, "", " \n\t", "one", LINE, f"{LINE}\n{LINE}\n\n{LINE} again", " ".join(f"w{i}" for i in range(30)),
    "a b c d e f g h " * 3 + "x", "### | & é ünï \x1c  x", "word " * 5000,
    "password = 'hunter2hunter2' token: abc secret=token=abcdefgh1 é AKIAABCDEFGHIJKL " + "0123456789abcdef" * 3,
    "key q8Zk3LmP0xYt7RwB2nVcD5 and 123e4567-e89b-12d3-a456-426614174000 and averyveryverylongordinaryword",
    "write to jane.doe@mail.example.org or +1 (555) 010-0199, from 10.0.0.255, not 10.0.0.256, card 4111 1111 1111 1111.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept", 1) for i, t in enumerate(TEXTS)] + [(4, LINE, "kept", 1), (None, LINE, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, size int")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(6, 1, 0), (4, 1, None), (5, None, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")


def counted(text):
    found = WORD.findall(text or "")
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered |= set(range(i, i + 8))
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
            len(found) < 20 or 100 * len(covered) > 30 * len(found))


def test_quality_counts(docs, labels):
    rows = quality.quality_rules(docs, labels).collect()
    assert len(rows) == docs.count() and {r.start for r in rows} == {"kept", None}
    for r in rows:
        assert tuple(r.quality)[:6] == counted(r.text)
        assert not (r.quality.kept and r.quality.base_failed)


def test_every_trusted_document_counts(spark):
    docs = spark.range(12000).selectExpr("id AS doc_id", "if(id < 6000, 'good', 'other') AS text")
    marks = spark.range(6000).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    # Half of all words are trusted ones; PRIOR more of the corpus' distribution smooth their share.
    assert max(quality.likeness_weights(docs, marks)) == pytest.approx(math.log((6000 + quality.PRIOR / 2) / (6000 + quality.PRIOR) / 0.5))


def test_likeness_of_a_long_text_takes_linear_time(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(400_000)), lambda i: i.cast("string")), " ").alias("text"))
    marks = spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int")
    started = time.monotonic()
    quality.likeness_weights(docs, marks)
    assert time.monotonic() - started < 30


def test_quality_rejects_unlike_trusted(spark):
    good = [(i, " ".join(f"plain{(i * 7 + j) % 50}" for j in range(50))) for i in range(40)]
    bad = [(100 + i, " ".join(f"zz{(i * 7 + j) % 50}|" for j in range(50))) for i in range(10)]
    marks = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    judged = quality.quality_rules(spark.createDataFrame(good + bad, "doc_id long, text string"), marks).select("doc_id", "quality.kept").collect()
    assert {r.doc_id for r in judged if r.kept} == set(range(40))


@pytest.mark.parametrize("size", [400, 4000])
def test_quality_verdict_holds_at_any_corpus_size(spark, size):
    draw = np.random.default_rng(size)

    def text(bad):  # made-up words; in bad documents, most have symbols added as if by a broken extraction
        return " ".join(f"w{int(x)}" + "&&&" * bool(bad and draw.random() < 0.7) for x in 2000 ** draw.random(120))

    bad = {i for i in range(size) if i % 8 == 0}
    docs = spark.createDataFrame([(i, text(i in bad)) for i in range(size)], "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(i not in bad), 0) for i in range(size) if i % 5], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.quality_rules(docs, marks).where("quality.kept").select("doc_id").collect()}
    held_out = set(range(0, size, 5))
    assert len(held_out - bad - kept) <= 0.02 * len(held_out) and len(held_out & bad & kept) <= 0.02 * len(held_out)


def test_secrets(docs):
    forms = [(k, re.compile(p.replace("(?i)", ""), re.I | re.A if k == "assign" else 0), g, n) for k, p, g, n in secrets.FORMS]
    for r in secrets.find_secrets(docs).collect():
        want = sorted((m.start(), rank, kind, m.end()) for rank, (kind, p, g, n) in enumerate(forms) for m in p.finditer(r.text or "") if len(m[g]) >= n)
        assert [tuple(s)[:4] for s in r.secrets if s.kind != "entropy"] == want
        assert all(r.text[s.start : s.stop] == s.value for s in r.secrets)
        random = [s.value for s in r.secrets if s.kind == "entropy"]
        assert random == (["q8Zk3LmP0xYt7RwB2nVcD5"] if r.text and "q8Zk" in r.text else [])


def test_sliding_entropy_equals_each_window(spark):
    values = ["a" * 20, "ab" * 15, "abcdefghijklmnopqrst" + "a" * 30, "aaab" * 4 + "q8Zk3LmP0x"]
    got = spark.createDataFrame([(v,) for v in values], "v string").select("v", secrets.highest_entropy(F.col("v")).alias("h")).collect()
    for v, h in got:
        assert h == pytest.approx(max(math.log2(20) - sum(c * math.log2(c) for c in Counter(v[i : i + 20]).values()) / 20 for i in range(len(v) - 19)), abs=1e-9)


MIT = dict(licenses.LICENSE_TEXTS)["MIT"]


def test_license_notices(spark):
    rows = [
        (1, "text\nLicensed under the Apache License, Version 2.0!\nmore"), (2, "RELEASED UNDER THE MIT LICENSE"), (3, None), (4, ""), (5, LINE),
        (6, "This work is licensed under the GNU General Public License, version 3."), (7, "we license the works under this version of the public"),
        (8, "Copyright 2024 Jane Doe. Licensed under the MIT License."), (9, f"{LINE} {MIT} {LINE}"), (None, "Licensed under the Apache\nLicense, Version\n2.0"),
        (10, MIT.replace("hereby", "").replace("Software", "Program") + f" {LINE} Licensed under CC BY 4.0."), (2, "RELEASED UNDER THE MIT LICENSE")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    got = {(r.doc_id, r.start, r.license): r for r in licenses.license_notices(docs).collect()}
    assert set(got) - {k for k in got if k[0] == 10} == {
        (1, 1, "Apache-2.0"), (2, 0, "MIT"), (6, 0, "GPL-3.0"), (8, 4, "MIT"), (9, 14, "MIT"), (None, 0, "Apache-2.0")}
    assert all(r.similarity == 1 for k, r in got.items() if k[0] != 10)
    assert sorted(k[2] for k in got if k[0] == 10) == ["CC-BY-4.0", "MIT"]
    assert licenses.license_notices(docs.limit(0)).count() == 0


def test_licenses_equal_a_comparison_of_every_window(spark):
    draw, known = np.random.default_rng(9), licenses.ONE_LINE_NOTICES[::4] + licenses.LICENSE_TEXTS[::3]
    rows = []
    for i in range(60):
        words = re.findall(r"[a-z0-9]+", known[i % len(known)][1].lower())
        rate = draw.choice([0, 0.02, 0.05, 0.2])
        words = [w for w in words if draw.random() > rate / 2]
        words = [w if draw.random() > rate else "other" for w in words]
        rows.append((i, " ".join([*(f"w{x}" for x in draw.integers(0, 99, draw.integers(0, 30))), *words, *(f"w{x}" for x in draw.integers(0, 99, draw.integers(0, 30)))])))
    got = {r.doc_id: r for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string"), known).orderBy("similarity").collect()}
    for i, text in rows:
        pairs, best = licenses.bigrams(text), (0, 0, 0, "")
        for name, template in known:
            own = licenses.bigrams(template)
            for at in range(max(1, len(pairs) - len(own) + 1)):
                window = set(pairs[at : at + len(own)])
                best = max(best, (2 * len(window & set(own)) / (len(window) + len(set(own))), len(own), -at, name))
        if best[0] < 0.75:
            assert i not in got
        elif best[0] >= 0.8 or i in got:  # words left out can put a window next to the best one
            assert got[i].license == best[3] and best[0] - 0.05 <= got[i].similarity <= best[0]


def test_no_similar_window_lacks_every_anchor():
    draw = np.random.default_rng(8)
    for _, text in licenses.ONE_LINE_NOTICES + licenses.LICENSE_TEXTS:
        known = licenses.bigrams(text)
        chosen = {b for b, _ in licenses.anchors(known, 0.75)}
        for _ in range(60):  # windows over texts with words changed, left out or cut off
            words = [w for w in re.findall(r"[a-z0-9]+", text.lower()) if draw.random() > 0.05]
            words = [w if draw.random() > 0.15 else "x" for w in words][: draw.integers(2, len(words) + 1)]
            own = set(licenses.bigrams(" ".join(words)))
            if 2 * len(own & set(known)) / (len(own) + len(set(known))) >= 0.75:
                assert own & chosen


def test_benchmark_leaks(spark):
    draw = np.random.default_rng(5)
    words = lambda n: [f"w{x}" for x in draw.integers(0, 3000, n)]
    items = {i: words(60) for i in range(12)}
    changed = [*items[3][:30], "other", *items[3][31:]]
    texts = {0: words(300), 1: words(40) + items[1] + words(40), 2: items[2][:25] + words(100), 3: words(5) + changed, 4: [w.upper() + "," for w in items[4]] + items[5]}
    docs = spark.createDataFrame([(i, " ".join(t), 1) for i, t in texts.items()] + [(9, None, 1), (None, " ".join(items[1]), 1), (1, " ".join(texts[1]), 1)], "doc_id long, text string, item long")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(50, "too short"), (51, None), (None, "x")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert set(got) == {(1, 1), (3, 3), (4, 4), (4, 5)}
    assert (got[1, 1].start, got[1, 1].n_words, got[1, 1].similarity) == (40, 60, 1.0)
    assert got[3, 3].similarity == pytest.approx(51 / 61)
    assert decontamination.benchmark_leaks(docs.limit(0), bench).count() == decontamination.benchmark_leaks(docs, bench.limit(0)).count() == 0


def test_every_edited_benchmark_item_is_found(spark):
    draw = np.random.default_rng(11)
    items = [[f"w{x}" for x in draw.integers(0, 100000, 50)] for _ in range(600)]
    edited = [[*item[:25], "other", *item[26:]] for item in items]  # shares 41 of 51 shingles
    docs, bench = (spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], f"{name} long, text string") for name, texts in (("doc_id", edited), ("item_id", items)))
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert got == {(i, i) for i in range(600)}


def test_personal_data_forms(docs):
    blank = personal_data.fit_tagger([])
    blank.w["bias"][0] = 50  # finds nothing: the exact forms stand alone
    rows = personal_data.find_personal_data(docs, blank).collect()
    spans = {r.doc_id: [(s.kind, r.text[s.start : s.stop]) for s in r.personal] for r in rows}
    assert spans[12] == [("email", "jane.doe@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0199")]
    assert not any(spans[i] for i in range(10)) and len(rows) == docs.count()
    text = personal_data.find_personal_data(docs.where("doc_id = 12"), blank).select(personal_data.masked(F.col("text"), F.col("personal"))).first()[0]
    assert text == "write to [EMAIL] or [PHONE], from [IP], not 10.0.0.256, card [CARD]."


def test_exact_forms_equal_their_patterns():
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    draw = np.random.default_rng(6)
    for letters in ("a@.b", "12.3 ", "1234 -+().", "a@b.c1%é"):
        for _ in range(3000):
            text = "".join(draw.choice(list(letters), draw.integers(0, 40)))
            want = [(k, m.start(), m.end()) for k, form in forms.items() for m in re.finditer(form, text) if personal_data.passes(k, m[0])]
            assert personal_data.exact_spans(text) == want


def test_long_runs_take_seconds(spark):
    draw, start = np.random.default_rng(4), time.time()
    for text in ("7" * 10**6, "a" * 10**6 + "@", "a@" * 10**6, "1.2." * 10**5 + "x"):
        personal_data.exact_spans(text)
        list(personal_data.stretches(text))
    assert time.time() - start < 15
    key = "".join(draw.choice(list("ABCDEFGHIJKLMNOPabcdefghijklmnop0123456789+/"), 200_000))
    found = secrets.find_secrets(spark.createDataFrame([(key,)], "text string")).first().secrets
    assert [(s.start, s.stop) for s in found] == [(0, len(key))] and time.time() - start < 60


def test_tagger_adds_loosely_written_data_only(spark):
    draw = np.random.default_rng(12)
    words = "please call or write to the office about this order when you can".split()

    def digits(n):
        return "".join(map(str, draw.integers(0, 10, n)))

    def card(valid=True):  # made-up numbers
        body = digits(15)
        return next(body + str(d) for d in range(10) if personal_data.luhn(body + str(d)) == valid)

    def text(value):
        return " ".join([*draw.choice(words, 6), value, *draw.choice(words, 6)])

    def grouped(number, mark):
        return mark.join(number[i : i + 4] for i in range(0, 16, 4))

    strict = [lambda: f"+{digits(2)} {digits(3)} {digits(6)}", lambda: grouped(card(), " "), lambda: f"{draw.choice(words)}@mail{digits(2)}.example.org",
              lambda: ".".join(map(str, draw.integers(0, 256, 4)))]
    decoys = [lambda: grouped(card(False), " "), lambda: f"no{digits(9)}", lambda: f"2024-0{digits(1)}-1{digits(1)}", lambda: f"{digits(3)}.{digits(2)} EUR", lambda: grouped(card(False), ".")]
    loose = [lambda: f"{digits(2)} {digits(3)} {digits(6)}", lambda: grouped(card(), "."), lambda: f"{draw.choice(words)} @ mail{digits(2)}.example.org"]
    corpus = spark.createDataFrame([(text(make()),) for make in strict + decoys for _ in range(150)], "text string")
    tagger = personal_data.learn_from(corpus)
    held_out = [(make(), i < len(loose)) for i, make in enumerate(loose + decoys) for _ in range(60)]
    found = personal_data.tagged_spans(tagger, [text(value) for value, _ in held_out])
    right = sum(bool(spans) for spans, (_, personal) in zip(found, held_out, strict=True) if personal)
    wrong = sum(bool(spans) for spans, (_, personal) in zip(found, held_out, strict=True) if not personal)
    print(f"precision {right / max(1, right + wrong):.3f}, recall {right / (60 * len(loose)):.3f}")
    assert right >= 0.8 * 60 * len(loose) and right >= 0.95 * (right + wrong)


def test_tagger_learns_spans_and_windows_agree():
    draw = np.random.default_rng(3)

    def example():  # made-up telephone numbers and reference numbers among words
        words = [["call", "near", "the", "river"][i] for i in draw.integers(0, 4, 12)]
        number = "".join(map(str, draw.integers(0, 10, 9)))
        words[6] = f"+{number}" if draw.random() < 0.5 else f"no{number}"
        text = " ".join(words)[:64]
        labels = np.zeros(len(text), np.int64)
        if "+" in text:
            labels[text.index("+") : text.index("+") + 10] = 4
        return text, labels

    tagger = personal_data.fit_tagger([example() for _ in range(300)])
    held_out = [example() for _ in range(100)]
    found = tagger.label([personal_data.codes(t) for t, _ in held_out])
    assert np.mean([(a == b).all() for a, (_, b) in zip(found, held_out, strict=True)]) > 0.9
    long = "call the river " * 20 + "+123456789 " + "near the river " * 20
    labels = tagger.label([personal_data.codes(long)])[0]
    assert long[np.flatnonzero(labels)[0] : np.flatnonzero(labels)[-1] + 1].strip() == "+123456789"
