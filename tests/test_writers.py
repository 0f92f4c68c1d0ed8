"""Files that the jobs write, read back, and edge cases of what they read; all documents are made up for these tests."""

import json
import os
import re

from pyspark.sql import functions as F

from reportlens import jobs
from reportlens.functions.html import page_text_of
from reportlens.functions.text import key_is_whole_needle
from reportlens.operators import matching
from reportlens.plans import intake
from reportlens.plans.analyze import write_request_layers
from reportlens.sources.layer_files import read_layer_files, write_layer_files

from conftest import data_dir


def files_below(folder):
    return {os.path.relpath(os.path.join(d, f), folder) for d, _, names in os.walk(folder) for f in names if not f.startswith(".")}


def test_requests_that_share_a_layer_name_keep_their_documents(spark, tmp_path):
    rows = [(1, "layer", '{"a":1}'), (2, "layer", '{"a":2}'), (3, "a/b c", "{}"), (4, "layer", None)]
    written = write_request_layers(spark.createDataFrame(rows, "request_id long, layer_name string, layer_json string"), str(tmp_path))
    assert files_below(tmp_path) == {"1/layer.json", "2/layer.json", "3/a%2Fb c.json"} == {r.file_name for r in written.collect()}
    assert (tmp_path / "2/layer.json").read_text() == '{"a":2}'


def test_each_layer_is_a_file_of_its_name(spark, tmp_path):
    layers = spark.createDataFrame([(f"ZX24-{i}-ics", json.dumps({"name": f"é{i}"})) for i in range(30)], "layer_name string, layer_json string")
    assert write_layer_files(layers, f"file://{tmp_path}").count() == 30
    assert {json.loads((tmp_path / f"ZX24-{i}-ics.json").read_text())["name"] for i in range(30)} == {f"é{i}" for i in range(30)}


def test_page_errors_and_dictionary_are_written(spark, tmp_path):
    errors = jobs.page_extraction_errors(spark, data_dir("sf0.001"), f"{tmp_path}/errors")
    assert errors.count() == spark.read.parquet(f"{tmp_path}/errors").count() > 0
    terms = jobs.build_attack_dictionary(spark, data_dir("sf0.001"), f"{tmp_path}/dictionary")
    assert terms.count() == spark.read.parquet(f"{tmp_path}/dictionary/terms").count() > 0


def test_only_a_whole_json_object_is_a_valid_layer(spark):
    texts = ['{"name": "a"}', ' {"name": "a"} \n', '{"name": "a"} junk', '{"name": "a"}{}', '{}, "x": 1', '{}, "y": {}', "[1]", '"a"', "{", "", None,
             '{"a": 1}}', '{"a": 1}} junk', '{"a": 1}]', '{"a": 1}] [{}', '{}}, {"b": {}', '{"a": {}}, {}']
    rows = read_layer_files(spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "file_name string, json_text string")).collect()
    assert [r.valid for r in sorted(rows, key=lambda r: int(r.file_name))] == [True, True] + [False] * 15


def test_a_needle_ending_in_a_line_break_is_no_bare_word(spark):
    rows = spark.createDataFrame([("Vault\n",), ("Vault",)], "needle string").select("needle", key_is_whole_needle(F.col("needle")).alias("whole"))
    assert {r.needle: r.whole for r in rows.collect()} == {"Vault\n": False, "Vault": True}


def test_jobs_write_what_they_set_aside(spark, tmp_path):
    where = data_dir("odd")
    invalid = jobs.read_stix_objects(spark, where, f"{tmp_path}/invalid").where("not valid").count()
    assert spark.read.parquet(f"{tmp_path}/invalid").count() == invalid > 0
    compendium = jobs.build_compendium(spark, where, f"{tmp_path}/compendium")
    for kind in ("tactic", "technique"):
        lines = spark.read.option("header", True).option("escape", '"').csv(f"{tmp_path}/compendium/compendium_{kind}s.csv")
        assert sorted(map(tuple, lines.collect())) == sorted((r.term_id, r.name) for r in compendium.where(F.col("kind") == kind).collect())
    results = jobs.analyze_reports_to_layer(spark, where, f"{tmp_path}/requests")
    assert len(files_below(tmp_path / "requests/layers")) == results.where("error is null").count()
    unloadable = spark.read.parquet(f"{tmp_path}/requests/unloadable")
    assert unloadable.count() == jobs.classify_sources(spark, where).where("not loadable").count() > 0


def test_requests_take_a_search_mode_and_a_dictionary(spark, tmp_path):
    own = spark.createDataFrame([("enterprise", "technique", 0, "OWN1", "the")], "matrix string, kind string, ord int, term_id string, name string")
    found = {mode: {i for r in jobs.analyze_reports_to_layer(spark, data_dir("odd"), f"{tmp_path}/{mode}", mode, own).collect() for i in r.technique_ids or []}
             for mode in ("id", "name")}
    assert found == {"id": set(), "name": {"OWN1"}}


def test_fixed_part_is_in_every_match():
    cases = {"T6001.002": "T6001", "Vault (Sealed)": "Vault ", "C++ tools": " tools", "ab?cd": "cd", "a|b": "", "(abc)?d": "", "x*": "", "a\\d": "", "Web Shell": "Web Shell"}
    assert {p: matching.fixed_part(p) for p in cases} == cases


def test_regex_matching_equals_a_search_per_pattern(spark):
    needles = ["T6001.002", "Vault (Sealed)", "C+ tools", "ab?cd", "one|two", "x*", "(", "a.c", "Web Shell", "Shell", "[xy]z", ".", "(ab)+", "né"]
    terms = spark.createDataFrame([("ics", "technique", i, n, None) for i, n in enumerate(needles)], "matrix string, kind string, ord int, term_id string, name string")
    texts = ["T6001/002 Vault Sealed", "xT6001.002 Vault (Sealed)", "CCC tools acd abcd", "two Web Shells", "Web Shell yz", "a\nc abab né", "", None, "née a-c"]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "code string, text string")

    def mentioned(needle, text):
        try:
            return re.search(rf"\b(?:{needle})\b", text or "")
        except re.error:
            return None

    want = {(str(i), n) for i, t in enumerate(texts) for n in needles if t is not None and mentioned(n, t)}
    assert {(r.code, r.term_id) for r in matching.match_terms(rows, terms, syntax="regex").collect()} == want


def test_page_text_keeps_the_text_nodes_of_html5():
    cases = {
        "<title>a <b>x</b> &amp; c</title>y": "a <b>x</b> & c|y",
        " <!doctype html> <html> <head> <title>t</title> </head><body>z": " |t| |z",
        "<p>a < b &lt; c</p> d": "a < b < c| d",
        "<p>a\r\nb\rc<!-- x -->d</i>e</p>": "a\nb\nc|de",
        "<pre>\n\na</pre><textarea>\n<p>q</textarea>": "\na|<p>q",
        "  text <i>x</i><script>a < b</script>": "text |x",
    }
    assert {html: page_text_of(html, "|") for html in cases} == cases


def test_regex_matching_takes_dictionaries_in_parts(spark, monkeypatch):
    monkeypatch.setattr(matching, "REGEX_NEEDLES", 7)
    terms = spark.createDataFrame([("ics", "technique", i, f"T{6000 + i}", f"name{i}.x") for i in range(25)],
                                  "matrix string, kind string, ord int, term_id string, name string")
    texts = {"a": "T6003 and name7-x", "b": "T6024 T6003", "c": ""}
    hits = matching.regex_term_hits(spark.createDataFrame(list(texts.items()), "code string, text string"), terms).collect()
    want = {(c, f"T{6000 + i}") for c, t in texts.items() for i in range(25) if re.search(f"T{6000 + i}|name{i}.x", t)}
    assert {(h.code, h.term_id) for h in hits} == want


def test_folder_layers_follow_their_options(spark, tmp_path):
    own = spark.createDataFrame([("X1", "Web Shell"), ("X2", None), ("", "Vault"), (None, "Vault")], "term_id string, name string")
    files = spark.createDataFrame([("in/a.txt", "X1, X2"), ("in/b.txt", "a Web Shell"), ("in/c.txt", "")], "file_path string, content string")
    pages = spark.createDataFrame([("in/a.txt", 1, "X2", None), ("in/d.pdf", 1, None, "locked")],
                                  "file_path string, page_no int, text string, extract_error string")
    reports = intake.folder_reports(files, pages)
    found = {}
    for mode in ("id", "name", "both"):
        result = intake.intake_folder_layers(reports, own, "ics", mode, "#010203")
        found[mode] = {(r.source, r.format): r.technique_ids for r in result.collect()}
    assert found["id"] == {("in/a.txt", "text"): ["X1", "X2"], ("in/b.txt", "text"): [], ("in/c.txt", "text"): [],
                           ("in/a.txt", "pdf"): ["X2"], ("in/d.pdf", "pdf"): None}
    assert found["name"][("in/b.txt", "text")] == ["X1"] == found["both"][("in/b.txt", "text")]
    assert all(found["both"][k] == (None if v is None else sorted({*v, *found["name"][k]})) for k, v in found["id"].items())
    intake.write_folder_layers(result, str(tmp_path))
    assert files_below(tmp_path / "layers") == {"text/in%2Fa.txt.json", "text/in%2Fb.txt.json", "text/in%2Fc.txt.json", "pdf/in%2Fa.txt.json"}
    layer = json.loads((tmp_path / "layers/pdf/in%2Fa.txt.json").read_text())
    assert (layer["name"], layer["domain"], layer["techniques"][0]["color"]) == ("in/a.txt", "ics-attack", "#010203")
    assert [r.error for r in spark.read.parquet(f"{tmp_path}/unreadable").collect()] == ["locked"]
