"""Navigator layer documents: the parsed JSON equals the documented layer for each matrix."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from reportlens.functions.layers import layer_json
from reportlens.operators import layers

PLATFORMS = {
    "enterprise": ["Linux", "macOS", "Windows", "Network", "PRE", "Containers", "Office 365", "SaaS",
                   "Google Workspace", "IaaS", "Azure AD"],
    "ics": ["None", "Windows", "Human-Machine Interface", "Control Server", "Data Historian",
            "Field Controller/RTU/PLC/IED", "Input/Output Server", "Safety Instrumented System/Protection Relay",
            "Engineering Workstation"],
    "mobile": ["Android", "iOS"],
}


def expected_layer(name, matrix, ids, color):
    return {
        "name": name,
        "versions": {"attack": "15", "navigator": "4.9.5", "layer": "4.5"},
        "domain": f"{matrix}-attack",
        "description": "",
        "filters": {"platforms": PLATFORMS[matrix]},
        "sorting": 0,
        "layout": {"layout": "side", "aggregateFunction": "average", "showID": False, "showName": True,
                   "showAggregateScores": False, "countUnscored": False, "expandedSubtechniques": "none"},
        "hideDisabled": False,
        "techniques": [{"techniqueID": t, "color": color, "comment": "", "enabled": True, "metadata": [],
                        "links": [], "showSubtechniques": True} for t in ids],
        "gradient": {"colors": ["#ff6666ff", "#ffe766ff", "#8ec843ff"], "minValue": 0, "maxValue": 100},
        "legendItems": [], "metadata": [], "links": [],
        "showTacticRowBackground": False, "tacticRowBackground": "#dddddd",
        "selectTechniquesAcrossTactics": False, "selectSubtechniquesWithParent": False,
        "selectVisibleTechniques": False,
    }


@pytest.mark.parametrize("matrix", ["enterprise", "ics", "mobile"])
@pytest.mark.parametrize("ids", [[], ["T6001"], ["T6001", "T6001.002", "T6010"]])
def test_layer_document(spark, matrix, ids):
    df = spark.createDataFrame([("my layer", matrix, ids)], "name string, matrix string, ids array<string>")
    text = df.select(layer_json(F.col("name"), F.col("matrix"), F.col("ids"), F.lit("#12AB00"))).first()[0]
    doc = json.loads(text)
    assert doc == expected_layer("my layer", matrix, ids, "#12AB00")
    assert list(doc) == list(expected_layer("my layer", matrix, ids, "#12AB00"))


def _tags(spark, rows):
    return spark.createDataFrame(rows, "code string, matrix string, kind string, ord int, term_id string")


def test_report_layers_need_a_technique(spark):
    tags = _tags(spark, [("A", "enterprise", "technique", 3, "T2"), ("A", "enterprise", "technique", 1, "T1"),
                         ("A", "ics", "tactic", 0, "TA1"), ("B", "mobile", "technique", 0, "T9")])
    got = {(r.code, r.matrix): (r.layer_name, r.technique_ids, json.loads(r.layer_json))
           for r in layers.report_layers(tags).collect()}
    assert set(got) == {("A", "enterprise"), ("B", "mobile")}
    assert got[("A", "enterprise")][:2] == ("A-enterprise", ["T1", "T2"])
    assert got[("A", "enterprise")][2] == expected_layer("A-enterprise", "enterprise", ["T1", "T2"], "#FFFF00")


def test_corpus_layer_is_produced_when_empty(spark):
    hits = _tags(spark, [("A", "enterprise", "technique", 0, "T1")]).withColumn("by", F.lit("id"))
    rows = layers.corpus_layer(hits, "mobile").collect()
    assert len(rows) == 1 and rows[0].technique_ids == []
    assert json.loads(rows[0].layer_json) == expected_layer("layer", "mobile", [], "#FFFF00")


def test_request_validation(spark):
    requests = spark.createDataFrame([
        (1, None, None, None, None, None, ["a.txt"]),
        (2, "x", " Mobile", 255, 0, 16, ["a.txt"]),
        (3, "y", "pre", 1, 2, 3, ["a.txt"]),
        (4, "z", "ics", 1, None, 3, ["a.txt"]),
        (5, "w", "ics", 1, 2, 300, ["a.txt"]),
        (6, "v", "ics", None, None, None, []),
    ], "request_id bigint, layer_name string, matrix string, color_r int, color_g int, color_b int, inputs array<string>")
    got = {r.request_id: (r.layer_name, r.matrix, r.domain, r.color, r.error)
           for r in layers.validate_layer_requests(requests).collect()}
    assert got == {1: ("layer", "enterprise", "enterprise-attack", "#FFFF00", None),
                   2: ("x", "mobile", "mobile-attack", "#FF0010", None),
                   3: ("y", "pre", None, None, "bad matrix"),
                   4: ("z", "ics", None, None, "bad color"),
                   5: ("w", "ics", None, None, "bad color"),
                   6: ("v", "ics", None, None, "no inputs")}
