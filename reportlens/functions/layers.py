"""Navigator layer documents, built as Spark structs and serialised with ``to_json``.

The values below must match what matrix viewers expect of a layer file: the
fixed versions and settings of the document, the gradient, and each matrix's
domain and platform list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Document versions written into every layer: ATT&CK data, navigator, layer format.
VERSIONS = {"attack": "15", "navigator": "4.9.5", "layer": "4.5"}
# Gradient colours of a layer (low, middle, high), and its value range.
GRADIENT_COLORS = ["#ff6666ff", "#ffe766ff", "#8ec843ff"]
GRADIENT_MIN, GRADIENT_MAX = 0, 100
TACTIC_ROW_BACKGROUND = "#dddddd"
DEFAULT_COLOR = "#FFFF00"
DEFAULT_LAYER_NAME = "layer"

# Platform filter of each matrix's layers, in the viewer's order.
PLATFORMS = {
    "enterprise": ["Linux", "macOS", "Windows", "Network", "PRE", "Containers", "Office 365", "SaaS",
                   "Google Workspace", "IaaS", "Azure AD"],
    "ics": ["None", "Windows", "Human-Machine Interface", "Control Server", "Data Historian",
            "Field Controller/RTU/PLC/IED", "Input/Output Server",
            "Safety Instrumented System/Protection Relay", "Engineering Workstation"],
    "mobile": ["Android", "iOS"],
}

def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast(T.ArrayType(T.StringType()))


def platforms_of(matrix: Column) -> Column:
    """Platform list of a matrix; null for anything else."""
    expr = None
    for m, names in PLATFORMS.items():
        arr = F.array(*[F.lit(n) for n in names])
        expr = F.when(matrix == m, arr) if expr is None else expr.when(matrix == m, arr)
    return expr


def domain_of(matrix: Column) -> Column:
    return F.concat(matrix, F.lit("-attack"))


def hex_color(r: Column, g: Column, b: Column) -> Column:
    """``#RRGGBB`` in upper case; ``#FFFF00`` when all three are null; null when invalid."""
    parts = [r, g, b]
    all_null = r.isNull() & g.isNull() & b.isNull()
    valid = None
    for p in parts:
        ok = p.isNotNull() & (p >= 0) & (p <= 255)
        valid = ok if valid is None else valid & ok
    return (F.when(all_null, F.lit(DEFAULT_COLOR))
            .when(valid, F.upper(F.format_string("#%02x%02x%02x", r, g, b))))


def color_error(r: Column, g: Column, b: Column) -> Column:
    """True when a colour is given partly, or a component lies outside 0..255."""
    all_null = r.isNull() & g.isNull() & b.isNull()
    bad = None
    for p in (r, g, b):
        x = p.isNull() | (p < 0) | (p > 255)
        bad = x if bad is None else bad | x
    return ~all_null & bad


def layer_struct(name: Column, matrix: Column, technique_ids: Column, color: Column, scores: Column | None = None) -> Column:
    """The layer document as a struct, fields in the order viewers write them.

    ``scores`` has a number for each technique; the gradient then ends at the greatest.
    """
    def technique(tid: Column, *score: Column) -> Column:
        return F.struct(
            tid.alias("techniqueID"), color.alias("color"), F.lit("").alias("comment"),
            F.lit(True).alias("enabled"), empty_strings().alias("metadata"), empty_strings().alias("links"),
            F.lit(True).alias("showSubtechniques"), *score,
        )

    if scores is None:
        techniques, greatest = F.transform(technique_ids, lambda tid: technique(tid)), F.lit(GRADIENT_MAX)
    else:
        techniques = F.zip_with(technique_ids, scores, lambda tid, score: technique(tid, score.alias("score")))
        greatest = F.coalesce(F.array_max(scores), F.lit(GRADIENT_MAX))

    return F.struct(
        name.alias("name"),
        F.struct(*[F.lit(v).alias(k) for k, v in VERSIONS.items()]).alias("versions"),
        domain_of(matrix).alias("domain"),
        F.lit("").alias("description"),
        F.struct(platforms_of(matrix).alias("platforms")).alias("filters"),
        F.lit(0).alias("sorting"),
        F.struct(
            F.lit("side").alias("layout"), F.lit("average").alias("aggregateFunction"),
            F.lit(False).alias("showID"), F.lit(True).alias("showName"),
            F.lit(False).alias("showAggregateScores"), F.lit(False).alias("countUnscored"),
            F.lit("none").alias("expandedSubtechniques"),
        ).alias("layout"),
        F.lit(False).alias("hideDisabled"),
        techniques.alias("techniques"),
        F.struct(
            F.array(*[F.lit(c) for c in GRADIENT_COLORS]).alias("colors"),
            F.lit(GRADIENT_MIN).alias("minValue"), greatest.alias("maxValue"),
        ).alias("gradient"),
        empty_strings().alias("legendItems"), empty_strings().alias("metadata"), empty_strings().alias("links"),
        F.lit(False).alias("showTacticRowBackground"),
        F.lit(TACTIC_ROW_BACKGROUND).alias("tacticRowBackground"),
        F.lit(False).alias("selectTechniquesAcrossTactics"),
        F.lit(False).alias("selectSubtechniquesWithParent"),
        F.lit(False).alias("selectVisibleTechniques"),
    )


def layer_json(name: Column, matrix: Column, technique_ids: Column, color: Column, scores: Column | None = None) -> Column:
    """The layer document as JSON text."""
    return F.to_json(layer_struct(name, matrix, technique_ids, color, scores))


def layer_json_sql(name: str, matrix: str, ids: str, color: str, scores: str | None = None) -> str:
    """DuckDB expression of the same layer document as compact JSON text, for test oracles."""
    def lit_list(values):
        return "[" + ", ".join("'" + v + "'" for v in values) + "]::VARCHAR[]"

    platforms = "CASE " + matrix + " " + " ".join(
        f"WHEN '{m}' THEN {lit_list(names)}" for m, names in PLATFORMS.items()) + " END"
    versions = "{" + ", ".join(f"'{k}': '{v}'" for k, v in VERSIONS.items()) + "}"
    technique = ("{'techniqueID': t, 'color': " + color + ", 'comment': '', 'enabled': true, "
                 "'metadata': []::VARCHAR[], 'links': []::VARCHAR[], 'showSubtechniques': true" + (f", 'score': {scores}[i]" if scores else "") + "}")
    greatest = f"coalesce(list_max({scores}), {GRADIENT_MAX})" if scores else str(GRADIENT_MAX)
    return ("to_json({'name': " + name + ", 'versions': " + versions + ", 'domain': " + matrix + " || '-attack', "
            "'description': '', 'filters': {'platforms': " + platforms + "}, 'sorting': 0, "
            "'layout': {'layout': 'side', 'aggregateFunction': 'average', 'showID': false, 'showName': true, "
            "'showAggregateScores': false, 'countUnscored': false, 'expandedSubtechniques': 'none'}, "
            "'hideDisabled': false, 'techniques': list_transform(" + ids + ", lambda t, i: " + technique + "), "
            "'gradient': {'colors': " + lit_list(GRADIENT_COLORS) + ", 'minValue': " + str(GRADIENT_MIN)
            + ", 'maxValue': " + greatest + "}, "
            "'legendItems': []::VARCHAR[], 'metadata': []::VARCHAR[], 'links': []::VARCHAR[], "
            "'showTacticRowBackground': false, 'tacticRowBackground': '" + TACTIC_ROW_BACKGROUND + "', "
            "'selectTechniquesAcrossTactics': false, 'selectSubtechniquesWithParent': false, "
            "'selectVisibleTechniques': false})")
