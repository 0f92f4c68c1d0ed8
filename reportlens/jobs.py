"""Ready-to-run jobs: each takes a session and the folder of stored tables and returns a DataFrame.

These are the entry points a scheduler calls. Parameters default to the
everyday choice (both search modes, literal matching, all matrices); the
operator functions they wrap take every option.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlens.corpus import Corpus
from reportlens.operators import (
    crawl, dictionary, evidence, layers, matching, prevalence, relations, releases, similarity, succession, table, tagging,
)
from reportlens.plans import analyze, intake, scrape
from reportlens.plans.dictionary_build import build_and_write_dictionary
from reportlens.session import materialize, new_work_dir
from reportlens.sources import archive as archive_source
from reportlens.sources import dictionary_files, documents, layer_files, pages as page_source, stix, taxonomy_files
from reportlens.streaming import refresh

# Defaults of the parameterised jobs.
DEFAULT_TERM = "T6001"
# Default needle of the text search: an ID the advisory pages mention often.
DEFAULT_NEEDLE = "T6078"
DEFAULT_YEAR = 2024


# Dictionary -----------------------------------------------------------------

def read_stix_objects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest version of every object; terms without an ID are also written to ``out_dir`` (by default a fresh folder)."""
    objects = Corpus(spark, data_dir).objects
    stix.stix_quarantine(objects).write.parquet(out_dir or new_work_dir(spark, "invalid-objects"))
    return stix.read_stix_objects(objects)


def technique_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary.technique_dictionary(Corpus(spark, data_dir).objects)


def tactic_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary.tactic_dictionary(Corpus(spark, data_dir).objects)


def build_attack_dictionary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the dictionary and write it, its files and the quarantine to ``out_dir`` (by default a fresh folder)."""
    return build_and_write_dictionary(spark, Corpus(spark, data_dir).objects, out_dir or new_work_dir(spark, "dictionary"))


def load_taxonomy_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dictionary of every downloaded bundle; what can't be used is written to ``out_dir`` (by default a fresh folder)."""
    files = Corpus(spark, data_dir).table("taxonomy_files")
    return taxonomy_files.load_taxonomy_files(files, out_dir or new_work_dir(spark, "taxonomy"))


def select_terms(spark: SparkSession, data_dir: str, matrices=dictionary.MATRICES, kinds=dictionary.KINDS) -> DataFrame:
    return dictionary.select_terms(Corpus(spark, data_dir).terms, matrices, kinds)


def build_compendium(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dictionaries of all matrices in one; its two files go to ``out_dir`` (by default a fresh folder)."""
    terms = Corpus(spark, data_dir).terms
    lines = dictionary_files.dictionary_lines(terms).where(F.col("file_name").startswith("compendium_"))
    dictionary_files.write_line_files(spark, lines, out_dir or new_work_dir(spark, "compendium"))
    return dictionary.compendium(terms)


def read_user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary_files.read_user_dictionary(Corpus(spark, data_dir).table("user_terms"))


def dictionary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    user = dictionary_files.read_user_dictionary(c.table("user_terms")).where(F.col("matrix") != "compendium")
    return dictionary.dictionary_drift(user, c.terms)


def dictionary_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary.dictionary_name_collisions(Corpus(spark, data_dir).terms)


def revoked_and_deprecated_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary.revoked_and_deprecated_terms(Corpus(spark, data_dir).objects)


def write_dictionary_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    c = Corpus(spark, data_dir)
    lines = dictionary_files.dictionary_lines(c.terms)
    dictionary_files.write_line_files(spark, lines, out_dir or new_work_dir(spark, "dictionary-files"))
    return lines


def matrix_object_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary.matrix_object_audit(Corpus(spark, data_dir).objects)


# Pages and crawl ---------------------------------------------------------------

def page_text(spark: SparkSession, data_dir: str, separator: str = "") -> DataFrame:
    return page_source.page_text(Corpus(spark, data_dir).pages, separator)


def page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_source.page_fields(Corpus(spark, data_dir).pages)


def page_extraction_errors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantined pages to ``out_dir`` (by default a fresh folder) and return them as stored."""
    out = out_dir or new_work_dir(spark, "page-errors")
    page_source.page_extraction_errors(Corpus(spark, data_dir).pages).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def latest_advisory_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_source.latest_advisory_pages(Corpus(spark, data_dir).pages)


def listing_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.listing_page_urls(Corpus(spark, data_dir).table("listing_pages"))


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.listing_links(Corpus(spark, data_dir).table("listing_pages"))


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return crawl.crawl_gaps(crawl.listing_links(c.table("listing_pages")), c.pages)


def advisory_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.advisory_revisions(Corpus(spark, data_dir).parsed.where(F.col("error").isNull()))


def url_fetch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.url_fetch_history(Corpus(spark, data_dir).pages)


def out_of_order_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.out_of_order_fetches(Corpus(spark, data_dir).pages)


# Matching and tagging -----------------------------------------------------------

def mention_search(spark: SparkSession, data_dir: str, needle: str = DEFAULT_NEEDLE, syntax: str = "literal") -> DataFrame:
    return matching.mention_search(Corpus(spark, data_dir).reports, needle, syntax)


def match_terms_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.select_mode(Corpus(spark, data_dir).hits, "id")


def match_terms_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.select_mode(Corpus(spark, data_dir).hits, "name")


def match_terms_both(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.select_mode(Corpus(spark, data_dir).hits, "both")


def match_terms_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return matching.match_terms(c.reports, c.terms, "both", syntax="regex")


def keyword_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.keyword_matrices(Corpus(spark, data_dir).reports)


def id_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.id_matrices(Corpus(spark, data_dir).hits)


def infer_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).inferred


def tag_reports(spark: SparkSession, data_dir: str, tactics_by: str = "both", techniques_by: str = "both") -> DataFrame:
    return Corpus(spark, data_dir, tactics_by, techniques_by).tags


def match_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return tagging.match_mode_comparison(c.terms, c.hits)


# Report table ----------------------------------------------------------------------

def report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).report_table


def report_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).layers


def attach_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return table.attach_layers(c.report_table, c.layers).select("code", *archive_source.LAYER_COLUMNS)


def upsert_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    good = c.parsed.where(F.col("error").isNull()).select("code", "fetch_seq")
    return table.upsert_order(c.archive, good)


def scrape_advisories_to_table(spark: SparkSession, data_dir: str, out_dir: str | None = None, tactics_by: str = "both",
                               techniques_by: str = "both", terms: DataFrame | None = None) -> DataFrame:
    """Update the stored report table with the crawled pages, tagged in the given search modes from the taxonomy's or a given dictionary."""
    c = Corpus(spark, data_dir)
    return scrape.write_scrape_outputs(
        spark, c.parsed, c.typed_archive, c.terms if terms is None else terms, out_dir or new_work_dir(spark, "scrape"), tactics_by, techniques_by)


def write_report_table_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the updated report table as the ';' interchange file and return its numbered lines."""
    c = Corpus(spark, data_dir)
    rows = archive_source.rendered_rows(scrape.scrape_advisories_to_table(c.parsed, c.typed_archive, c.terms))
    archive_source.write_csv_parts(rows, f"{(out_dir or new_work_dir(spark, 'report-table')).rstrip('/')}/{scrape.REPORT_TABLE_CSV}")
    return archive_source.numbered_lines(rows)


def report_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    new = scrape.scrape_advisories_to_table(c.parsed, c.typed_archive, c.terms)
    batch = c.parsed.where(scrape.batch_usable()).select("code", "fetch_seq")
    return table.report_table_changes(c.typed_archive, new, table.upsert_order(c.archive, batch))


def read_report_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).typed_archive


def archive_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return table.archive_duplicate_codes(Corpus(spark, data_dir).archive)


def archive_unknown_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return table.archive_unknown_ids(c.typed_archive, c.terms)


def report_date_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return table.report_date_problems(Corpus(spark, data_dir).archive)


def filter_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return table.filter_year(Corpus(spark, data_dir).typed_archive, year)


def reports_with_term(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM, syntax: str = "literal") -> DataFrame:
    return prevalence.reports_with_term(Corpus(spark, data_dir).typed_archive, term, syntax)


# Prevalence -----------------------------------------------------------------------

def report_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return prevalence.report_prevalence(c.typed_archive, c.terms)


def report_prevalence_for_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    c = Corpus(spark, data_dir)
    return prevalence.report_prevalence_for_year(c.typed_archive, c.terms, year)


def prevalence_by_year(spark: SparkSession, data_dir: str, years=None) -> DataFrame:
    c = Corpus(spark, data_dir)
    return prevalence.prevalence_by_year(c.typed_archive, c.terms, years)


def prevalence_by_matrix_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return prevalence.prevalence_by_matrix_year(Corpus(spark, data_dir).typed_archive)


def search_term_prevalence(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM, year: int = 0,
                           syntax: str = "literal") -> DataFrame:
    return prevalence.search_term_prevalence(Corpus(spark, data_dir).typed_archive, term, year, syntax)


def tag_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return prevalence.tag_prevalence(c.report_table, c.terms)


def term_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return prevalence.term_first_seen(c.typed_archive, c.terms)


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return prevalence.term_cooccurrence(Corpus(spark, data_dir).report_table)


def untagged_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return prevalence.untagged_reports(Corpus(spark, data_dir).report_table)


def approx_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return prevalence.approx_prevalence(c.typed_archive, c.terms)


def tactic_technique_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prevalence.tactic_technique_profile(Corpus(spark, data_dir).report_table)


def matrix_of_terms_in_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return prevalence.matrix_of_terms_in_reports(c.terms, c.tags)


def technique_tactic_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tactic, the share of reports that mention at least one of its techniques."""
    c = Corpus(spark, data_dir)
    return relations.technique_tactic_coverage(c.objects, c.tags, c.reports)


def mitigation_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mitigations by the share of reports that mention a technique they counter."""
    c = Corpus(spark, data_dir)
    return relations.mitigation_priorities(c.objects, c.table("attack_relationships"), c.tags, c.reports)


def threat_group_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report, the threat groups known to use techniques that it mentions."""
    c = Corpus(spark, data_dir)
    return relations.threat_group_matches(c.objects, c.table("attack_relationships"), c.tags)


def report_similarity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each report, the ``k`` others whose techniques overlap most with its own."""
    return similarity.report_similarity(Corpus(spark, data_dir).report_table, k)


def tag_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tag, where its report mentions the term."""
    c = Corpus(spark, data_dir)
    return evidence.tag_evidence(c.reports, c.terms, c.tags)


# Changes of the taxonomy ----------------------------------------------------------

def migrate_revoked_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace revoked IDs in the stored table; the table, layers and open cases go to ``out_dir`` (by default a fresh folder)."""
    c = Corpus(spark, data_dir)
    return succession.write_migrated_table(
        c.typed_archive, c.objects, c.table("attack_relationships"), out_dir or new_work_dir(spark, "migrated"))


def taxonomy_release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tags that reports gain and lose with each release of the taxonomy."""
    c = Corpus(spark, data_dir)
    return releases.taxonomy_release_impact(c.table("taxonomy_files"), load_taxonomy_files(spark, data_dir), c.reports)


# Documents and layers ------------------------------------------------------------------

def read_text_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.read_text_reports(Corpus(spark, data_dir).table("report_files"))


def assemble_pdf_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.assemble_pdf_reports(Corpus(spark, data_dir).table("pdf_pages"))


def pdf_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.pdf_page_gaps(Corpus(spark, data_dir).table("pdf_pages"))


def classify_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return layers.classify_sources(c.table("layer_requests"), c.pages, c.table("report_files"), c.table("pdf_pages"))


def validate_layer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.validate_layer_requests(Corpus(spark, data_dir).table("layer_requests"))


def _request_inputs(c: Corpus):
    return c.table("layer_requests"), c.pages, c.table("report_files"), c.table("pdf_pages"), c.terms


def merge_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyze.merge_hits(*_request_inputs(Corpus(spark, data_dir)))


def analyze_reports_to_layer(spark: SparkSession, data_dir: str, out_dir: str | None = None, mode: str = "both",
                             terms: DataFrame | None = None) -> DataFrame:
    """One layer per request, from terms found by ``mode`` (id, name or both) in the taxonomy's or a given dictionary.

    ``out_dir`` (by default a fresh folder) receives the documents in ``layers/`` and
    the inputs that can't be loaded in ``unloadable/``.
    """
    *inputs, known = _request_inputs(Corpus(spark, data_dir))
    out = out_dir or new_work_dir(spark, "request-layers")
    layers.classify_sources(*inputs).where("not loadable").write.parquet(f"{out}/unloadable")
    result = materialize(analyze.analyze_reports_to_layer(*inputs, known if terms is None else terms, mode))
    analyze.write_request_layers(result, f"{out}/layers")
    return result


def intake_folder_layers(spark: SparkSession, data_dir: str, out_dir: str | None = None, matrix: str = "enterprise",
                         mode: str = "id", color: str = "#FF6600", techniques: DataFrame | None = None) -> DataFrame:
    """One layer per stored text or PDF report, from the team's own techniques of the matrix or a given dictionary.

    ``out_dir`` (by default a fresh folder) receives the documents in ``layers/``
    and the reports that can't be read in ``unreadable/``.
    """
    c = Corpus(spark, data_dir)
    if techniques is None:
        techniques = dictionary_files.read_user_dictionary(
            c.table("user_terms").where(F.col("file_name") == f"{matrix}_techniques.csv"))
    reports = intake.folder_reports(c.table("report_files"), c.table("pdf_pages"))
    result = materialize(intake.intake_folder_layers(reports, techniques, matrix, mode, color))
    intake.write_folder_layers(result, out_dir or new_work_dir(spark, "folder-layers"))
    return result


def prevalence_heatmap_layer(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One layer per matrix that scores techniques by the stored reports mentioning them, also written as documents."""
    c = Corpus(spark, data_dir)
    result = materialize(layers.prevalence_heatmap_layer(prevalence.report_prevalence(c.typed_archive, c.terms), c.terms))
    layer_files.write_layer_files(result, out_dir or new_work_dir(spark, "heatmap"))
    return result


def corpus_layer(spark: SparkSession, data_dir: str, matrix: str = "enterprise", name: str = "layer",
                 color: str = "#FFFF00") -> DataFrame:
    return layers.corpus_layer(Corpus(spark, data_dir).hits, matrix, name, color)


def write_layer_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    c = Corpus(spark, data_dir)
    layer_files.write_layer_files(c.layers, out_dir or new_work_dir(spark, "layers"))
    return layer_files.layer_documents(c.layers)


def read_layer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return layer_files.read_layer_files(Corpus(spark, data_dir).table("layer_files"))


def stale_layer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return layers.stale_layer_files(layer_files.read_layer_files(c.table("layer_files")), c.typed_archive)


def layer_tag_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return layers.layer_tag_consistency(layer_files.read_layer_files(c.table("layer_files")), c.typed_archive)


def match_raw_html_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return layers.match_raw_html_layers(c.parsed, c.pages, c.terms, c.inferred, c.layers)


# Streaming ---------------------------------------------------------------------------------

def refresh_report_table_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Stream the stored page table through the refresh job; folders default to fresh ones below the shared folder."""
    c = Corpus(spark, data_dir)
    work = new_work_dir(spark, "refresh")
    return refresh.refresh_report_table_stream(
        spark, data_dir, c.typed_archive, c.terms,
        out_dir or f"{work}/out", checkpoint or f"{work}/checkpoint", glob="advisory_pages.parquet")


def stream_tag_prevalence(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Term prevalence that the refresh job keeps up to date with every batch of landed pages."""
    c = Corpus(spark, data_dir)
    work = new_work_dir(spark, "refresh")
    out = out_dir or f"{work}/out"
    refresh.refresh_report_table_stream(
        spark, data_dir, c.typed_archive, c.terms, out, checkpoint or f"{work}/checkpoint",
        glob="advisory_pages.parquet", count_terms=True)
    return refresh.stream_tag_prevalence(spark, out, c.typed_archive, c.terms)
