"""The lending library's tables as functions of ``(spark, folder)``.

``folder`` holds the raw inputs as ``{name}.parquet``. Each function builds the catalogue and
lending jobs over those inputs with default parameters and returns one table or report as a
DataFrame. The shared intermediates a table depends on are written when it is first asked for,
once, under the session's checkpoint folder (``spark.checkpoint.dir``), keyed by a fingerprint
of the inputs, parameters and library version; a second table over the same inputs reads the
stages the first one wrote instead of re-parsing dumps, and the returned DataFrame itself is
lazy over those stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from libroflow.plans.catalogue import DEFAULT_AS_OF, DEFAULT_SEED, CatalogueJob
from libroflow.plans.lending import LendingJob, reader_emails as _reader_emails
from libroflow.session import ensure_checkpoint_root
from libroflow.sources.catalogue import sample_blocks as _sample_blocks
from libroflow.sources.tables import TableFolder


def catalogue_job(
    spark: SparkSession, folder: str, *, as_of: str = DEFAULT_AS_OF, seed: int = DEFAULT_SEED, **params
) -> CatalogueJob:
    """The catalogue job over the tables in ``folder``, staged under the checkpoint folder."""
    t = TableFolder(spark, folder)
    job = CatalogueJob(
        t.catalogue_lines, t.language_code_map, t.translit_rules, t.subject_themes, t.word_vectors,
        as_of=as_of, seed=seed, **params,
    )
    return job.with_stages(ensure_checkpoint_root(spark) + "/stages")


def lending_job(spark: SparkSession, folder: str, *, catalogue: CatalogueJob | None = None, **params) -> LendingJob:
    """The activity and circulation jobs over the tables in ``folder``."""
    t = TableFolder(spark, folder)
    cat = catalogue or catalogue_job(spark, folder)
    job = LendingJob(cat, t.rating_lines, t.reading_log_lines, t.checkout_lines, t.reader_names, **params)
    return job.with_stages(ensure_checkpoint_root(spark) + "/stages")


# -- catalogue --------------------------------------------------------------------------------

def latest_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the newest catalogue dump file, unchanged."""
    return catalogue_job(spark, folder).latest_lines


def sample_blocks(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """The newest dump thinned to the last of every ``n`` blocks of 1,000 lines."""
    return _sample_blocks(catalogue_job(spark, folder).latest_lines, n)


def catalogue_records(spark: SparkSession, folder: str) -> DataFrame:
    """Good dump lines as typed records: ``line_no, record_type, record_key, title, n_fields``."""
    return catalogue_job(spark, folder).catalogue_records


def catalogue_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines that cannot be parsed, with a reason."""
    return catalogue_job(spark, folder).rejects


def key_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense ids for work and author keys in first-seen line order."""
    return catalogue_job(spark, folder).key_ids


def isbn_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Each edition's ISBNs cleaned and converted to ISBN-13."""
    return catalogue_job(spark, folder).isbn_normalize


def edition_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each edition's cleaned display title."""
    return catalogue_job(spark, folder).edition_titles


def publish_year_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Release years found in free-form publish dates."""
    return catalogue_job(spark, folder).publish_year_extract


def edition_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Edition weights in kilograms, parsed or estimated from pages."""
    return catalogue_job(spark, folder).edition_weights


def edition_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each edition's current three-letter language code, or null when excluded."""
    return catalogue_job(spark, folder).edition_languages


def language_profiles_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Character n-gram language profiles learnt from titles with a declared language: ``label, bucket, n, share``
    for each bucket that n-grams are hashed to."""
    return catalogue_job(spark, folder).language_profile_table


def title_language_detect(spark: SparkSession, folder: str) -> DataFrame:
    """A language for editions that declare none, from the title, or null."""
    return catalogue_job(spark, folder).title_language_detect


def edition_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Per edition, the first admission rule it fails, or null."""
    return catalogue_job(spark, folder).edition_admission


def impute_pages_years(spark: SparkSession, folder: str) -> DataFrame:
    """Page counts and release years of admitted editions, seeded where missing."""
    return catalogue_job(spark, folder).impute_pages_years


def title_transliterate(spark: SparkSession, folder: str) -> DataFrame:
    """Ukrainian editions' titles and publishers transliterated into Cyrillic."""
    return catalogue_job(spark, folder).title_transliterate


def edition_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted editions projected into candidate work rows."""
    return catalogue_job(spark, folder).edition_rows


def work_table(spark: SparkSession, folder: str) -> DataFrame:
    """The work table."""
    return catalogue_job(spark, folder).work_table


def isbn_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every ISBN of a surviving work's editions to the work it identifies."""
    return catalogue_job(spark, folder).isbn_index


def publisher_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Short name, fingerprint and display name per distinct publisher name."""
    return catalogue_job(spark, folder).publisher_fingerprints


def publisher_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Publisher spellings grouped by fingerprint with a representative."""
    return catalogue_job(spark, folder).publisher_clusters


def publisher_table(spark: SparkSession, folder: str) -> DataFrame:
    """The publisher table."""
    return catalogue_job(spark, folder).publisher_table


def publisher_merge_components(spark: SparkSession, folder: str) -> DataFrame:
    """Publisher spellings resolved into merged publishers."""
    return catalogue_job(spark, folder).publisher_merge_components


def author_refs(spark: SparkSession, folder: str) -> DataFrame:
    """(work, author key) references of admitted editions and work records."""
    return catalogue_job(spark, folder).author_refs


def author_table(spark: SparkSession, folder: str) -> DataFrame:
    """The author table."""
    return catalogue_job(spark, folder).author_table


def work_author_table(spark: SparkSession, folder: str) -> DataFrame:
    """The work-author bridge."""
    return catalogue_job(spark, folder).work_author_table


def work_subject_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned subject phrases per surviving work."""
    return catalogue_job(spark, folder).work_subject_terms


def subject_theme_match(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest taxonomy theme per distinct subject phrase."""
    return catalogue_job(spark, folder).subject_theme_match


def subject_table(spark: SparkSession, folder: str) -> DataFrame:
    """The subject table."""
    return catalogue_job(spark, folder).subject_table


def work_subject_table(spark: SparkSession, folder: str) -> DataFrame:
    """The work-subject bridge."""
    return catalogue_job(spark, folder).work_subject_table


def similar_works(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each work, the ``k`` works closest to it in subject matter."""
    return catalogue_job(spark, folder).similar_works(k)


def shared_isbn_work_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Works linked transitively by shared edition ISBNs."""
    return catalogue_job(spark, folder).shared_isbn_work_groups


# -- activity ---------------------------------------------------------------------------------

def activity_lines_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Ragged rating and reading-log lines split into fields."""
    return lending_job(spark, folder).activity_lines_parse


def activity_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rating and reading-log lines that cannot become facts, with the first reason."""
    return lending_job(spark, folder).activity_rejects


def rating_table(spark: SparkSession, folder: str) -> DataFrame:
    """The rating table."""
    return lending_job(spark, folder).rating_table


def listing_table(spark: SparkSession, folder: str) -> DataFrame:
    """The listing table."""
    return lending_job(spark, folder).listing_table


# -- circulation ------------------------------------------------------------------------------

def checkout_records(spark: SparkSession, folder: str) -> DataFrame:
    """Checkout array elements parsed one line at a time."""
    return lending_job(spark, folder).checkout_records


def checkout_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Checkout lines that are unparsable or impossible, with a reason."""
    return lending_job(spark, folder).checkout_rejects


def book_checkouts(spark: SparkSession, folder: str) -> DataFrame:
    """Usable book checkout rows in peak-demand order."""
    return lending_job(spark, folder).book_checkouts


def checkout_work_match(spark: SparkSession, folder: str) -> DataFrame:
    """Book checkout rows matched to works by their first indexed ISBN."""
    return lending_job(spark, folder).checkout_work_match


def checkout_title_match(spark: SparkSession, folder: str) -> DataFrame:
    """Book checkout rows without a known ISBN, matched to works by title and author."""
    return lending_job(spark, folder).checkout_title_match


def peak_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Peak monthly demand and medium per work."""
    return lending_job(spark, folder).peak_demand


def inventory_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per library copy."""
    return lending_job(spark, folder).inventory_items


def loan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts disaggregated into individual loans."""
    return lending_job(spark, folder).loan_table


def loan_return_table(spark: SparkSession, folder: str) -> DataFrame:
    """A return for nearly every loan."""
    return lending_job(spark, folder).loan_return_table


def reader_table(spark: SparkSession, folder: str) -> DataFrame:
    """One invented reader per reader id in use."""
    return lending_job(spark, folder).reader_table


def reader_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Unique e-mail addresses for the reader name list."""
    return _reader_emails(TableFolder(spark, folder).reader_names)


def work_medium(spark: SparkSession, folder: str) -> DataFrame:
    """Each work's medium, moved from its copies."""
    return lending_job(spark, folder).work_medium
