"""The catalogue job: latest dump lines to works, publishers, authors, subjects and links.

``CatalogueJob`` holds the inputs and parameters and exposes every intermediate and output
table as a lazily built DataFrame. Nothing runs until a result is used; the build job in
``libroflow.plans.build`` writes the shared intermediates once so the branches read them
back instead of re-parsing JSON.

Flow: latest dump -> parse once -> route by record type -> editions (titles, ISBNs,
languages, measures) -> admission -> candidate work rows -> first edition per work, then per
ISBN -> three branches: publishers (fingerprint clusters merged by display name), authors
(first record per name, links re-pointed to the winner) and subjects (nearest taxonomy theme
in word-vector space).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from libroflow.functions import isbn as isbn_fn
from libroflow.functions import measures
from libroflow.functions.hashing import uniform
from libroflow.functions.names import DEFAULT_STOPWORDS, display_name, name_fingerprint, shorten_name
from libroflow.functions.text import (
    capitalize_first,
    capitalize_words,
    clean_text,
    empty_to_null,
    finish_title,
    joined_title,
    normalize_phrase,
    strip_brackets,
)
from libroflow.functions.trigrams import trigram_set
from libroflow.functions.vectors import cosine, mean_of, unit
from libroflow.operators.chains import follow_chains
from libroflow.operators.components import connected_components
from libroflow.operators.joins import hot_key_join
from libroflow.operators.keys import dense_ids, first_by, number_rows
from libroflow.operators.langdetect import bucket_counts, detect_language, fit
from libroflow.operators.neighbours import most_similar
from libroflow.operators.similarity import SetIndex, build_index
from libroflow.operators.stages import StageStore, fingerprint
from libroflow.sources.catalogue import (
    DEFAULT_DUMP_PATTERN,
    author_key,
    catalogue_rejects,
    good_records,
    latest_dump_lines,
    parse_dump_lines,
)
from libroflow.sources.tables import spread

DEFAULT_AS_OF = "2026-01-01 00:00:00"
DEFAULT_SEED = 42
OTHER_PUBLISHER = "Other"
UKRAINIAN = "ukr"
# Largest order value used to put the default publisher after every real one.
_LAST = 1 << 62


def transliterate(col: Column, rules: Column) -> Column:
    """Apply ``rules``, an array of literal replacements, in order, each to the text produced so far."""
    return F.aggregate(rules, col, lambda acc, r: F.replace(acc, r["source"], r["target"]))


class CatalogueJob:
    """All catalogue tables for one set of inputs and parameters."""

    def __init__(
        self,
        lines: DataFrame,
        code_map: DataFrame,
        translit_rules: DataFrame | None = None,
        subject_themes: DataFrame | None = None,
        word_vectors: DataFrame | None = None,
        *,
        as_of: str = DEFAULT_AS_OF,
        seed: int = DEFAULT_SEED,
        dump_pattern: str = DEFAULT_DUMP_PATTERN,
        stopwords: tuple[str, ...] = DEFAULT_STOPWORDS,
        max_publisher_len: int = 50,
        weight_cap: float = 1.0,
        weight_offset: float = 0.0,
        stages: StageStore | None = None,
    ):
        self.lines = lines
        self.code_map = code_map
        self.translit_rules = translit_rules
        self.subject_themes = subject_themes
        self.word_vectors = word_vectors
        self.as_of = as_of
        self.as_of_year = int(as_of[:4])
        self.seed = seed
        self.dump_pattern = dump_pattern
        self.stopwords = stopwords
        self.max_publisher_len = max_publisher_len
        self.weight_cap = weight_cap
        self.weight_offset = weight_offset
        self._overrides: dict[str, DataFrame] = {}
        self.stages = stages

    def params(self) -> dict:
        """Every parameter that changes an output, for stage fingerprints."""
        return {
            "as_of": self.as_of, "seed": self.seed, "dump_pattern": self.dump_pattern,
            "stopwords": list(self.stopwords), "max_publisher_len": self.max_publisher_len,
            "weight_cap": self.weight_cap, "weight_offset": self.weight_offset,
        }

    def inputs(self) -> list[DataFrame | None]:
        return [self.lines, self.code_map, self.translit_rules, self.subject_themes, self.word_vectors]

    def with_stages(self, root: str) -> "CatalogueJob":
        """Materialise shared intermediates under ``root``/<fingerprint>; finished stages of
        an earlier run with the same inputs and parameters are reused."""
        spark = self.lines.sparkSession
        fp = fingerprint(spark, self.inputs(), {"job": "catalogue", **self.params()})
        self.stages = StageStore(spark, f"{root.rstrip('/')}/catalogue-{fp}", fp)
        return self

    # -- intermediate reuse -------------------------------------------------------------
    def use(self, name: str, df: DataFrame) -> None:
        """Replace an intermediate (for example with its materialised copy)."""
        self._overrides[name] = df
        self.__dict__.pop(name, None)

    def _get(self, name: str, build) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if self.stages is not None:
            return self.stages.get(name, build)
        return build()

    # -- scan and parse -----------------------------------------------------------------
    @cached_property
    def latest_lines(self) -> DataFrame:
        return latest_dump_lines(self.lines, self.dump_pattern)

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_dump_lines(spread(self.latest_lines, "line_no"))

    @cached_property
    def records(self) -> DataFrame:
        """Good lines, one column per JSON field."""
        return self._get("records", lambda: good_records(self.parsed))

    @cached_property
    def catalogue_records(self) -> DataFrame:
        return self.records.select(
            "line_no",
            "record_type",
            F.col("key").alias("record_key"),
            F.col("title"),
            "n_fields",
        )

    @cached_property
    def rejects(self) -> DataFrame:
        return catalogue_rejects(self.parsed)

    # -- editions -------------------------------------------------------------------------
    @cached_property
    def editions(self) -> DataFrame:
        """Edition records with their derived columns, before admission."""
        def build():
            e = self.records.where(F.col("record_type") == "edition")
            first_lang = F.get(F.col("languages"), 0)["key"]
            # Cleaning (with entity decoding) runs in this projection, once per text; the
            # next projection finishes the texts from its output columns, which it reads
            # several times.
            cleaned = e.select(
                "line_no",
                F.col("key").alias("edition_key"),
                F.coalesce(F.get(F.col("works"), 0)["key"], F.col("key")).alias("work_key"),
                clean_text(joined_title(F.col("title_prefix"), F.col("title"), F.col("subtitle"))).alias("__title"),
                F.when(first_lang.isNotNull(), F.substring_index(first_lang, "/", -1)).alias("declared"),
                isbn_fn.isbn_candidates(
                    isbn_fn.isbn_source_list(F.col("isbn_13"), F.col("isbn_10"))
                ).alias("isbn_list"),
                clean_text(F.get(F.col("publishers"), 0)).alias("__publisher"),
                "number_of_pages",
                "publish_date",
                "weight",
                "authors",
                "created",
                "last_modified",
            )
            publisher = F.coalesce(empty_to_null(capitalize_words(F.col("__publisher"))), F.lit(OTHER_PUBLISHER))
            return cleaned.select(
                "line_no",
                "edition_key",
                "work_key",
                finish_title(F.col("__title")).alias("title"),
                "declared",
                "isbn_list",
                publisher.alias("publisher_clean"),
                "number_of_pages",
                "publish_date",
                "weight",
                "authors",
                "created",
                "last_modified",
            )
        return self._get("editions", build)

    @cached_property
    def edition_titles(self) -> DataFrame:
        return self.editions.select("line_no", "title")

    @cached_property
    def _edition_isbns(self) -> DataFrame:
        exploded = self.editions.select("line_no", "work_key", F.posexplode("isbn_list").alias("position", "c"))
        cleaned = F.col("c.cleaned")
        return exploded.select(
            "line_no",
            "work_key",
            F.col("position").cast("int").alias("position"),
            F.col("c.raw").alias("raw"),
            isbn_fn.to_isbn13(cleaned).alias("isbn"),
            isbn_fn.checksum_valid(cleaned).alias("checksum_valid"),
            (F.col("position") == 0).alias("is_primary"),
        )

    @cached_property
    def isbn_normalize(self) -> DataFrame:
        return self._edition_isbns.drop("work_key")

    @cached_property
    def publish_year_extract(self) -> DataFrame:
        return self.editions.where(F.col("publish_date").isNotNull()).select(
            "line_no",
            "publish_date",
            measures.extract_year(F.col("publish_date"), self.as_of_year).alias("release_year"),
        )

    # -- languages ----------------------------------------------------------------------------
    def _with_language(self, rows: DataFrame, code: Column, name: str) -> DataFrame:
        """``rows`` with the current code for ``code`` as ``name``: old codes are replaced, those mapped to
        null are excluded (null), and unknown ones pass unchanged."""
        known = self.code_map.where(F.col("old_code").isNotNull()).groupBy(F.col("old_code").alias("__code")).agg(
            F.min("new_code").alias("__current"), F.lit(True).alias("__known")
        )
        current = F.when(F.col("__known"), F.col("__current")).otherwise(F.col("__code"))
        return rows.withColumn("__code", code).join(known, "__code", "left").withColumn(name, current).drop(
            "__code", "__current", "__known"
        )

    @cached_property
    def language_training(self) -> DataFrame:
        """Editions whose declared language maps to a code: (line_no, edition_key, title, label)."""
        rows = self.editions.where(F.col("declared").isNotNull() & F.col("title").isNotNull())
        return self._with_language(rows, F.col("declared"), "label").select(
            "line_no", "edition_key", "title", "label"
        ).where(F.col("label").isNotNull())

    @cached_property
    def language_counts(self) -> DataFrame:
        """How often titles in each language hold each bucket of n-grams."""
        return self._get("language_counts", lambda: bucket_counts(self.language_training, "title", "label"))

    @cached_property
    def title_language_detect(self) -> DataFrame:
        def build():
            model = fit(self.language_training, "title", "label", self.language_counts)
            return detect_language(self.editions.where(F.col("declared").isNull()), "line_no", "title", model)
        return self._get("title_language_detect", build)

    # -- admission and candidate rows ---------------------------------------------------------------
    @cached_property
    def judged_editions(self) -> DataFrame:
        """Edition records with their ``language_id`` and ``reject_reason``: the first rule that keeps them
        from becoming works."""
        def build():
            detected = self.title_language_detect.withColumnRenamed("language_id", "__detected")
            rows = self.editions.join(detected, "line_no", "left")
            rows = self._with_language(rows, F.coalesce("declared", "__detected"), "language_id")
            reason = (
                F.when(F.coalesce(F.col("title"), F.lit("")) == "", F.lit("no_title"))
                .when(F.col("language_id").isNull(), F.lit("no_language"))
                .when(F.coalesce(F.size("isbn_list"), F.lit(0)) == 0, F.lit("no_isbn"))
            )
            return rows.drop("__detected").withColumn("reject_reason", reason)
        return self._get("judged_editions", build)

    @cached_property
    def edition_languages(self) -> DataFrame:
        return self.judged_editions.select("line_no", "declared", "language_id")

    @cached_property
    def edition_admission(self) -> DataFrame:
        return self.judged_editions.select("line_no", "edition_key", "reject_reason")

    @cached_property
    def _translit(self) -> Column:
        """All transliteration rules in order, as one array."""
        if self.translit_rules is None:
            return F.array().cast("array<struct<pos: int, source: string, target: string>>")
        return self.translit_rules.agg(F.array_sort(F.collect_list(F.struct("pos", "source", "target")))).scalar()

    @cached_property
    def admitted(self) -> DataFrame:
        """Admitted editions with their pages, year and weight filled and their texts transliterated."""
        pages = measures.parse_pages(F.col("number_of_pages"))
        year = measures.extract_year(F.col("publish_date"), self.as_of_year)
        parsed = F.col("parsed_kg")
        estimated = parsed.isNull() | (parsed > F.lit(self.weight_cap))
        ukrainian, publisher = F.col("language_id") == UKRAINIAN, F.col("publisher_clean")
        return (
            self.judged_editions.where(F.col("reject_reason").isNull())
            .select(
                "*",
                measures.impute_pages(pages, self.seed, F.col("edition_key")).alias("pages"),
                pages.isNull().alias("pages_imputed"),
                measures.impute_year(year, self.seed, F.col("edition_key")).alias("release_year"),
                year.isNull().alias("year_imputed"),
                measures.parse_weight_kg(F.col("weight")).alias("parsed_kg"),
                self._translit.alias("__rules"),
            )
            .withColumns({
                "estimated": estimated,
                "weight": F.when(estimated, measures.weight_from_pages(F.col("pages"), self.weight_offset)).otherwise(parsed),
                "title_out": F.when(ukrainian, transliterate(F.col("title"), F.col("__rules"))).otherwise(F.col("title")),
                "publisher_out": F.when(
                    ukrainian & (publisher != OTHER_PUBLISHER), transliterate(publisher, F.col("__rules"))
                ).otherwise(publisher),
            })
            .drop("__rules")
        )

    @cached_property
    def impute_pages_years(self) -> DataFrame:
        return self.admitted.select("line_no", "pages", "pages_imputed", "release_year", "year_imputed")

    @cached_property
    def edition_weights(self) -> DataFrame:
        return self.admitted.select("line_no", "parsed_kg", "weight", "estimated")

    @cached_property
    def title_transliterate(self) -> DataFrame:
        return self.admitted.where(F.col("language_id") == UKRAINIAN).select(
            "line_no",
            F.col("title").alias("title_in"),
            "title_out",
            F.col("publisher_clean").alias("publisher_in"),
            "publisher_out",
        )

    @cached_property
    def key_ids(self) -> DataFrame:
        """Dense ids per kind ('work', 'author') in first-seen line order."""
        def build():
            rec = self.records
            work_keys = self.editions.select(F.col("work_key").alias("source_key"), "line_no").unionByName(
                rec.where(F.col("record_type") == "work").select(F.col("key").alias("source_key"), "line_no")
            )
            author_keys = rec.where(F.col("record_type") == "author").select(F.col("key").alias("source_key"), "line_no")
            parts = []
            for kind, occ in (("work", work_keys), ("author", author_keys)):
                ids = dense_ids(occ.where(F.col("source_key").isNotNull()), "source_key", "line_no")
                parts.append(
                    ids.select(
                        F.lit(kind).alias("kind"),
                        "source_key",
                        F.col("id").cast("long").alias("id"),
                        F.col("line_no").alias("first_line_no"),
                    )
                )
            return parts[0].unionByName(parts[1])
        return self._get("key_ids", build)

    def _ids(self, kind: str, key_name: str, id_name: str) -> DataFrame:
        return self.key_ids.where(F.col("kind") == kind).select(
            F.col("source_key").alias(key_name), F.col("id").alias(id_name)
        )

    @cached_property
    def edition_rows(self) -> DataFrame:
        def build():
            a = self.admitted.join(self._ids("work", "work_key", "work_id"), "work_key")
            return a.select(
                "line_no",
                "edition_key",
                "work_key",
                "work_id",
                isbn_fn.to_isbn13(F.get(F.col("isbn_list"), 0)["cleaned"]).alias("isbn"),
                "language_id",
                F.col("title_out").alias("title"),
                F.col("publisher_out").alias("publisher_name"),
                F.col("pages").cast("int").alias("pages"),
                F.col("weight").cast("double").alias("weight"),
                F.col("release_year").cast("int").alias("release_year"),
                measures.record_timestamp(F.col("created"), F.col("last_modified"), self.as_of).alias("modified_at"),
            )
        return self._get("edition_rows", build)

    # -- works ------------------------------------------------------------------------------------
    @cached_property
    def work_candidates(self) -> DataFrame:
        """First edition row per work, then first per ISBN among those, titled."""
        def build():
            per_work = first_by(self.edition_rows, ["work_id"], "line_no")
            per_isbn = first_by(per_work, ["isbn"], "line_no")
            return per_isbn.where(F.col("title").isNotNull())
        return self._get("work_candidates", build)

    # -- publishers -------------------------------------------------------------------------------
    @cached_property
    def publisher_fingerprints(self) -> DataFrame:
        names = self.edition_rows.select("publisher_name").distinct()
        short = shorten_name(F.col("publisher_name"), self.max_publisher_len)
        return names.select("publisher_name", short.alias("short_name")).select(
            "publisher_name",
            "short_name",
            name_fingerprint(F.col("short_name"), self.stopwords).alias("fingerprint"),
            display_name(F.col("short_name"), OTHER_PUBLISHER).alias("display_name"),
        )

    @cached_property
    def _name_usage(self) -> DataFrame:
        return self.edition_rows.groupBy("publisher_name").agg(
            F.count(F.lit(1)).alias("n_editions"), F.min("line_no").alias("first_line_no")
        )

    @cached_property
    def publisher_clusters(self) -> DataFrame:
        def build():
            members = self._name_usage.join(self.publisher_fingerprints.select("publisher_name", "fingerprint"), "publisher_name")
            name = F.col("publisher_name")
            return members.groupBy("fingerprint").agg(
                F.min_by(name, F.struct(F.length(name), name)).alias("representative"),
                F.count(F.lit(1)).alias("n_names"),
                F.sum("n_editions").alias("n_editions"),
            )
        return self._get("publisher_clusters", build)

    @cached_property
    def publisher_name_map(self) -> DataFrame:
        """Every raw publisher name to its merged publisher's display name and first line."""
        return self._get("publisher_name_map", self._build_publisher_name_map)

    def _build_publisher_name_map(self) -> DataFrame:
        fp = self.publisher_fingerprints
        rep_display = self.publisher_clusters.join(
            fp.select(F.col("publisher_name").alias("representative"), F.col("display_name").alias("merged_name")),
            "representative",
        ).select("fingerprint", "merged_name")
        return (
            fp.select("publisher_name", "fingerprint")
            .join(rep_display, "fingerprint")
            .join(self._name_usage.select("publisher_name", "first_line_no"), "publisher_name")
            .select("publisher_name", "fingerprint", "merged_name", "first_line_no")
        )

    @cached_property
    def publishers_all(self) -> DataFrame:
        """Merged publishers before pruning: ``publisher_id, publisher_name, first_line_no``."""
        def build():
            merged = self.publisher_name_map.groupBy("merged_name").agg(F.min("first_line_no").alias("first_line_no"))
            default = merged.sparkSession.range(1).select(
                F.lit(OTHER_PUBLISHER).alias("merged_name"), F.lit(_LAST).cast("long").alias("first_line_no")
            )
            with_default = merged.unionByName(default.join(merged, "merged_name", "left_anti"))
            numbered = number_rows(with_default, "first_line_no", "publisher_id")
            return numbered.select("publisher_id", F.col("merged_name").alias("publisher_name"), "first_line_no")
        return self._get("publishers_all", build)

    @cached_property
    def work_table(self) -> DataFrame:
        def build():
            name_to_id = self.publisher_name_map.join(
                self.publishers_all.select(F.col("publisher_name").alias("merged_name"), "publisher_id"), "merged_name"
            ).select("publisher_name", "publisher_id")
            # Every candidate's publisher name is one of the mapped names, so the join always
            # finds its merged publisher ('Other' included).
            w = hot_key_join(self.work_candidates, name_to_id, "publisher_name")
            return w.select(
                "work_id",
                F.col("publisher_id"),
                "isbn",
                "language_id",
                "title",
                "pages",
                "weight",
                "release_year",
                "modified_at",
            )
        return self._get("work_table", build)

    @cached_property
    def publisher_table(self) -> DataFrame:
        used = self.work_table.select("publisher_id").distinct()
        return self.publishers_all.join(used, "publisher_id", "left_semi").select(
            "publisher_id", "publisher_name", F.lit(self.as_of).cast("timestamp_ntz").alias("modified_at")
        )

    @cached_property
    def publisher_merge_components(self) -> DataFrame:
        """Names linked by a shared fingerprint or by equal display names of their clusters'
        representatives. Both links relate names with the same merged display name, and any
        two names with the same merged name are linked directly, so the components are the
        groups of that name: two aggregates, no iteration."""
        m = self.publisher_name_map
        comp = m.groupBy("merged_name").agg(
            F.min("publisher_name").alias("component"), F.count(F.lit(1)).alias("component_size")
        )
        return m.join(comp, "merged_name").select("publisher_name", "component", "component_size")

    # -- authors ----------------------------------------------------------------------------------
    @cached_property
    def author_records(self) -> DataFrame:
        cleaned = self.records.where(F.col("record_type") == "author").select(
            "line_no",
            F.col("key").alias("author_key"),
            clean_text(F.col("name")).alias("__name"),
            measures.record_timestamp(F.col("created"), F.col("last_modified"), self.as_of).alias("modified_at"),
        )
        full = empty_to_null(strip_brackets(F.col("__name")))
        return cleaned.select("line_no", "author_key", full.alias("full_name"), "modified_at").where(
            F.col("full_name").isNotNull()
        )

    @cached_property
    def author_winners(self) -> DataFrame:
        """First author record per exact name, with its key's id: ``author_id, full_name,
        modified_at``."""
        def build():
            first = first_by(self.author_records, ["full_name"], "line_no")
            return first.join(self._ids("author", "author_key", "author_id"), "author_key").select(
                "author_id", "full_name", "modified_at"
            )
        return self._get("author_winners", build)

    @cached_property
    def author_key_map(self) -> DataFrame:
        """Every usable author key to the id of the winning record for its name."""
        return (
            self.author_records.select("author_key", "full_name")
            .join(self.author_winners.select("full_name", "author_id"), "full_name")
            .select("author_key", "author_id")
            .distinct()
        )

    @cached_property
    def author_refs(self) -> DataFrame:
        editions = self.judged_editions.where(F.col("reject_reason").isNull()).select(
            "line_no", "work_key", "authors", F.lit("edition").alias("source")
        )
        works = self.records.where(F.col("record_type") == "work").select(
            "line_no", F.col("key").alias("work_key"), "authors", F.lit("work").alias("source")
        )
        refs = editions.unionByName(works).select(
            "line_no", "work_key", "source", F.posexplode("authors").alias("position", "a")
        )
        return (
            refs.select("line_no", F.col("position").cast("int").alias("position"), "work_key", author_key(F.col("a")).alias("author_key"), "source")
            .where(F.col("author_key").isNotNull())
            .join(self._ids("work", "work_key", "work_id"), "work_key")
            .select("line_no", "position", "work_id", "author_key", "source")
        )

    @cached_property
    def work_author_table(self) -> DataFrame:
        def build():
            surviving = self.work_table.select("work_id")
            return (
                hot_key_join(self.author_refs, self.author_key_map, "author_key")
                .join(surviving, "work_id", "left_semi")
                .select("work_id", "author_id")
                .distinct()
                .withColumn("added_at", F.lit(self.as_of).cast("timestamp_ntz"))
            )
        return self._get("work_author_table", build)

    @cached_property
    def author_table(self) -> DataFrame:
        used = self.work_author_table.select("author_id").distinct()
        return self.author_winners.join(used, "author_id", "left_semi").select("author_id", "full_name", "modified_at")

    # -- subjects ---------------------------------------------------------------------------------
    @cached_property
    def work_subject_terms(self) -> DataFrame:
        def build():
            works = self.records.where(F.col("record_type") == "work").select(F.col("key").alias("work_key"), "subjects")
            works = works.join(self._ids("work", "work_key", "work_id"), "work_key").join(
                self.work_table.select("work_id"), "work_id", "left_semi"
            )
            term = capitalize_first(F.col("__s"))
            return (
                works.select("work_id", F.explode("subjects").alias("s"))
                .select("work_id", clean_text(F.col("s")).alias("__s"))
                .select("work_id", term.alias("subject_term"))
                .where(F.col("subject_term").isNotNull() & (F.col("subject_term") != ""))
                .distinct()
            )
        return self._get("work_subject_terms", build)

    def _phrase_vectors(self, phrases: DataFrame, text_col: str) -> DataFrame:
        """Mean of the unit vectors of known tokens: ``text_col, vec`` (phrases without a
        usable token are absent)."""
        tokens = phrases.select(
            text_col, F.explode(F.split(F.trim(normalize_phrase(F.col(text_col))), r"\s+")).alias("token")
        ).where(F.col("token") != "")
        vecs = self.word_vectors.select("token", unit(F.col("vector")).alias("u")).where(F.col("u").isNotNull())
        return tokens.join(vecs, "token").groupBy(text_col).agg(mean_of(F.collect_list("u")).alias("vec"))

    @cached_property
    def _themes(self) -> DataFrame:
        """One row: all themes with a vector, as an array."""
        per_theme = self.subject_themes.groupBy("theme").agg(
            F.min("pos").alias("pos"), F.max_by("subject", "pos").alias("subject")
        )
        vecs = self._phrase_vectors(per_theme.select("theme"), "theme")
        return per_theme.join(vecs, "theme").agg(F.collect_list(F.struct("pos", "theme", "subject", "vec")))

    @cached_property
    def subject_theme_match(self) -> DataFrame:
        terms = self.work_subject_terms.select("subject_term").distinct()
        vecs = self._phrase_vectors(terms, "subject_term").withColumn("__themes", self._themes.scalar())
        scored = F.transform(
            "__themes",
            lambda t: F.struct(
                cosine(F.col("vec"), t["vec"]).alias("sim"),
                (-t["pos"]).alias("neg_pos"),
                t["theme"].alias("theme"),
                t["subject"].alias("subject"),
            ),
        )
        best = vecs.select("subject_term", F.array_max(scored).alias("b"))
        return terms.join(best, "subject_term", "left").select(
            "subject_term",
            F.col("b.theme").alias("theme"),
            F.col("b.subject").alias("subject"),
            F.col("b.sim").cast("double").alias("similarity"),
        )

    @cached_property
    def subject_table(self) -> DataFrame:
        firsts = self.subject_themes.groupBy("subject").agg(F.min("pos").cast("long").alias("first_pos"))
        return number_rows(firsts, "first_pos", "subject_id", start=0).select(
            "subject_id",
            F.col("subject").alias("subject_name"),
            F.lit(self.as_of).cast("timestamp_ntz").alias("modified_at"),
        )

    @cached_property
    def classified_works(self) -> DataFrame:
        """``work_id, subject_id`` for every subject that a term of the work belongs to."""
        def build():
            subjects = self.subject_table.select(F.col("subject_name").alias("subject"), "subject_id")
            terms = self.subject_theme_match.where(F.col("subject").isNotNull()).join(subjects, "subject")
            return hot_key_join(self.work_subject_terms, terms, "subject_term").select("work_id", "subject_id").distinct()
        return self._get("classified_works", build)

    @cached_property
    def work_subject_table(self) -> DataFrame:
        def build():
            matched = self.classified_works
            n_subjects = self.subject_table.count()
            unmatched = self.work_table.select("work_id").join(matched, "work_id", "left_anti")
            fallback = unmatched.select(
                "work_id",
                F.floor(uniform(self.seed, "subject", F.col("work_id")) * F.lit(n_subjects)).cast("long").alias("subject_id"),
            )
            return matched.unionByName(fallback)
        return self._get("work_subject_table", build)

    @cached_property
    def work_vectors(self) -> DataFrame:
        """``id, v``: the direction in which the subjects of a work lie; works without a usable subject are absent."""
        terms = self.work_subject_terms
        known = self._phrase_vectors(terms.select("subject_term").distinct(), "subject_term")
        known = known.select("subject_term", unit(F.col("vec")).alias("u")).where(F.col("u").isNotNull())
        # Summed in the order of the terms, works with the same subjects have the same vector.
        subjects = F.array_sort(F.collect_list(F.struct("subject_term", "u")))["u"]
        vectors = hot_key_join(terms, known, "subject_term").groupBy(F.col("work_id").alias("id")).agg(subjects.alias("all"))
        return vectors.select("id", unit(mean_of(F.col("all"))).alias("v")).where(F.col("v").isNotNull())

    def similar_works(self, k: int = 10) -> DataFrame:
        """The ``k`` works closest in subject matter to each work."""
        def build():
            return most_similar(self.work_vectors, k, seed=self.seed).withColumnRenamed("id", "work_id")
        return self._get(f"similar_works_{k}", build)

    def title_index(self, threshold: float) -> SetIndex:
        """An index of the trigrams of all titles, written once for any number of searches."""
        built = build_index(self.work_table.select("work_id", "title", trigram_set(F.col("title")).alias("tokens")), "work_id", threshold)
        return built._replace(sets=self._get(f"title_sets_{threshold}", lambda: built.sets))

    # -- redirects ----------------------------------------------------------------------------------
    @cached_property
    def redirect_targets(self) -> DataFrame:
        """Where the redirects of merged records lead: ``source_key, target_key, n_steps, status``."""
        keyed = self.records.where(F.col("key").isNotNull())
        newest = keyed.where(F.col("record_type") == "redirect").groupBy(F.col("key").alias("source")).agg(
            F.max_by("location", "line_no").alias("target")
        )
        live = keyed.where(F.col("record_type").isin("edition", "work", "author")).select(
            F.col("key").alias("target"), F.lit(True).alias("live")
        ).distinct()
        status = F.when(F.col("loop"), "loop").when(F.col("live"), "found").otherwise("missing")
        return hot_key_join(follow_chains(newest), live, "target", "left").select(
            F.col("source").alias("source_key"),
            F.col("target").alias("target_key"),
            F.when(F.col("target").isNotNull(), F.col("steps")).alias("n_steps"),
            status.alias("status"),
        )

    # -- ISBN index and duplicate groups ------------------------------------------------------------------
    @cached_property
    def isbn_index(self) -> DataFrame:
        surviving = self.work_table.select("work_id")
        claims = (
            self._edition_isbns.join(self._ids("work", "work_key", "work_id"), "work_key")
            .join(surviving, "work_id", "left_semi")
            .select("isbn", "work_id", "is_primary")
        )
        best = claims.groupBy("isbn").agg(
            F.min_by(F.struct("work_id", "is_primary"), F.struct((~F.col("is_primary")).alias("np"), F.col("work_id"))).alias("w")
        )
        return best.select("isbn", F.col("w.work_id").alias("work_id"), F.col("w.is_primary").alias("is_primary"))

    @cached_property
    def edition_isbn_links(self) -> DataFrame:
        """(work_id, isbn) for every ISBN of every candidate work row's work."""
        works = self.edition_rows.select("work_key", "work_id").distinct()
        return (
            self._edition_isbns.join(works, "work_key")
            .select("work_id", "isbn")
            .distinct()
        )

    @cached_property
    def shared_isbn_work_groups(self) -> DataFrame:
        """Works whose editions share ISBNs, grouped transitively. Each ISBN links its works
        as a star around the smallest one (never all pairs), then connected components
        follow the chains."""
        def build():
            claims = self.edition_isbn_links
            star = claims.groupBy("isbn").agg(F.min("work_id").alias("hub"))
            edges = claims.join(star, "isbn").where(F.col("work_id") != F.col("hub")).select(
                F.col("work_id").alias("src"), F.col("hub").alias("dst")
            )
            comp = connected_components(edges)
            sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
            return comp.join(sizes, "component").where(F.col("group_size") > 1).select(
                F.col("node").alias("work_id"), F.col("component").alias("group_id"), "group_size"
            )
        return self._get("shared_isbn_work_groups", build)

    @cached_property
    def language_profile_table(self) -> DataFrame:
        """``label, bucket, n, share``: each bucket's share of the n-grams in the titles of a language."""
        profiles = self.language_counts.where(F.col("bucket") >= 0).groupBy("label", "bucket").agg(F.sum("n").alias("n"))
        return profiles.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("label")))
