"""Queries that apply each operator to a full corpus table. Each takes a SparkSession and the corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm.byte_cnn import ByteCnn
from tidegauge.llm.decontamination import with_benchmark_overlaps
from tidegauge.llm.html_extraction import fit_block_labeller, extract_main_text
from tidegauge.llm.jaccard_join import similarity_components
from tidegauge.llm.language import fit_language_model, detect_language
from tidegauge.llm.licenses import LICENSE_NAMES, find_license_notices
from tidegauge.llm.neighbours import find_nearest_neighbours
from tidegauge.llm.packing import pack_documents
from tidegauge.llm.quality import QUALITY_THRESHOLD, fit_quality_model, quality_score
from tidegauge.llm.suffix_dedup import remove_spans, with_repeated_spans
from tidegauge.llm.texts import utf8_bytes
from tidegauge.llm.training import assign_fold
from tidegauge.llm.warc import write_archive
from tidegauge.sources.tables import read_table
from tidegauge.storage import session_folder


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    pages = read_table(spark, sf_dir, "pages")
    extracted = pages.select(
        "page_id", "url", extract_main_text(fit_block_labeller(pages)).alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in repeated spans of at least 200 bytes, and hash the remaining bytes."""
    annotated = with_repeated_spans(read_table(spark, sf_dir, "documents"))
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return annotated.select(
        "doc_id",
        F.length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(remove_spans(), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(digits) // 2 AS n_bytes FROM documents),
     stretches AS (SELECT doc_id, base, substr(digits, 2 * base + 1, 2 * (100 + 199)) AS stretch
                   FROM (SELECT *, unnest(range(0, n_bytes, 100)) AS base FROM texts)),
     windows AS (SELECT doc_id, base + step AS start, md5_number(substr(stretch, 2 * step + 1, 400)) AS content
                 FROM (SELECT *, unnest(range(strlen(stretch) // 2 - 199)) AS step FROM stretches)),
     cuts AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
              UNION ALL SELECT doc_id, n_bytes FROM texts),
     gaps AS (SELECT *, lag(start + 200) OVER (PARTITION BY doc_id ORDER BY start) AS resume FROM cuts
              QUALIFY resume IS NULL OR resume < start),
     kept AS (SELECT *, substr(digits, 2 * coalesce(resume, 0) + 1, 2 * (start - coalesce(resume, 0))) AS piece
              FROM gaps JOIN texts USING (doc_id))
SELECT doc_id, n_bytes, (n_bytes - sum(strlen(piece)) // 2)::BIGINT AS n_removed,
       count(*) FILTER (start < n_bytes) AS n_spans, sha256(unhex(string_agg(piece, '' ORDER BY start))) AS kept_sha256
FROM kept GROUP BY doc_id, n_bytes
"""


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents where 11 of 13 consecutive words match a benchmark item, and report the items and positions."""
    annotated = with_benchmark_overlaps(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    item_ids = F.array_distinct("overlaps.item_id")
    return annotated.select(
        "doc_id",
        (F.size("overlaps") > 0).alias("contaminated"),
        F.size(item_ids).alias("n_items"),
        F.array_join(item_ids.cast("array<string>"), ",").alias("items"),
        F.array_min("overlaps.first_word").alias("first_word"),
        F.array_max("overlaps.last_word").alias("last_word"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1,024-word sequence that has no duplicate source or text."""
    return pack_documents(read_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to a WARC archive with deduplicated payloads and read back one record per page."""
    archive = write_archive(
        read_table(spark, sf_dir, "pages"), session_folder(spark, "web_archive")
    )
    return archive.records().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
                               (('0x' || substr(digest, n // 8 * 10 + 1, 10))::BIGINT >> (35 - n % 8 * 5)) % 32 + 1, 1)
                        FOR n IN range(32)], '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
             min(page_id) OVER (PARTITION BY payload) AS first_id FROM pages)
"""


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate the three common license names in each document, and report the labels and spans of all notices."""
    scanned = read_table(spark, sf_dir, "documents").select(
        "doc_id", find_license_notices().alias("scan")
    )
    matches = F.col("scan.matches")
    license_names = [notice.phrase for notice in LICENSE_NAMES]
    base_matches = F.filter(
        matches, lambda match: (match.edits == 0) & match.phrase.isin(license_names)
    )
    return scanned.select(
        "doc_id",
        "scan.n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.word).alias("first_word"),
        F.array_max(base_matches.word).alias("last_word"),
        _concat_distinct_labels(base_matches.label).alias("base_labels"),
        _concat_distinct_labels(matches.label).alias("labels"),
        F.coalesce(F.array_max(matches.score), F.lit(0.0)).alias("score"),
        F.to_json(matches).alias("matches"),
    )


def _concat_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def train_quality_model(spark: SparkSession, sf_dir: str) -> ByteCnn:
    """Train the quality classifier on the corpus labels, holding out one of five folds."""
    labels = read_table(spark, sf_dir, "labels").filter(~_is_quality_holdout())
    return fit_quality_model(read_table(spark, sf_dir, "documents"), labels)


def _is_quality_holdout() -> Column:
    return assign_fold("doc_id", 5) == 0


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the quality threshold."""
    documents = read_table(spark, sf_dir, "documents")
    score = quality_score(train_quality_model(spark, sf_dir))
    scored = documents.select(
        "doc_id", _is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all other vectors for the five nearest cosine neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of each document, holding out one of four folds from training."""
    documents = read_table(spark, sf_dir, "documents")
    is_holdout = assign_fold("doc_id", 4) == 2
    model = fit_language_model(documents.filter(~is_holdout))
    scored = documents.select(
        "doc_id", is_holdout.alias("held_out"), detect_language(model).alias("found")
    )
    return scored.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.ambiguous",
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's three-word shingle count and connected component at a Jaccard threshold of 0.9."""
    return similarity_components(
        read_table(spark, sf_dir, "documents"), shingle_words=3, percent=90
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE
    texts AS (SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                          'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
              FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
              FROM texts),
    shingles AS (SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS shingle
                 FROM words WINDOW own AS (PARTITION BY doc_id ORDER BY place)
                 QUALIFY place <= greatest(n_words - 2, 1)),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))),
    reach AS (SELECT doc_id, doc_id AS origin FROM texts
              UNION SELECT other, origin FROM reach JOIN links USING (doc_id) WHERE origin < other)
SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""
