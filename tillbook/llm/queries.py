"""Predefined queries that run the corpus operators on the tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    flatten,
    get,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    zeroifnull,
)

from tillbook.llm.embedding_dedup import cluster_embeddings
from tillbook.llm.kneser_ney import score_documents, train_model
from tillbook.llm.language_id import train_language_model, with_language
from tillbook.llm.license_scan import with_licenses
from tillbook.llm.license_templates import FAMILY_NAMES
from tillbook.llm.mixing import assign_round_robin_weights, mix_sources
from tillbook.llm.packing import pack_sequences
from tillbook.llm.quality_rules import calibrate_cutoffs, with_quality
from tillbook.llm.simhash import cluster_by_simhash
from tillbook.llm.spans import document_sizes
from tillbook.llm.warc_captures import assemble_captures, with_originals
from tillbook.llm.warc_files import PAGE_ID_FIELD, read_records, write_archives
from tillbook.workspace import materialize, scratch_folder

# The input tables have no source weights, so these are assigned round-robin.
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its cluster, and whether deduplication keeps it."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document log10 probabilities under a trigram model and unigram baseline trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    with scratch_folder(spark, "ngram-model") as model_dir:
        model = train_model(docs.filter(~held_out), model_dir.path)
        scores = materialize(score_documents(docs, model))
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions. Baseline columns match only the main license family names."""
    scanned = with_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses.*"
    )
    base_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(
            [template.name for template in FAMILY_NAMES]
        ),
    )

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        zeroifnull(array_max("matches.score")).alias("score"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed training sequences of 512 to 8,192 words."""
    return pack_sequences(
        document_sizes(read_corpus_table(spark, data_dir, "documents"))
    ).drop("text_hash")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and filter result, with cutoffs calibrated per language on the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cutoffs = calibrate_cutoffs(docs, read_corpus_table(spark, data_dir, "labels"))
    results = with_quality(docs, cutoffs).select("doc_id", "quality.*")
    return results.drop("n_lines", "n_capitals", "n_non_letters")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and its component's smallest id, linking at Hamming distance <= 3."""
    clusters = cluster_by_simhash(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target, for a mix the same size as the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).usage()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC files and return each page's payload size, digest and revisit target."""
    with scratch_folder(spark, "archives") as archive_dir:
        write_archives(
            read_corpus_table(spark, data_dir, "pages"),
            archive_dir.path,
            datetime.now(UTC),
        )
        records = read_records(spark, archive_dir.path).drop(
            "payload", "http_head", "date", "archive", "error"
        )
        captures = with_originals(assemble_captures(records))

    def extract_page_id(metadata_col: str) -> Column:
        fields = F.filter(
            flatten(f"{metadata_col}.fields"),
            lambda field: field["name"] == PAGE_ID_FIELD,
        )
        return get(fields, 0)["value"].cast("long")

    resolved_response = coalesce("original.response", "response")
    return captures.filter("response IS NOT NULL").select(
        extract_page_id("metadata").alias("page_id"),
        resolved_response["payload_bytes"].alias("payload_bytes"),
        resolved_response["payload_digest"].alias("payload_digest"),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
        "response.target_uri",
        size("requests").cast("long").alias("n_requests"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 3/4 of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    classified = with_language(docs, train_language_model(docs.filter(~held_out)))
    predicted = col("language.lang").alias("lang_pred")
    return classified.select(
        "doc_id",
        held_out.alias("held_out"),
        predicted,
        "language.score",
        "language.rejected",
    )


def _is_held_out(folds: int) -> Column:
    """Flag one of ``folds`` folds as the holdout, using the id's CRC32 so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % folds == 2
