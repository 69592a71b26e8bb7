"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage consumes the output of the previous one. All stages except the last preserve the input schema,
including any extra columns, regardless of their names. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillbook.llm.expressions import unique_column_name
from tillbook.llm.language_id import train_language_model, with_language
from tillbook.llm.mixing import assign_round_robin_weights, mix_sources
from tillbook.llm.packing import as_sequences, pack_sequences
from tillbook.llm.quality_rules import calibrate_cutoffs, with_quality
from tillbook.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.spans import document_sizes, with_span_text
from tillbook.session import session_builder
from tillbook.sources.folder import Folder
from tillbook.workspace import new_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and short texts.

    Cutoffs are calibrated on the ``labels`` table. Each row is evaluated independently on its full text, so
    duplicate rows are either all kept or all dropped.
    """
    cutoffs = calibrate_cutoffs(docs, read_corpus_table(spark, sf_dir, "labels"))
    verdict_col = unique_column_name(docs, "verdict")
    return (
        with_quality(docs, cutoffs, output=verdict_col)
        .filter(f"{verdict_col}.kept")
        .drop(verdict_col)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in the ``lang`` column.

    Each row is evaluated independently on its full text, even if ``lang`` is null. Rows are not modified.
    """
    verdict_col = unique_column_name(docs, "verdict")
    return (
        with_language(docs, train_language_model(docs), verdict_col)
        .filter(f"NOT {verdict_col}.rejected")
        .drop(verdict_col)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest ID. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting each up to three times with its original ID.

    A partially sampled document contains only the words of its selected blocks. Null and blank texts are dropped,
    a null source counts as its own source, and duplicate rows are treated as separate documents.
    """
    mixed_df = mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    ).apply_to(docs)
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document span, with its text and its position in a training sequence.

    Duplicate rows are kept. Only texts that exceed the maximum sequence length are split. Null and blank texts
    produce a row with no sequence assigned.
    """
    return with_span_text(pack_sequences(document_sizes(docs)), docs).drop("text_hash")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is checkpointed as Parquet in a new subfolder of the shared folder, so losing an executor
    only reruns its tasks for one stage. Each checkpoint is deleted once the next one has been written.
    """
    checkpoints = Folder(spark, new_folder(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_name = None
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoints.path}/{name}")
        if previous_name:
            checkpoints.remove(previous_name)
        docs = spark.read.parquet(checkpoints.pattern(name))
        previous_name = name
    return docs


def main() -> None:
    """Run the pipeline from the command line, and write one row per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of the tables documents and labels"
    )
    parser.add_argument("--to", required=True, help="new folder to write Parquet into")
    args = parser.parse_args()
    as_sequences(
        run(session_builder("corpus-pipeline").getOrCreate(), args.data)
    ).write.parquet(args.to)


if __name__ == "__main__":
    main()
