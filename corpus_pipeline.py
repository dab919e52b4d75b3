"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a Spark session, the output of the previous stage, and the directory of the corpus tables. Every stage
except the last returns documents with the same columns as its input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm.decontamination import drop_contaminated
from tidegauge.llm.jaccard_join import drop_near_duplicates
from tidegauge.llm.packing import pack_documents
from tidegauge.llm.quality import keep_good_documents
from tidegauge.llm.queries import train_quality_model
from tidegauge.llm.suffix_dedup import remove_repeated_spans
from tidegauge.llm.workspace import SaveFn, persist_result, workspace
from tidegauge.session import build_session
from tidegauge.sources.tables import read_table, table_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents in `sf_dir` and drop the documents it rejects."""
    return keep_good_documents(docs, train_quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard >= 0.8 on five-word shingles), keeping the smallest id per connected component."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated spans of 200 bytes or more, and drop documents that end up empty."""
    return remove_repeated_spans(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table, allowing for a few word substitutions."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences, with no duplicate source or text within a sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared directory."""
    with workspace(spark, "corpus_pipeline") as save:
        stage_name, pack = STAGES[-1]
        return persist_result(
            pack(spark, _clean_documents(spark, sf_dir, save), sf_dir), stage_name
        )


def _clean_documents(spark: SparkSession, sf_dir: str, save: SaveFn) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, sf_dir))
    return docs


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Write the cleaned `documents` of a corpus and their `placements` in sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the two results")
    args = parser.parse_args(arguments)
    spark = spark or build_session("corpus pipeline")
    with workspace(spark, "corpus_pipeline") as save:
        docs = _clean_documents(spark, args.corpus, save)
        docs.write.parquet(table_path(args.output, "documents"))
        pack_sequences(spark, docs, args.corpus).write.parquet(
            table_path(args.output, "placements")
        )


if __name__ == "__main__":
    main()
