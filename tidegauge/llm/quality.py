"""Document quality scoring with a byte-level convolutional network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.byte_cnn import ByteCnn
from tidegauge.llm.texts import make_batch_udf, utf8_bytes
from tidegauge.llm.training import bounded_sample, evenly_spaced_excerpt

QUALITY_THRESHOLD = 0.3


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 4000,
    max_row_bytes: int = 2048,
) -> ByteCnn:
    """Train on the documents (`doc_id`, `text`) labelled 0 or 1 in the `label_col` column of `labels`.

    The training sample has at most `max_rows` documents, each contributing at most `max_row_bytes` from evenly spaced
    offsets. Null ids and other label values are dropped, rows are deduplicated by id, and conflicting labels resolve
    to 0. With no labelled documents, the model scores every text 0.5.
    """
    valid_labels_df = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    training_df = (
        documents.select("doc_id", "text")
        .join(
            F.broadcast(bounded_sample(valid_labels_df, max_rows, "doc_id")), "doc_id"
        )
        .groupBy("doc_id", "label")
        .agg(
            F.max(evenly_spaced_excerpt(utf8_bytes("text"), max_row_bytes)).alias(
                "excerpt"
            )
        )
    )
    sample = sorted(training_df.collect())
    return ByteCnn.fit(
        [bytes(row.excerpt) for row in sample], [row.label for row in sample]
    )


def quality_score(model: ByteCnn, text_col: str = "text") -> Column:
    """Return the probability that the full text has label 1. Null is scored as an empty string.

    No shuffle is required, and texts of any length are passed through the network a few chunks at a time.
    """
    return make_batch_udf("double", model.probabilities)(utf8_bytes(text_col))


def keep_good_documents(
    documents: DataFrame, model: ByteCnn, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter to rows whose text scores at least `min_score`, keeping all columns. Rows are scored independently."""
    return documents.filter(quality_score(model) >= min_score)
