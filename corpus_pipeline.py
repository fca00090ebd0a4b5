"""Corpus pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a SparkSession, the previous stage's output and the input directory. The filter stages preserve their
input columns. The first stage drops texts that are null or contain no letters, and the third drops duplicate rows.
All four stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.jobs import ensure_parallelism, packing_plan, read_table
from shelfcast.llm.language import LanguageIdentifier
from shelfcast.llm.quality import QualityClassifier
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.sources.scratch import output_folder


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Fit a quality classifier on the unlabeled ``docs`` and drop the documents it rejects."""
    docs = ensure_parallelism(docs, "doc_id")
    return QualityClassifier.fit(docs).accepted(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents whose text matches none of the languages labeled in the ``lang`` column.

    A document's own ``lang`` is ignored at prediction time. If all labels are null, only texts without letters are
    dropped.
    """
    docs = ensure_parallelism(docs, "doc_id")
    return LanguageIdentifier.fit(docs).accepted(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(ensure_parallelism(docs, "doc_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk to a training sequence."""
    return packing_plan(ensure_parallelism(docs, "doc_id"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to a table named after its stage."""
    output = output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = (output / name).write_table(stage(spark, docs, sf_dir))
    return docs
