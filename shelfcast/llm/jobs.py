"""Jobs that run the corpus operators on a directory of Parquet tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad

from shelfcast.llm.embedding_dedup import embedding_near_duplicates
from shelfcast.llm.html_text import with_main_text
from shelfcast.llm.language import LanguageIdentifier
from shelfcast.llm.neighbours import VectorIndex
from shelfcast.llm.packing import PackingSettings, tokenize_and_chunk, pack_sequences
from shelfcast.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from shelfcast.llm.segmentation import sample_segmentations
from shelfcast.llm.simhash import near_duplicates
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.tokenization import resolve_tokenizer_path
from shelfcast.llm.toxicity import ToxicityScorer
from shelfcast.sources.folders import Folder

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
EOD_TOKEN_ID = 2
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
TOXICITY_THRESHOLD = 0.3


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = with_main_text(
        ensure_parallelism(read_table(spark, input_dir, "pages"), "page_id")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Index all embeddings and find the nearest neighbours of those whose id is a multiple of ``QUERY_STRIDE``."""
    vectors = read_table(spark, input_dir, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def simhash_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's hex-encoded SimHash fingerprint and its near-duplicate cluster."""
    components = near_duplicates(_read_documents(spark, input_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def sampled_segmentations(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document, with their inclusion scores."""
    return sample_segmentations(
        _read_documents(spark, input_dir),
        resolve_tokenizer_path(PIECE_TOKENIZER_FILE, tokenizer_dir),
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the same corpus."""
    docs = _read_documents(spark, input_dir)
    scored = (
        QualityClassifier.fit(docs)
        .score(docs)
        .select("doc_id", col("quality_score").alias("score"))
    )
    return scored.withColumn("kept", col("score") >= QUALITY_THRESHOLD)


def embedding_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label by cosine similarity, and flag one per cluster to keep."""
    return embedding_near_duplicates(read_table(spark, input_dir, "embeddings"))


def packed_documents(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build a plan for packing all documents into training sequences."""
    return packing_plan(_read_documents(spark, input_dir), tokenizer_dir)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document for toxicity with a model fitted on the training split's labels."""
    docs = _read_documents(spark, input_dir)
    scorer = ToxicityScorer.fit(
        docs, read_table(spark, input_dir, "labels").filter(~is_held_out())
    )
    scored = scorer.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), col("toxicity").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify each document's languages with a model fitted on the training split."""
    docs = _read_documents(spark, input_dir)
    predictions = LanguageIdentifier.fit(docs.filter(~is_held_out())).identify(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "languages"
    )


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    counts = count_tokens(
        _read_documents(spark, input_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset of each document chunk, with a checksum in place of its token ids."""
    chunks = tokenize_and_chunk(
        docs,
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
        CONTEXT_TOKENS,
        EOD_TOKEN_ID,
    )
    return pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        PackingSettings(capacity=CONTEXT_TOKENS),
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split, whose labels are reserved for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``input_dir``."""
    return (Folder(spark, input_dir) / f"{name}.parquet").read_table()


def ensure_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a stored table if its scan has fewer partitions than cores; otherwise return it unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, partition_key)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, input_dir, "documents"), "doc_id")
