"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. All stages but the last
preserve the input schema. Null ids, null texts, duplicate rows and empty tables are handled as documented by each
stage's operator; other columns are passed through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeloom.llm import credentials, decontamination, jaccard, language, packing
from gaugeloom.llm.queries import SEQUENCE_TOKENS, read_corpus_table, training_pieces
from gaugeloom.sources.workspace import make_unique_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no language with a probability above 0.5.

    The language model is trained on documents with a ``lang`` label. If none is labelled, all documents are dropped.
    """
    return language.filter_identified_languages(
        docs, language.train_language_model(docs)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_copies(docs, words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in the text. No rows are dropped, and documents without credentials are unchanged."""
    return credentials.redact_credentials(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 2,048 tokens.

    Returns one row per chunk with its token ``ids``; ``packing.assemble_sequences`` concatenates and pads them.
    """
    return packing.pack_documents(docs, training_pieces, SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = make_unique_path(spark, "corpus")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
