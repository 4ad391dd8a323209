"""Named queries over a corpus folder that contains ``documents``, ``benchmark`` and ``pages`` as ``<name>.parquet``.

Each query applies one operator with its production settings to a whole table and returns compact result columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeloom.llm import (
    backoff,
    credentials,
    decontamination,
    jaccard,
    language,
    packing,
    repeats,
    sharding,
    urls,
)
from gaugeloom.llm.documents import text_or_empty
from gaugeloom.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path

SHARDS = 24
SEQUENCE_TOKENS = 2048
VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document. A quarter of them are ``held_out`` from training for evaluation."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus_table(spark, folder, "documents").withColumn(
        "held_out", held_out
    )
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def trigram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model. Junk scores poorly and duplicates abnormally well."""
    return backoff.compute_backoff_scores(read_corpus_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes across the corpus; return per-document removal counts and a digest of the rest."""
    return repeats.remove_duplicate_substrings(
        read_corpus_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and which rule matched."""
    pages = read_corpus_table(spark, folder, "pages")
    return urls.apply_url_rules(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def credential_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of ``strong`` findings, plus all findings as ``kind:start:end``.

    A strong finding spans its whole match, so for an assignment it includes the variable name.
    """
    patterns = [
        pattern._replace(whole_match=pattern.strong)
        for pattern in credentials.CREDENTIAL_PATTERNS
    ]
    strong_kinds = [pattern.name for pattern in patterns if pattern.strong]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return credentials.find_credentials(
        read_corpus_table(spark, folder, "documents"), kinds=patterns
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in strong_kinds
        ),
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot by id, and also report its shard after adding one more shard."""
    doc_metadata = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = sharding.shard_for_key(F.col("doc_id"), SHARDS + 1)
    return sharding.assign_shards(doc_metadata, SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 over four-word shingles."""
    return jaccard.near_copy_groups(
        read_corpus_table(spark, folder, "documents"), words=4, threshold=0.85
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which items they match."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("items").cast("array<string>"))
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", item_ids), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into chunks that fit a training sequence, each with its token ``ids`` and their checksum."""
    chunks = tokenize_and_chunk(
        docs,
        resolve_tokenizer_path(VOCABULARY),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
        by_word=True,
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset of every document chunk, with a checksum in place of its token ids."""
    return packing.pack_pieces(
        training_pieces(read_corpus_table(spark, folder, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )
