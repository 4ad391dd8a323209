"""Column expressions and joins shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.operators.skew import can_broadcast
from gaugeloom.sources.workspace import materialise

# Rows are exploded in two stages, so that a high repeat count does not create one huge array.
_REPEAT_CHUNK_SIZE = 2**16


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, cast to long, and ``text``, with nulls replaced by empty strings."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def document_key() -> Column:
    """Build a null-safe join key from the id and a text hash, which distinguishes documents with duplicate or null ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("variant"),
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column."""
    remaining = F.explode(
        F.sequence(F.col(count_col), F.lit(1), F.lit(-_REPEAT_CHUNK_SIZE))
    )
    index_in_chunk = F.explode(
        F.sequence(F.lit(1), F.least(count_col, F.lit(_REPEAT_CHUNK_SIZE)))
    )
    return (
        df.withColumn(count_col, remaining)
        .withColumn(count_col, index_in_chunk)
        .drop(count_col)
    )


def nest_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def row_hash() -> Column:
    """Hash the ``row`` struct via its JSON representation, since Spark cannot hash maps or variants."""
    return F.xxhash64(F.to_json("row"))


def unnest_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``columns``, replacing any fields with the same name."""
    retained_fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in map(str.lower, columns)
    ]
    output_columns = {name: F.col("row")[name] for name in retained_fields} | columns
    return df.select(*(column.alias(name) for name, column in output_columns.items()))


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Nest ``docs`` with :func:`nest_rows` and join ``findings`` on its ``document`` column, a :func:`document_key`.

    The size of the findings is estimated as twice their JSON byte length. If small enough, they are broadcast to avoid
    shuffling the document text.
    """
    findings = materialise(findings)
    estimated_bytes = findings.agg(
        2 * F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()[0]
    strategy = (
        "broadcast" if can_broadcast(docs.sparkSession, estimated_bytes) else "merge"
    )
    return nest_rows(docs, document=document_key()).join(
        findings.hint(strategy), "document", how
    )


def revise_texts(
    docs: DataFrame, findings: DataFrame, revise: Callable[[Column], Column]
) -> DataFrame:
    """Replace ``text`` with ``revise(text)`` in the documents listed in ``findings``, preserving all rows and columns.

    ``findings`` must have at most one row per document. ``revise`` is applied after :func:`join_findings`, so it can
    reference the findings' columns. If present, ``n_chars`` is updated to match the new text.
    """
    joined = join_findings(docs, findings.withColumn("found", F.lit(True)), "left")
    length_type = dict(docs.dtypes).get("n_chars")

    def with_text(text: Column) -> Column:
        row = F.col("row").withField("text", text)
        return (
            row.withField("n_chars", F.length(text).cast(length_type))
            if length_type
            else row
        )

    row = F.when(
        F.col("found"), bind_once(revise(F.col("row")["text"]), with_text)
    ).otherwise(F.col("row"))
    return joined.select(row.alias("row")).select("row.*")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]
