"""Test helpers and small corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Documents = list[tuple[int | None, str | None]]

# Column names used internally by the operators.
CONFLICTING_COLUMNS = (
    "row document block copies size node root first digest variant hash draw group cell count spans steps tree "
    "start end window position score lang_pred fingerprint shard slot host path rule verdict sequence_id offset"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words. A smaller vocabulary produces more repetition."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{seed}at{position}"
    return " ".join(words)


def make_edge_case_documents() -> Documents:
    """Return rows covering nulls, empty and very long texts, duplicate texts, rows and IDs, and min/max IDs."""
    text = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    return [
        (5, None),
        (6, ""),
        (7, " \t\n\n "),
        (None, None),
        (None, text),
        (None, generate_text(3, 40)),
        (9, text),
        (8, text),
        (8, text),
        (10, text.upper()),
        (11, generate_text(4, 30)),
        (11, generate_text(5, 30)),
        (12, long_text),
        (13, f"{long_text[:900]}\n\n{text}"),
        (14, "Été ÉTÉ été 𝄞 naïve 中文 \x00 " * 12),
        (15, "z" * 3000),
        (-(2**63), "one"),
        (2**63 - 1, "One"),
    ]


def documents(
    spark: SparkSession, rows: Documents, id_column: str = "doc_id"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    df = spark.createDataFrame(pa.table({id_column: ids, "text": texts})).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def stored(
    corpus_dir: str,
    table: str = "documents",
    columns: Sequence[str] = ("doc_id", "text"),
) -> list[tuple]:
    """Read a Parquet table from a corpus directory as tuples, without Spark."""
    rows = pq.read_table(
        f"{corpus_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Convert rows to a multiset of nested tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(
            to_hashable,
            (
                rows.select(*columns or "*").collect()
                if isinstance(rows, DataFrame)
                else rows
            ),
        )
    )


def split_words(
    text: str | None, pattern: str = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> tuple[str, ...]:
    """Tokenize text into words, lowercasing ASCII letters only."""
    return tuple(re.findall(pattern, (text or "").encode().lower().decode()))


def find_consecutive_runs(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Return the maximal runs of consecutive integers as half-open intervals."""
    positions = set(positions)
    starts, ends = (
        sorted(pos for pos in positions if pos + step not in positions)
        for step in (-1, 1)
    )
    return [(start, end + 1) for start, end in zip(starts, ends)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_size_estimate_digits(df: DataFrame) -> int:
    """Return the number of digits in the optimizer's ``sizeInBytes`` estimate."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    exponent_match = re.search(r"E\+(\d+)", stats.toString())
    return (
        int(exponent_match[1]) + 1 if exponent_match else len(str(stats.sizeInBytes()))
    )
