"""Match readings and scores to reported fault periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.domain import UNKNOWN_SCENARIO
from gaugeloom.functions import clock
from gaugeloom.functions.sensors import has_machine_and_timestamp
from gaugeloom.operators.series import build_series
from gaugeloom.operators.skew import can_broadcast, estimate_row_bytes
from gaugeloom.operators.temporal import as_of
from gaugeloom.sources.workspace import materialise

REPORT_COLUMNS = ("report_id", "scenario", "started_at")

# The broadcast join compares a row with every span of its machine and minute, so it is used only up to this limit.
_MOST_SPANS_PER_MINUTE = 64

# Prefilter for the as-of join: bitmap size in 64-bit words, and the duration at which a report flags its whole machine.
_SCREEN_WORDS = 2**21
_LONG_REPORT_MINUTES = 24 * 60


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that have a machine ID and a positive duration."""
    return reports.filter(
        F.col("machine_id").isNotNull() & (F.col("started_at") < F.col("ended_at"))
    ).select("machine_id", *REPORT_COLUMNS, "ended_at")


def mark_faults(df: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``faulty`` and the matching report's :data:`REPORT_COLUMNS`, dropping rows without a machine or timestamp.

    Where reports overlap, the earliest-starting one takes precedence, so no row is duplicated. Report statistics are
    collected first to choose the join strategy. If the reports are few and short, they are broadcast and joined on
    machine and minute, without shuffling ``df``. Otherwise the rows that pass a bitmap prefilter go through an as-of
    join, which handles any number, duration and overlap of reports.
    """
    df = df.filter(has_machine_and_timestamp())
    reports = filter_valid_reports(reports).fillna({"scenario": UNKNOWN_SCENARIO})
    first_minute, last_minute = (
        clock.period_index(name, clock.MINUTE) for name in ("started_at", "ended_at")
    )
    exploded_bytes = (last_minute - first_minute + 1.0) * estimate_row_bytes(reports)
    report_count, max_spans_per_minute, total_bytes = (
        reports.groupBy("machine_id", last_minute)
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("ended_at").alias("spans"),
            F.sum(exploded_bytes).alias("bytes"),
        )
        .agg(F.sum("reports"), F.max("spans"), F.sum("bytes"))
        .fillna(0)
        .first()
    )
    spans = _trim_overlapping_reports(reports, report_count)
    if max_spans_per_minute <= _MOST_SPANS_PER_MINUTE and can_broadcast(
        df.sparkSession, total_bytes
    ):
        joined = _join_by_minute(df, spans)
    else:
        flagged = _add_prefilter_flag(df, reports)
        candidates = as_of(
            flagged.filter("_near"),
            spans.withColumnRenamed("span_start", "ts"),
            ["machine_id"],
        )
        joined = candidates.unionByName(
            flagged.filter("NOT _near"), allowMissingColumns=True
        )
    is_faulty = (F.col("ts") < F.col("ended_at")).eqNullSafe(True)
    report_columns = [
        F.when(is_faulty, F.col(name)).alias(name) for name in REPORT_COLUMNS
    ]
    return joined.select(*df.columns, is_faulty.alias("faulty"), *report_columns)


def find_first_events_in_period(
    reports: DataFrame, events: DataFrame, keys: list[str]
) -> DataFrame:
    """Add the time of the first event of each type in each report's period, or null if there is none.

    Overlapping reports are matched independently. ``events`` has the ``keys``, ``ts``, and one column per event type
    that holds ``ts`` where the row is of that type.
    """
    event_columns = [name for name in events.columns if name not in (*keys, "ts")]
    joined = as_of(
        reports,
        events.withColumnRenamed("ts", "started_at"),
        keys,
        "started_at",
        forward=True,
    )
    return joined.withColumns(
        {
            name: F.when(F.col(name) < F.col("ended_at"), F.col(name))
            for name in event_columns
        }
    )


def _trim_overlapping_reports(reports: DataFrame, report_count: int) -> DataFrame:
    """Trim each report to the interval, beginning at ``span_start``, that no earlier-starting report covers."""
    return (
        build_series(
            reports, ["machine_id"], ["started_at", "report_id"], longest=report_count
        )
        .running_max({"covered_until": F.col("ended_at")}, inclusive=False)
        .rows.withColumn("span_start", F.greatest("started_at", "covered_until"))
        .filter(F.col("span_start") < F.col("ended_at"))
        .drop("covered_until")
    )


def _add_prefilter_flag(df: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``_near``, true for every row whose machine has a report in the same minute. False positives are possible.

    As in a Bloom filter, each reported (machine, minute) sets a hashed bit in a fixed-size broadcast bitmap. The false
    positive rate rises as the bitmap fills. A long report sets one bit for its machine instead, using a null minute.
    """

    def hash_to_word_and_bit(minute: Column) -> tuple[Column, Column]:
        digest = F.xxhash64("machine_id", minute)
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), digest.bitwiseAND(63).cast("int")
        )
        return F.pmod(F.shiftright(digest, 6), _SCREEN_WORDS), bit_mask

    first_minute, last_minute = (
        clock.period_index(name, clock.MINUTE) for name in ("started_at", "ended_at")
    )
    minutes = F.explode_outer(
        F.when(
            last_minute - first_minute < _LONG_REPORT_MINUTES,
            F.sequence(first_minute, last_minute),
        )
    )
    word_index, bit_mask = hash_to_word_and_bit(F.col("minute"))
    grouped_by_word = reports.withColumn("minute", minutes).groupBy(
        word_index.alias("_word")
    )
    bitmap = F.broadcast(
        materialise(grouped_by_word.agg(F.bit_or(bit_mask).alias("_bits")))
    )
    flagged = df.withColumn("_near", F.lit(False))
    for word_index, bit_mask in map(
        hash_to_word_and_bit, (clock.period_index("ts", clock.MINUTE), F.lit(None))
    ):
        is_candidate = F.col("_near") | F.col("_bits").bitwiseAND(bit_mask).eqNullSafe(
            bit_mask
        )
        probed = flagged.withColumn("_word", word_index).join(bitmap, "_word", "left")
        flagged = probed.withColumn("_near", is_candidate).drop("_word", "_bits")
    return flagged


def _join_by_minute(df: DataFrame, spans: DataFrame) -> DataFrame:
    minutes = F.sequence(
        clock.period_index("span_start", clock.MINUTE),
        clock.period_index("ended_at", clock.MINUTE),
    )
    spans_by_minute = spans.withColumn("_minute", F.explode(minutes)).withColumnRenamed(
        "machine_id", "_machine"
    )
    join_conditions = [
        F.col("machine_id") == F.col("_machine"),
        clock.period_index("ts", clock.MINUTE) == F.col("_minute"),
        F.col("ts") >= F.col("span_start"),
        F.col("ts") < F.col("ended_at"),
    ]
    return df.join(F.broadcast(spans_by_minute), join_conditions, "left")
