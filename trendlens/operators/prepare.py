"""Typing of landed snapshot text, reject rows and row counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.parsing import (
    parse_count,
    parse_flag,
    parse_publish_time,
    parse_trending_date,
)
from trendlens.operators.joins import MAX_BROADCAST_ROWS, with_category
from trendlens.schema import CHECKED_COLUMNS, COUNTER_COLUMNS, FLAG_COLUMNS, RAW_COLUMNS, TYPED_COLUMNS


def _typed_expressions() -> dict:
    exprs = {c: parse_count(c) for c in COUNTER_COLUMNS}
    exprs.update({c: parse_flag(c) for c in FLAG_COLUMNS})
    exprs["trending_date"] = parse_trending_date("trending_date")
    exprs["publish_time"] = parse_publish_time("publish_time")
    return exprs


def normalize(raw: DataFrame) -> DataFrame:
    """Type the eight checked columns; all other columns keep their text."""
    return raw.withColumns(_typed_expressions())


def type_snapshots(raw: DataFrame, categories: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Raw snapshot text to the typed row set every ranking starts from.

    One output row per input row (repeats kept), with the category name attached
    by an exact-text left join.  Only the columns the analysis needs are read, so
    the scan prunes thumbnails and descriptions.
    """
    needed = [c for c in RAW_COLUMNS if c in TYPED_COLUMNS]
    typed = normalize(raw.select(*needed))
    return with_category(typed, categories, max_broadcast_rows).select(*TYPED_COLUMNS)


def failing_names(flags: list):
    """Array of the non-NULL names among ``flags``, in order; NULL when there are none.

    Built with ``concat_ws`` and ``split`` (column names hold no commas), which
    stay in generated code, unlike a lambda over an array.
    """
    joined = F.concat_ws(",", *flags)
    return F.when(joined != "", F.split(joined, ","))


def _bad_columns(exprs: dict):
    return failing_names([F.when(F.col(c).isNotNull() & exprs[c].isNull(), F.lit(c)) for c in CHECKED_COLUMNS])


RAW_PREFIX = "raw_"


def type_and_flag(raw: DataFrame, categories: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Typed columns, the failing column names and, on failing rows, the raw text.

    Lets a single scan produce both the typed table and the reject rows.  The
    raw columns come back prefixed with ``raw_`` and are NULL on rows that type
    cleanly, so the category join and anything after it never copy the text
    (descriptions are most of it) of clean rows.
    """
    exprs = _typed_expressions()
    needed = [c for c in RAW_COLUMNS if c in TYPED_COLUMNS]
    typed = raw.select(
        *[F.col(c).alias(RAW_PREFIX + c) for c in RAW_COLUMNS],
        *[exprs.get(c, F.col(c)).alias(c) for c in needed],
    )
    # Flags compare the typed columns with their raw text, so each value is
    # parsed once; the optimizer does not inline costly expressions twice.
    flags = [F.when(F.col(RAW_PREFIX + c).isNotNull() & F.col(c).isNull(), F.lit(c)) for c in CHECKED_COLUMNS]
    flagged = typed.withColumn("bad_columns", failing_names(flags))
    failing = F.col("bad_columns").isNotNull()
    slim = flagged.select(
        *needed,
        *[F.when(failing, F.col(RAW_PREFIX + c)).alias(RAW_PREFIX + c) for c in RAW_COLUMNS],
        F.when(failing, F.col("bad_columns")).alias("bad_columns"),
    )
    return with_category(slim, categories, max_broadcast_rows)


def snapshot_rejects(raw: DataFrame) -> DataFrame:
    """Rows with at least one present value in a checked column that fails typing.

    The raw columns are kept unchanged and ``bad_columns`` names the failing
    columns in checking order.  A blank value counts as a failure; a NULL does not.
    """
    bad = _bad_columns(_typed_expressions())
    return raw.select(*RAW_COLUMNS, bad.alias("bad_columns")).where(F.col("bad_columns").isNotNull())


def row_counts(raw: DataFrame, categories: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """One row: category rows and snapshot rows after the category left join.

    Both counts come out of one aggregate over a tagged union, so no cross join of
    one-row results is needed.
    """
    joined = with_category(raw.select("category_id"), categories, max_broadcast_rows)
    tagged = categories.select(F.lit("c").alias("_side")).unionByName(joined.select(F.lit("s").alias("_side")))
    return tagged.agg(
        F.count(F.when(F.col("_side") == "c", 1)).cast("bigint").alias("category_rows"),
        F.count(F.when(F.col("_side") == "s", 1)).cast("bigint").alias("snapshot_rows"),
    )


def comments_enabled(df: DataFrame) -> DataFrame:
    """Rows whose comments are known to be enabled; NULL flags are dropped too."""
    return df.where(~F.col("comments_disabled"))


def ratings_enabled(df: DataFrame) -> DataFrame:
    """Rows whose ratings are known to be enabled; NULL flags are dropped too."""
    return df.where(~F.col("ratings_disabled"))


def at_least(df: DataFrame, metric, threshold: float) -> DataFrame:
    """Rows whose ``metric`` is at least ``threshold`` (inclusive); NULL metrics are dropped."""
    m = F.col(metric) if isinstance(metric, str) else metric
    return df.where(m >= F.lit(threshold))
