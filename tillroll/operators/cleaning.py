"""Silver: the six removal rules, the return flag, and accounting for every removed row.

Rules, in the order a removal is charged:

1. no customer    -- ``customer_id`` is NULL
2. cancelled      -- ``invoice_id`` is NULL or starts with upper-case ``C``
3. price          -- ``price`` is NULL or not positive
4. duplicate      -- rows equal in all eight source columns (NULLs equal) keep one copy
5. outlier        -- ``quantity`` is NULL or outside ``-threshold..threshold``
6. no description -- ``description`` is NULL

Rules 1-3, 5 and 6 look at one row, so the set of surviving rows does not
depend on the order; the order only decides which rule a removed row is
charged to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schema import BRONZE_COLUMNS, SILVER_COLUMNS
from tillroll.session import stored
from tillroll.sources.layers import by_month

OUTLIER_THRESHOLD = 10000
CANCEL_PREFIX = "C"
COPIES_AT_ONCE = 100_000  # removed copies of one line that a task writes out together

# Names of the rules as removed rows are labelled, in charging order.
RULE_NAMES = ["no customer", "cancelled", "price", "duplicate", "outlier", "no description"]

# Metric names of the quality report, in report order.
REPORT_METRICS = [
    "Bronze rows", "Removed: no customer", "Removed: cancelled", "Removed: price",
    "Removed: duplicate", "Removed: outlier", "Removed: no description",
    "Silver rows", "Total removed", "Retention percent",
]


def has_customer() -> Column:
    return F.col("customer_id").isNotNull()


def not_cancelled(prefix: str = CANCEL_PREFIX) -> Column:
    return F.col("invoice_id").isNotNull() & ~F.col("invoice_id").startswith(prefix)


def valid_price() -> Column:
    return F.coalesce(F.col("price") > 0, F.lit(False))


def within_quantity(threshold: int = OUTLIER_THRESHOLD) -> Column:
    return F.coalesce(F.col("quantity").between(-threshold, threshold), F.lit(False))


def has_description() -> Column:
    return F.col("description").isNotNull()


def drop_missing_customer(df: DataFrame) -> DataFrame:
    return df.where(has_customer())


def drop_cancelled(df: DataFrame, prefix: str = CANCEL_PREFIX) -> DataFrame:
    return df.where(not_cancelled(prefix))


def drop_invalid_price(df: DataFrame) -> DataFrame:
    return df.where(valid_price())


def drop_duplicate_lines(df: DataFrame) -> DataFrame:
    """Whole-row dedup over the bronze columns (year and month follow the time).

    Planned as a grouping aggregate, so copies collapse map-side before the
    shuffle: a group of copies holding a large share of rows costs no more
    than one row per input task.
    """
    return df.dropDuplicates(BRONZE_COLUMNS)


def drop_quantity_outliers(df: DataFrame, threshold: int = OUTLIER_THRESHOLD) -> DataFrame:
    return df.where(within_quantity(threshold))


def drop_missing_description(df: DataFrame) -> DataFrame:
    return df.where(has_description())


def flag_returns(df: DataFrame) -> DataFrame:
    """``is_return = quantity < 0``; a NULL quantity gives false; drops nothing."""
    return df.withColumn("is_return", F.coalesce(F.col("quantity") < 0, F.lit(False)))


def silver_lines(bronze: DataFrame, threshold: int = OUTLIER_THRESHOLD,
                 prefix: str = CANCEL_PREFIX) -> DataFrame:
    """The cleaned lines: rules 1-6 in order, then the return flag.

    One shuffle (the dedup); the row filters before it are pushed into the
    scan, and Catalyst moves rules 5 and 6 below the dedup as well, since they
    read only grouping columns.
    """
    out = (bronze.select(*BRONZE_COLUMNS)
           .transform(drop_missing_customer)
           .transform(drop_cancelled, prefix)
           .transform(drop_invalid_price)
           .transform(drop_duplicate_lines)
           .transform(drop_quantity_outliers, threshold)
           .transform(drop_missing_description)
           .transform(flag_returns))
    return out.select(*SILVER_COLUMNS)


def first_row_rule(prefix: str) -> Column:
    """Rule (1-3) a row fails first, or NULL when it passes all three."""
    return (F.when(~has_customer(), F.lit(RULE_NAMES[0]))
             .when(~not_cancelled(prefix), F.lit(RULE_NAMES[1]))
             .when(~valid_price(), F.lit(RULE_NAMES[2])))


def kept_copy_rule(threshold: int) -> Column:
    """Rule (5-6) the kept copy of a duplicate group fails, or NULL if it survives."""
    return (F.when(~within_quantity(threshold), F.lit(RULE_NAMES[4]))
             .when(~has_description(), F.lit(RULE_NAMES[5])))


def line_groups(bronze: DataFrame, threshold: int = OUTLIER_THRESHOLD,
                prefix: str = CANCEL_PREFIX) -> DataFrame:
    """The lines that pass rules 1-3, one row per group of equal lines.

    ``copies`` counts the lines of the group and ``kept_rule`` names the rule (5 or 6) that
    the kept one fails, if any.  Copies collapse before the shuffle.
    """
    return (bronze.where(has_customer() & not_cancelled(prefix) & valid_price())
                  .groupBy(*BRONZE_COLUMNS).agg(F.count("*").alias("copies"))
                  .withColumn("kept_rule", kept_copy_rule(threshold)))


def quality_report(bronze: DataFrame, threshold: int = OUTLIER_THRESHOLD,
                   prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Ten (metric, count) rows accounting for every bronze row."""
    return _report(bronze, line_groups(bronze, threshold, prefix), prefix)


def _report(bronze: DataFrame, groups: DataFrame, prefix: str) -> DataFrame:
    """The quality report, from the rows that fail rules 1-3 and the groups of the others.

    A group of ``n`` copies charges ``n - 1`` to duplicates and its kept copy
    to rule 5, rule 6 or the silver count.
    """
    tagged = bronze.select(first_row_rule(prefix).alias("rule"))
    row_level = tagged.agg(F.count("*").alias("bronze"), *[
        F.count_if(F.col("rule") == name).alias(f"r{i}") for i, name in enumerate(RULE_NAMES[:3], start=1)])
    group_level = groups.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("r4"),
        F.count_if(F.col("kept_rule") == RULE_NAMES[4]).alias("r5"),
        F.count_if(F.col("kept_rule") == RULE_NAMES[5]).alias("r6"),
        F.count_if(F.col("kept_rule").isNull()).alias("silver"))
    both = row_level.unionByName(group_level, allowMissingColumns=True)
    return report_rows(both.agg(*[F.sum(c).alias(c) for c in both.columns]))


def report_rows(counts: DataFrame) -> DataFrame:
    """Turn one row of (bronze, r1..r6, silver) counts into the ten report rows."""
    removed = sum((F.col(f"r{i}") for i in range(1, 7)), F.lit(0))
    retention = F.round(F.try_divide(F.col("silver").cast("double"), F.col("bronze").cast("double")) * 100.0, 2)
    values = [F.col("bronze"), F.col("r1"), F.col("r2"), F.col("r3"), F.col("r4"), F.col("r5"),
              F.col("r6"), F.col("silver"), removed, retention]
    pairs = [F.struct(F.lit(i).alias("pos"), F.lit(name).alias("metric"),
                      v.cast("double").alias("count"))
             for i, (name, v) in enumerate(zip(REPORT_METRICS, values))]
    return (counts.select(F.explode(F.array(*pairs)).alias("m"))
                  .select("m.pos", "m.metric", "m.count")
                  .orderBy("pos").drop("pos"))


def removed_lines(bronze: DataFrame, threshold: int = OUTLIER_THRESHOLD,
                  prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Every removed bronze row with the rule charged for it."""
    return _removed(bronze, line_groups(bronze, threshold, prefix), prefix)


def _removed(bronze: DataFrame, groups: DataFrame, prefix: str) -> DataFrame:
    """Removed rows: those that fail rules 1-3, and the removed copies of the groups of the others.

    Copies are identical, so a group gives its line back as often as it was
    removed.  Groups are dealt out by month in blocks of ``COPIES_AT_ONCE`` first: a
    line repeated very often is written by many tasks.
    """
    columns = BRONZE_COLUMNS + ["rule"]
    failing = bronze.withColumn("rule", first_row_rule(prefix)).where("rule IS NOT NULL").select(*columns)
    charges = F.array(
        F.struct(F.lit(RULE_NAMES[3]).alias("rule"), (F.col("copies") - 1).alias("rows")),
        F.struct(F.col("kept_rule").alias("rule"), F.col("kept_rule").isNotNull().cast("bigint").alias("rows")))
    blocks = (groups.withColumn("charge", F.explode(charges)).where("charge.rows > 0")
              .select(*BRONZE_COLUMNS, "charge.*")
              .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("rows") - 1, F.lit(COPIES_AT_ONCE))))
              .transform(by_month, "invoice_id", "stock_code", "start"))
    size = F.least(F.col("rows") - F.col("start"), F.lit(COPIES_AT_ONCE)).cast("int")
    copies = blocks.select(*BRONZE_COLUMNS, F.explode(F.array_repeat("rule", size)).alias("rule"))
    return failing.unionByName(copies)


@dataclass(frozen=True)
class CleaningOutputs:
    """Silver lines, the quality report and the removed lines of one bronze input."""

    silver: DataFrame
    report: DataFrame
    removed: DataFrame


def clean_with_accounting(bronze: DataFrame, threshold: int = OUTLIER_THRESHOLD,
                          prefix: str = CANCEL_PREFIX) -> CleaningOutputs:
    """Silver, quality report and removed lines from a single grouping of the bronze rows.

    The groups are stored laid out by month, and all three results are read from them.
    """
    groups = stored(line_groups(by_month(bronze, "invoice_id", "stock_code"), threshold, prefix), "line_groups")
    silver = flag_returns(groups.where("kept_rule IS NULL")).select(*SILVER_COLUMNS)
    return CleaningOutputs(silver=silver, report=_report(bronze, groups, prefix),
                           removed=_removed(bronze, groups, prefix))
