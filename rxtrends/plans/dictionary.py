"""Drug dictionary of each code's current name and date range, built incrementally by year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    max_by,
    size,
    struct,
    unix_date,
    when,
    year,
)

from rxtrends.functions.numbers import sum_or_zero
from rxtrends.operators.totals import filter_coded_rows
from rxtrends.schemas import DATE, INT, LONG, TEXT, build_schema
from rxtrends.session import checkpointed
from rxtrends.sources.table import Table

DICTIONARY_SCHEMA = build_schema(
    bnf_code=TEXT,
    bnf_name=TEXT,
    first_month=DATE,
    last_month=DATE,
    months_seen=INT,
    items=LONG,
)
# ``named_in`` records the name's source month, so years can be merged in any order.
YEARLY_ENTRIES_SCHEMA = build_schema(*DICTIONARY_SCHEMA, named_in=DATE, year=INT)


def build_yearly_entries(df: DataFrame) -> DataFrame:
    """Build one dictionary entry per drug code and calendar ``year`` in ``df``.

    A code's name is its most frequent non-null description in the latest month that has one.
    Ties resolve to the lexicographically smallest.
    """
    has_name = col("bnf_name").isNotNull()
    sort_key = struct(-unix_date("month"), -col("uses"), "bnf_name")
    return (
        filter_coded_rows(df)
        .groupBy("bnf_code", "month", "bnf_name")
        .agg(count("*").alias("uses"), sum_or_zero("items").alias("items"))
        .groupBy(year("month").alias("year"), "bnf_code")
        .agg(
            F.min(when(has_name, sort_key))["bnf_name"].alias("bnf_name"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            size(collect_set("month")).alias("months_seen"),
            F.sum("items").alias("items"),
            F.max(when(has_name, col("month"))).alias("named_in"),
        )
        .to(YEARLY_ENTRIES_SCHEMA)
    )


def _merge_yearly_entries(entries: DataFrame) -> DataFrame:
    """Aggregate yearly entries into one entry per drug code."""
    return entries.groupBy("bnf_code").agg(
        max_by("bnf_name", "named_in").alias("bnf_name"),
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        F.sum("months_seen").alias("months_seen"),
        F.sum("items").alias("items"),
    )


def _get_distinct_years(entries: DataFrame) -> list[int]:
    return sorted(entries.agg(collect_set("year")).first()[0])


class DrugDictionary:
    """The drug dictionary and its per-year entries, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._codes = Table(spark, f"{root}/codes", DICTIONARY_SCHEMA)
        self._years = Table(
            spark, f"{root}/years", YEARLY_ENTRIES_SCHEMA, "year", layout="balanced"
        )

    def read(self) -> DataFrame:
        """Return one row per drug code, as of the last merge."""
        return self._codes.read()

    def merge(self, df: DataFrame) -> list[int]:
        """Upsert codes from ``df``, which must contain all available data for the years it covers.

        Each calendar year overwrites any earlier batch for that year, so new data is picked up and
        an identical batch is a no-op. Returns the years that changed. Their partitions are written
        last, so an interrupted merge can be completed by rerunning it.
        """
        incoming = checkpointed(build_yearly_entries(df))
        combined = incoming.unionByName(self._years.read(_get_distinct_years(incoming)))
        changed_years = _get_distinct_years(
            combined.groupBy(combined.columns).count().where("count = 1")
        )
        if changed_years:
            is_changed = col("year").isin(changed_years)
            updates = incoming.where(is_changed)
            entries = self._years.read().where(~is_changed).unionByName(updates)
            self._codes.replace_all(_merge_yearly_entries(entries))
            self._years.replace(updates, changed_years)
        return changed_years
