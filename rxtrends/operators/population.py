"""Prepare yearly population estimates and join them to monthly rows."""

from collections.abc import Mapping
from datetime import MAXYEAR, MINYEAR

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    format_string,
    raise_error,
    when,
)

from rxtrends import schemas
from rxtrends.session import create_local_dataframe

# Assumed population of England for years not covered by the published estimates.
ASSUMED_POPULATION = {2022: 56550138, 2023: 56550138}


def select_territory_population(
    estimates: DataFrame, territory: str = "enpop"
) -> DataFrame:
    """Select ``(year, population)`` for one territory, reading the year from ``cdid``."""
    year, population = col("cdid"), col(territory)
    valid_df = estimates.where(year.between(MINYEAR, MAXYEAR) & population.isNotNull())
    return valid_df.select(
        year.try_cast("int").alias("year"), population.alias("population")
    )


def extend_population(
    published: DataFrame, assumed: Mapping[int, int] = ASSUMED_POPULATION
) -> DataFrame:
    """Append the assumed years to the published population estimates.

    A duplicate year fails the job, because joining to it would double-count its items.
    """
    assumed_df = create_local_dataframe(
        published.sparkSession, assumed.items(), schemas.POPULATION
    )
    error_msg = format_string("The population of %d is given more than once", "year")
    population = when(count("*") > 1, raise_error(error_msg)).otherwise(
        F.max("population")
    )
    return (
        published.unionByName(assumed_df)
        .groupBy("year")
        .agg(population.alias("population"))
    )


def override_population(
    published: DataFrame, assumed: Mapping[int, int] = ASSUMED_POPULATION
) -> DataFrame:
    """Like :func:`extend_population`, but an assumed year replaces a published one."""
    return extend_population(published.where(~col("year").isin(list(assumed))), assumed)


def join_population(
    df: DataFrame, population: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``year`` and ``population`` to a DataFrame with a ``month`` column.

    The default inner join drops years without a population estimate. ``population`` is safe to
    broadcast: the functions above limit it to at most one row per year from 1 to 9999.
    """
    joined = df.withColumn("year", F.year("month")).join(
        broadcast(population), "year", how
    )
    return joined.selectExpr("* EXCEPT (year, population)", "year", "population")
