"""Dashboard-style search queries over the accidents."""

from pyspark.sql import DataFrame, SparkSession

from roadlake.operators import search
from roadlake.operators.records import with_hour
from roadlake.sources.tables import read_table


def _read_accidents_and_searches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "accidents"), read_table(
        spark, data_dir, "saved_searches"
    )


def search_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 2008-2018 daytime accidents on streets, avenues and alleys in Paris and its north-eastern suburbs."""
    hits_df = search.search_documents(
        with_hour(read_table(spark, data_dir, "accidents")),
        terms={"dep": ["75", "93"], "gps": ["M"]},
        ranges={
            "an": (2008, 2018),
            "lat": (48.8, 48.95),
            "lon": (2.2, 2.45),
            "hour": (7, 19),
        },
        text="rue avenue allée",
    )
    return hits_df.select("num_acc", "an", "dep", "com", "adr", "hour", "lat", "lon")


def run_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count and first five matching accidents for each saved search."""
    return search.run_saved_searches(
        *_read_accidents_and_searches(spark, data_dir), n_first=5
    )


def rank_address_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten addresses for each saved search, ranked by relevance to its search terms."""
    return search.rank_address_matches(
        *_read_accidents_and_searches(spark, data_dir), k=10
    )
