"""Accident search by keyword, numeric range, address word and bounding box."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    array_size,
    array_union,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from roadlake.functions.geo import is_valid_point
from roadlake.functions.text import words
from roadlake.operators.frames import with_column_no_pushdown
from roadlake.operators.joins import Lookup
from roadlake.operators.ranking import collect_k_smallest, top_k_rows
from roadlake.operators.records import with_hour

# BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75
# Scores that agree to this many decimals are ties.
SCORE_DECIMALS = 9
# Saved searches are indexed in one-degree and one-year buckets within these ranges.
_BAND_RANGES = {"lat": (-90, 90), "lon": (-180, 180), "an": (1999, 2099)}


def search_documents(
    df: DataFrame,
    terms: Mapping[str, Sequence[str]] | None = None,
    ranges: Mapping[str, tuple[float, float]] | None = None,
    text: str | None = None,
) -> DataFrame:
    """Return rows matching one of each column's terms, all inclusive ranges, and any word of ``text`` in ``adr``.

    For a bounding box, pass ranges on ``lat`` and ``lon``. Term and range filters are pushed down to the scan.
    """
    conditions = [
        col(name).isin(list(values)) for name, values in (terms or {}).items()
    ]
    conditions += [
        col(name).between(low, high) for name, (low, high) in (ranges or {}).items()
    ]
    if text is not None:
        conditions.append(arrays_overlap(words(col("adr")), words(lit(text))))
    return df.where(reduce(and_, conditions, lit(True)))


def _key(prefix: str, value: Column) -> Column:
    # The colon prevents collisions with words, which are used as keys without a prefix.
    return concat_ws("", lit(f"{prefix}:"), value.cast("string"))


def _band(name: str, value: Column) -> Column:
    """Bucket a value by whole degree or year, clamping out-of-range values to the first or last bucket."""
    min_value, max_value = _BAND_RANGES[name]
    return floor(least(greatest(value, lit(min_value)), lit(max_value)))


def _within(value: Column, low: str, high: str) -> Column:
    return (col(low).isNull() | (value >= col(low))) & (
        col(high).isNull() | (value <= col(high))
    )


def _index_saved_searches(searches: DataFrame) -> Lookup:
    """Index each saved search by the keys of its most selective condition; every hit has at least one of them."""

    def build_keys(prefix: str, values: Column) -> Column:
        return transform(values, lambda value: _key(prefix, value))

    def build_range_case(name: str, low: str, high: str) -> tuple[Column, Column]:
        bounds = (
            coalesce(bound, lit(default))
            for bound, default in zip((low, high), _BAND_RANGES[name])
        )
        is_bounded = col(low).isNotNull() | col(high).isNotNull()
        return is_bounded, build_keys(
            name, sequence(*[_band(name, bound) for bound in bounds])
        )

    hours = F.filter(
        array_append(sequence(lit(0), lit(23)), lit(None).cast("int")),
        lambda hour: _within(hour, "hour_from", "hour_to"),
    )
    index_keys = (
        when(col("terms").isNotNull(), col("terms"))
        .when(
            array_size("deps") > 0,
            build_keys("dep", array_distinct(array_compact("deps"))),
        )
        .when(*build_range_case("lat", "box.south", "box.north"))
        .when(*build_range_case("lon", "box.west", "box.east"))
        .when(*build_range_case("an", "an_from", "an_to"))
        .otherwise(build_keys("hour", hours))
    )
    parsed = searches.withColumn("terms", array_distinct(words(col("words")))).drop(
        "words"
    )
    return Lookup.of(parsed.withColumn("key", explode(index_keys)))


def _is_first_shared_word() -> Column:
    """Deduplicate address-search pairs, which join once per shared word, by matching only the smallest word."""
    return col("key") == array_min(array_intersect("terms", "address_words"))


def match_saved_searches(accidents: DataFrame, searches: DataFrame) -> DataFrame:
    """Return every (``search_id``, ``num_acc``) pair where the accident meets all the search's conditions.

    An accident is tested only against the searches indexed by its words, department, location, year or hour.
    """
    accident_keys = [_key(name, col(name)) for name in ("dep", "hour")]
    accident_keys += [_key(name, _band(name, col(name))) for name in _BAND_RANGES]
    keyed = (
        with_hour(accidents.where(is_valid_point()))
        .select("num_acc", "dep", "an", "hour", "lat", "lon", "adr")
        .withColumn("address_words", words(coalesce("adr", lit(""))))
        .withColumn("key", explode(array_union("address_words", array(*accident_keys))))
    )
    no_department_filter = coalesce(array_size("deps"), lit(0)) == 0
    is_hit = (
        _within(col("an"), "an_from", "an_to")
        & _within(col("hour"), "hour_from", "hour_to")
        & _within(col("lat"), "box.south", "box.north")
        & _within(col("lon"), "box.west", "box.east")
        & (no_department_filter | array_contains("deps", col("dep")))
        & (col("terms").isNull() | _is_first_shared_word())
    )
    return (
        _index_saved_searches(searches)
        .attach(keyed, ["key"], "inner")
        .where(is_hit)
        .select("search_id", "num_acc")
    )


def run_saved_searches(
    accidents: DataFrame, searches: DataFrame, n_first: int
) -> DataFrame:
    """Return each saved search's ``n_hits`` and its ``n_first`` smallest matching accident IDs as ``first_hits``."""
    first_hits = array_join(collect_k_smallest("num_acc", n_first), ",").alias(
        "first_hits"
    )
    hits = (
        match_saved_searches(accidents, searches)
        .groupBy("search_id")
        .agg(count("*").alias("n_hits"), first_hits)
    )
    results = searches.select("search_id").join(hits, "search_id", "left")
    return results.fillna({"n_hits": 0, "first_hits": ""})


def _index_searches_with_idf(
    documents: DataFrame, searches: DataFrame
) -> tuple[Lookup, float | None]:
    """Return the searches indexed by term, each with its IDF weights (``rarities``), and the mean address length."""
    query_terms = searches.select(
        "search_id", explode(array_distinct(words(col("words")))).alias("key")
    )
    # An empty-string sentinel term is added to every document to compute corpus totals in the same pass.
    vocabulary = query_terms.select(
        explode(array("key", lit(""))).alias("key")
    ).distinct()
    doc_terms = documents.select(
        size("address_words").alias("length"),
        explode(array_union("address_words", lit([""]))).alias("key"),
    )
    doc_frequencies = Lookup.of(
        Lookup.of(vocabulary)
        .attach(doc_terms, ["key"], "left_semi")
        .groupBy("key")
        .agg(count("*").alias("n_holding"), avg("length").alias("mean_length"))
    )
    corpus_stats = doc_frequencies.table.where(col("key") == "")
    n_documents, mean_length = corpus_stats.agg(
        F.max("n_holding"), F.max("mean_length")
    ).first()
    idf = log(
        1 + (lit(n_documents) - col("n_holding") + 0.5) / (col("n_holding") + 0.5)
    )
    weighted_searches = (
        doc_frequencies.attach(query_terms, ["key"], "inner")
        .groupBy("search_id")
        .agg(
            sort_array(collect_list(struct("key", idf.alias("rarity")))).alias(
                "rarities"
            )
        )
        .withColumn("terms", col("rarities.key"))
    )
    return Lookup.of(weighted_searches.withColumn("key", explode("terms"))), mean_length


def rank_address_matches(
    accidents: DataFrame, searches: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` addresses by BM25 ``score`` for the terms of each saved search.

    All terms of a search are scored map-side, so only each task's top results are shuffled.
    """
    addresses = accidents.where(col("adr").isNotNull()).select("num_acc", "adr")
    doc_length = size("address_words")
    documents = with_column_no_pushdown(
        addresses, "address_words", words(col("adr"))
    ).where(doc_length > 0)
    search_index, mean_length = _index_searches_with_idf(documents, searches)
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * doc_length / lit(mean_length))

    def add_term_score(score: Column, term: Column) -> Column:
        term_frequency = doc_length - size(array_remove("address_words", term["key"]))
        return score + term["rarity"] * term_frequency / (term_frequency + length_norm)

    scored = (
        search_index.attach(
            documents.withColumn("key", explode(array_distinct("address_words"))),
            ["key"],
            "inner",
        )
        .where(_is_first_shared_word())
        .select(
            "search_id",
            "num_acc",
            "adr",
            aggregate("rarities", lit(0.0), add_term_score).alias("score"),
        )
    )
    order_by = [F.round("score", SCORE_DECIMALS).desc(), "num_acc"]
    top_hits = top_k_rows(scored, order_by, k, "hit_rank", ["search_id"])
    return top_hits.select("search_id", "hit_rank", "num_acc", "adr", "score")
