"""Finding benchmark passages in training documents, with built-in functions only.

The benchmark's word windows form a hash set, which is broadcast if its measured size allows and joined with
salted hot keys otherwise. Every window of every document probes the set, and hits are verified word by word.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from roadlake.llm.rows import (
    ROW_KEY,
    let,
    row_key,
    select_with_barrier,
    row_struct,
    text_or_empty,
    join_results,
    replace_text,
)
from roadlake.operators.joins import Lookup
from roadlake.workspace import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# All of ASCII but its letters and digits separates words.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def _words() -> Column:
    return regexp_extract_all(
        translate(text_or_empty(), ascii_uppercase, ascii_lowercase), lit(_WORD), 0
    )


def _explode_windows(texts: DataFrame) -> DataFrame:
    """One row for each ``window`` of ``width`` of a row's ``words``, with its ``first`` word's place from 1."""
    n_windows = size("words") - col("width") + 1
    placed = texts.withColumn(
        "first", explode(when(n_windows > 0, sequence(lit(1), n_windows)))
    )
    cut = placed.withColumns(
        {
            "window": F.slice("words", col("first"), col("width")),
            "n_words": size("words"),
        }
    )
    return cut.withColumn("hash", xxhash64("window")).drop("words")


def _build_window_lookup(benchmark: DataFrame, window_words: int) -> Lookup:
    """For each ``hash``, the benchmark windows that have it, as ``entries`` with their items."""
    items = select_with_barrier(benchmark, "item_id", _words().alias("words")).where(
        size("words") > 0
    )
    windows = _explode_windows(
        items.withColumn("width", least(size("words"), lit(window_words)))
    )
    entries = windows.select(
        "hash", struct(col("window").alias("item_window"), "item_id").alias("entry")
    )
    # In an array, the words stay out of the join key, so that a probe costs one number.
    return Lookup.of(entries.distinct().select("hash", array("entry").alias("entries")))


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """For each document with a hit: ``ROW_KEY``, ``n_words``, the places of its ``hit_words`` and its ``item_ids``."""
    window_set = _build_window_lookup(benchmark, window_words)
    widths = window_set.table.agg(
        collect_set(size(col("entries")[0]["item_window"]))
    ).first()[0]
    texts = select_with_barrier(docs, *row_key(), _words().alias("words"))
    windows = _explode_windows(
        texts.withColumn("width", explode(lit(widths).cast("array<int>")))
    )
    probed = window_set.attach(windows, ["hash"], "inner").select(
        "*", inline("entries")
    )
    verified = probed.where(col("window") == col("item_window"))
    covered = verified.withColumn(
        "place", explode(sequence("first", col("first") + col("width") - 1))
    )
    return materialize(
        covered.groupBy(*ROW_KEY, "n_words").agg(
            sort_array(collect_set("place")).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def _is_contaminated(percent: int) -> Column:
    n_hit = size("hit_words").cast("long")
    return (n_hit > 0) & (100 * n_hit >= percent * col("n_words").cast("long"))


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``hit_words`` (places from 1), ``item_ids`` and ``contaminated``.

    Words are compared without the case of A-Z. A window is ``window_words`` consecutive words of a benchmark
    item, or all words of a shorter one; a document's word is hit if it lies in an occurrence of a window. A
    document is contaminated if it has a hit and at least ``percent`` of its words are hit.

    Null and empty texts have no words and match nothing. A repeated item is listed once, and one with a null
    ``item_id`` hits words but is not listed. Each repeated document gets its own row.
    """
    hits = _find_benchmark_matches(docs, benchmark, window_words).drop("n_words")
    n_words = regexp_count(text_or_empty(), lit(_WORD)).cast("long")
    found = join_results(docs, ["doc_id", n_words.alias("n_words")], hits)
    lists = [coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")]
    return found.select("doc_id", "n_words", *lists).withColumn(
        "contaminated", _is_contaminated(percent)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """The documents that ``contamination`` does not find contaminated, unchanged.

    No text is shuffled as long as the measured list of the others is small enough to broadcast.
    """
    contaminated = (
        _find_benchmark_matches(docs, benchmark, window_words)
        .where(_is_contaminated(percent))
        .select(*ROW_KEY)
    )
    return (
        Lookup.of(contaminated)
        .attach(docs.select(*row_key(), row_struct()), ROW_KEY, "left_anti")
        .select("row.*")
    )


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """All documents, without their hit words and the separators that follow those."""

    def without_hits(words: Column) -> Column:
        kept_places = array_except(sequence(lit(1), size(words)), "hit_words")
        return array_join(
            transform(kept_places, lambda place: element_at(words, place)), ""
        )

    text = col("row.text")
    kept_words = let(
        regexp_extract_all(text, lit(f"{_WORD}[{_SEPARATORS}]*"), 0), without_hits
    )
    cleaned = concat(regexp_extract(text, f"^[{_SEPARATORS}]*", 0), kept_words)
    found = join_results(
        docs, [row_struct()], _find_benchmark_matches(docs, benchmark, window_words)
    )
    return replace_text(found, when(col("hit_words").isNull(), text).otherwise(cleaned))
