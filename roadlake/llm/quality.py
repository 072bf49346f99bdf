"""Quality rules within and across documents, with built-in functions only.

A line that many documents of one host share is a menu, a footer or a notice rather than prose. Such lines
are found by counting hashes, so no text is shuffled to reach a verdict.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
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

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WORDS = 5


@dataclass(frozen=True)
class QualityRules:
    """The limits for lines and documents.

    A line is boilerplate on a host if it is in more than ``max_line_documents`` and in more than
    ``max_line_share`` of the host's distinct texts. The share spares the few near copies of an article on a large
    host, but never amounts to more than ``line_share_ceiling`` texts, however large the host is.

    A document fails the base rules with fewer than ``min_words`` words, or with over ``max_repeat_percent`` of them
    in repeated five-word windows. It is depleted if the loss of its boilerplate leaves fewer than ``min_words``
    words, or under ``min_kept_share`` of them.
    """

    max_line_documents: int = 3
    max_line_share: float = 0.005
    min_words: int = 10
    max_repeat_percent: int = 20
    min_kept_share: float = 0.3
    line_share_ceiling: int = 15


def _host_hash(name: str) -> Column:
    return xxhash64(col(name).cast("string")).alias("host")


def _line_hash(line: Column) -> Column:
    """Equal for lines that differ only in case, spacing, punctuation and the value of their numbers."""
    letters = regexp_replace(lower(line), r"[^\p{L}\p{M}\p{N}]+", "")
    return xxhash64(regexp_replace(letters, "[0-9]+", "0"))


def _count_repeat_words(words: Column) -> Column:
    """How many words lie in a window that occurs at least twice among these words."""

    def has_twin(ordered: Column) -> Column:
        def equals_neighbour(entry: Column, at: Column) -> Column:
            before = get(ordered, at - 1)
            after = get(ordered, at + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return sort_array(F.filter(ordered, equals_neighbour)["place"])

    def n_covered(places: Column) -> Column:
        gains = transform(
            places,
            lambda place, at: least(place - get(places, at - 1), lit(_REPEAT_WORDS)),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    def count(windows: Column) -> Column:
        placed = transform(
            windows,
            lambda window, place: struct(window.alias("window"), place.alias("place")),
        )
        all_differ = size(array_distinct(windows)) == size(windows)
        return when(all_differ, 0).otherwise(
            let(let(sort_array(placed), has_twin), n_covered)
        )

    firsts = sequence(lit(1), size(words) - (_REPEAT_WORDS - 1))
    windows = transform(
        firsts, lambda first: array_join(F.slice(words, first, _REPEAT_WORDS), " ")
    )
    return when(size(words) > _REPEAT_WORDS, let(windows, count)).otherwise(0)


def text_statistics(text: Column) -> Column:
    """A struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of a text."""

    def measure(words: Column) -> Column:
        worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(
                worded_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeat_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return let(regexp_extract_all(text, lit(_WORD), 0), measure)


def _find_boilerplate(docs: DataFrame, rules: QualityRules, host: str) -> DataFrame:
    """By ``ROW_KEY`` and ``host``, for documents that have any: ``removed_lines`` (from 0) and ``n_removed_words``."""
    texts = select_with_barrier(
        docs,
        *row_key(),
        _host_hash(host),
        F.split(text_or_empty(), "\n").alias("lines"),
    )
    split = texts.select(*ROW_KEY, "host", posexplode("lines").alias("line_no", "line"))
    measures = _line_hash(col("line")).alias("hash"), regexp_count(
        "line", lit(_WORD)
    ).alias("n_words")
    lines = materialize(
        split.where(col("line").rlike(_WORD)).select(
            *ROW_KEY, "host", "line_no", *measures
        )
    )

    host_sizes = Lookup.of(
        lines.groupBy("host").agg(count_distinct("text_key").alias("n_host_texts"))
    )
    counts = lines.groupBy("host", "hash").agg(
        count_distinct("text_key").alias("n_texts")
    )
    shared = host_sizes.attach(
        counts.where(col("n_texts") > rules.max_line_documents), ["host"]
    )
    n_spared = least(
        rules.max_line_share * col("n_host_texts"), lit(rules.line_share_ceiling)
    )
    frequent = shared.where(col("n_texts") > n_spared).select("host", "hash")

    removed = Lookup.of(frequent).attach(lines, ["host", "hash"], "inner")
    by_document = removed.groupBy(*ROW_KEY, "host").agg(
        collect_set(struct("line_no", "n_words")).alias("lines")
    )
    return materialize(
        by_document.select(
            *ROW_KEY,
            "host",
            sort_array(col("lines.line_no")).alias("removed_lines"),
            aggregate(
                "lines.n_words", lit(0).cast("long"), lambda total, n: total + n
            ).alias("n_removed_words"),
        )
    )


def _apply_quality_rules(
    docs: DataFrame, carried: Column | str, rules: QualityRules, host: str
) -> DataFrame:
    columns = [
        carried,
        _host_hash(host),
        text_statistics(text_or_empty()).alias("statistics"),
    ]
    found = join_results(
        docs, columns, _find_boilerplate(docs, rules, host), also_on=["host"]
    )
    n_words = col("statistics.n_words")
    n_removed = coalesce("n_removed_words", lit(0))
    is_repetitive = (
        100 * col("statistics.n_repeat_words") > rules.max_repeat_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | is_repetitive
    n_needed = greatest(lit(rules.min_words), rules.min_kept_share * n_words)
    depleted = (n_removed > 0) & (n_words - n_removed < n_needed)
    return found.withColumns(
        {
            "removed_lines": coalesce("removed_lines", array()),
            "n_removed_words": n_removed,
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }
    )


def quality_report(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Per document: ``doc_id``, its ``text_statistics``, the verdicts, and the boilerplate lines that it loses.

    Exact copies count as one text, so a much copied document is not its own boilerplate. Documents without
    a host form one host. Lines without a word are never removed. A null or empty text has zero counts and fails
    the base rules. Each repeated document gets its own row.
    """
    verdicts = "base_failed", "kept", "depleted", "removed_lines", "n_removed_words"
    return _apply_quality_rules(docs, "doc_id", rules, host).select(
        "doc_id", "statistics.*", *verdicts
    )


def keep_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """The documents that ``quality_report`` keeps, without their boilerplate lines."""

    def without_boilerplate(lines: Column) -> Column:
        kept_places = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return array_join(transform(kept_places, lambda place: get(lines, place)), "\n")

    kept = select_with_barrier(
        _apply_quality_rules(docs, row_struct(), rules, host),
        "row",
        "removed_lines",
        "kept",
    ).where("kept")
    return replace_text(kept, let(F.split("row.text", "\n"), without_boilerplate))
