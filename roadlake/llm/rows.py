"""Documents as rows: telling them apart, and giving them back what was found out about them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from roadlake.operators.joins import join_salted

ROW_KEY = ["id_key", "text_key"]


def text_or_empty(name: str = "text") -> Column:
    """A text column in which null is empty."""
    return coalesce(col(name).cast("string"), lit(""))


def row_key() -> list[Column]:
    """The ``ROW_KEY`` columns. They are never null, and rows that share them have the same text."""
    id_key = coalesce(col("doc_id").cast("long"), lit(-(1 << 63)))
    return [id_key.alias("id_key"), xxhash64(text_or_empty()).alias("text_key")]


def row_struct() -> Column:
    """All columns of a document as the struct ``row``, in which their names cannot clash with any other."""
    return struct("*").alias("row")


def join_results(
    docs: DataFrame,
    columns: Sequence[Column | str],
    findings: DataFrame,
    how: str = "left",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Some ``columns`` of the documents, joined with findings by ``ROW_KEY``. A much repeated id is salted.

    Findings grow with the corpus, so they are never broadcast, and a small corpus runs the plan of a large one.
    """
    repeats = docs.groupBy(row_key()[0]).count()
    return join_salted(
        docs.select(*row_key(), *columns),
        findings.hint("merge"),
        [*ROW_KEY, *also_on],
        how,
        repeats,
    )


def join_one_doc_per_result(
    docs: DataFrame, columns: Sequence[Column | str], findings: DataFrame
) -> DataFrame:
    """Each finding, of which there is one per ``ROW_KEY``, with ``columns`` of one document that has this key."""
    matched = join_results(docs, columns, findings, "inner")
    ids_are_unique = (
        docs.groupBy(row_key()[0]).count().where(col("count") > 1).count() == 0
    )
    return matched if ids_are_unique else matched.dropDuplicates(ROW_KEY)


def replace_text(wrapped: DataFrame, text: Column) -> DataFrame:
    """The documents in the struct ``row`` with another text. Null stays null, and ``n_chars`` follows a change."""
    renewed = wrapped.select(
        "row", when(col("row.text").isNotNull(), text).alias("text")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in wrapped.schema["row"].dataType.names:
        n_chars = when(col("text") != col("row.text"), length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return renewed.select(row.alias("row")).select("row.*")


def select_with_barrier(frame: DataFrame, *columns: Column | str) -> DataFrame:
    """``select`` behind a generator, so that no later filter, lambda or explosion computes the columns again."""
    return frame.select(inline(array(struct(*columns))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once even where the body uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
