"""Small synthetic corpora for tests."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import shared_data_dir

# Column names the operators use internally, added to the input to test for name collisions.
CLASHING_COLUMNS = """row id_key text_key words window hash host lines statistics kept score spans data node component
bucket item length offset n_words toxic count _salt""".split()


def prose(n_words, seed):
    """Generate text of random words. Texts with different seeds are very unlikely to share a word sequence."""
    rng = random.Random(seed)
    syllables = [
        "ba",
        "ké",
        "mo",
        "nu",
        "ra",
        "shi",
        "to",
        "vü",
        "ze",
        "pa",
        "dro",
        "fen",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def edge_case_documents():
    """Return (doc_id, text) rows with nulls, blanks, duplicate rows and IDs, unusual characters and very long texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t \r\n"),
        (None, prose(40, "no id")),
        (None, None),
        (9004, prose(60, "twice")),
        (9004, prose(60, "twice")),
        (9005, prose(50, "one text")),
        (9005, prose(50, "another text")),
        (
            9006,
            "a   b   c　\n\nİSTANBUL ΟΔΟΣ 😀 é ́x \x00 it's <|endoftext|> 漢字 \x1c \x85 y  ",
        ),
        (9007, prose(60_000, "very long")),
        (9008, "x" * 50_000),
        (-5, "?!"),
    ]


def documents(spark, rows, add_clashing_columns=True):
    """Build a multi-partition documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array(
            [None if i % 3 else "en" for i in range(len(rows))], pa.string()
        ),
        "source": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
        "n_chars": pa.array(
            [None if row[1] is None else len(row[1]) for row in rows], pa.int64()
        ),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CLASHING_COLUMNS
        if add_clashing_columns
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def load_table_rows(table_name, *columns, scale="sf0.001"):
    """Read the given columns of a shared test table as a list of tuples."""
    table = pq.read_table(f"{shared_data_dir(scale)}/{table_name}.parquet").select(
        columns
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def row_counts(df, *columns):
    """Count the occurrences of each row, converting lists to tuples so that rows are hashable."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        to_hashable(row) for row in (df.select(*columns) if columns else df).collect()
    )
