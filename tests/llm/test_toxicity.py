"""The insults in these tests and their obfuscated spellings are synthetic."""

import pyarrow as pa
import pytest

from roadlake.llm.lexicon import TermMatcher, fold
from roadlake.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, toxicity_scores
from tests.llm.corpus import row_counts, documents, edge_case_documents, prose

LEXICON = Lexicon({"snollop": 6.0, "grub*": 3.0}, exceptions=["snollop soup"])


def labels(spark, rows):
    schema = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32())])
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))
    )


@pytest.mark.parametrize(
    "spelling",
    [
        "SNOLLOP!!",
        "5n0110p",
        "$nollop",
        "snollop$$$",
        "snоllοp",
        "ｓｎｏｌｌｏｐ",
        "snol​lop",
        "«snollop»",
    ],
)
def test_normalizes_obfuscated_spellings(spelling):
    assert len(TermMatcher(["snollop"]).hits(fold(f"you {spelling} there"))) == 1


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("snollop snollop", [0, 0]),
        ("snollops asnollop agrub", []),
        ("grub grubbier", [1, 1]),
        ("Snollop, soup and a snollop", [0]),
        ("snollop snollop soup grub", [0, 1]),
        ("", []),
    ],
)
def test_matches_words_and_stems_but_skips_exceptions(text, terms):
    assert [
        term
        for term, _ in TermMatcher(list(LEXICON.weights), LEXICON.exceptions).hits(
            fold(text)
        )
    ] == terms


def test_scores_decrease_with_length_and_only_toxic_rows_are_dropped(spark):
    rows = [
        (1, "you snollop"),
        (1, "you snollop"),
        (2, f"snollop {prose(2000, 2)}"),
        *edge_case_documents(),
    ]
    docs_df = documents(spark, rows)
    scores = dict(toxicity_scores(docs_df, LEXICON).collect())
    assert (
        1
        > scores[1]
        > 0.7
        > scores[2]
        > scores[9001]
        == scores[9002]
        == scores[9007]
        > 0
    )
    filtered_df = drop_toxic(docs_df, LEXICON)
    assert filtered_df.dtypes == docs_df.dtypes and row_counts(
        filtered_df
    ) == row_counts(docs_df.where("doc_id IS DISTINCT FROM 1"))


def test_learns_terms_and_exceptions(spark):
    phrases = ["snollop", "snollop soup", "", "", "", "", "", "", "snollop", ""]
    rows = [
        (i, f"{prose(20, i)} {phrases[i % 10]} {prose(20, f'end {i}')}")
        for i in range(300)
    ]
    label_rows = [(i, int(phrases[i % 10] == "snollop")) for i in range(200)] + [
        (0, 0),
        (None, 1),
        (3, None),
        (9001, 0),
    ]
    lexicon = learn_lexicon(
        documents(spark, rows + edge_case_documents()), labels(spark, label_rows)
    )
    assert "snoiiop soup" in lexicon.exceptions
    retained_ids = {
        row.doc_id
        for row in drop_toxic(documents(spark, rows[200:]), lexicon).collect()
    }
    assert retained_ids == {i for i in range(200, 300) if phrases[i % 10] != "snollop"}


def test_drops_no_documents_without_labels(spark):
    docs_df = documents(spark, [(1, "you snollop")])
    lexicon = learn_lexicon(docs_df, labels(spark, []))
    assert (
        drop_toxic(docs_df, lexicon).count() == 1
        and toxicity_scores(documents(spark, []), lexicon).collect() == []
    )
