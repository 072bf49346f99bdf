"""Test the named queries and pipeline on full shared datasets against brute-force results and held-out labels."""

import html
import math
import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import pytest

import corpus_pipeline
from roadlake.llm import queries
from roadlake.workspace import materialize
from tests.helpers import physical_plan, shared_data_dir
from tests.llm import brute_force
from tests.llm.corpus import (
    row_counts,
    documents,
    load_table_rows,
    edge_case_documents,
    prose,
)


@pytest.fixture(scope="module")
def data_dir():
    return shared_data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts():
    return dict(sorted(load_table_rows("documents", "doc_id", "text")))


def collect_sorted(df, n_columns):
    return [tuple(row)[1:n_columns] for row in sorted(df.collect())]


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


def test_personal_data_spans(spark, data_dir, texts):
    expected = []
    for spans in map(brute_force.base_spans, texts.values()):
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected.append((*counts, digest(":".join(map(str, span)) for span in spans)))
    actual = collect_sorted(queries.personal_data_spans(spark, data_dir), 7)
    assert [row[:-1] for row in actual] == expected
    assert [row[-1].count("secret") for row in actual] == [
        text.lower().count('token = "') for text in texts.values()
    ]


def test_page_main_text(spark, data_dir):
    expected = []
    for _, url, page in sorted(load_table_rows("pages", "page_id", "url", "html")):
        blocks = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((url, text, len(text)))
    assert collect_sorted(queries.page_main_text(spark, data_dir), 4) == expected


def test_packed_sequences(spark, data_dir, texts):
    chunks = queries.packed_sequences(spark, data_dir).collect()
    expected = []
    for doc_id, text in texts.items():
        ids = brute_force.token_ids("word_bpe_49k.json", text)
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    start // 2048,
                    start,
                    len(chunk),
                    crc32(brute_force.pack_token_ids(chunk)),
                )
            )
    assert sorted(row[:5] for row in chunks) == expected
    assert len({row.sequence_id for row in chunks}) <= 1.02 * math.ceil(
        sum(row.length for row in chunks) / 2048
    )


def test_repeated_passages(spark, data_dir, texts):
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for text, (spans, retained) in zip(
            texts.values(), brute_force.repeated_spans(texts.values(), 200), strict=True
        )
    ]
    assert collect_sorted(queries.repeated_passages(spark, data_dir), 5) == expected


def test_benchmark_contamination(spark, data_dir, texts):
    overlaps = brute_force.contamination(
        texts.values(), load_table_rows("benchmark", "item_id", "text")
    )
    expected = [
        (n, len(hits), len(ids), digest(sorted(map(str, ids))), flagged)
        for n, hits, ids, flagged in overlaps
    ]
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert collect_sorted(result_df, 6) == expected and not re.search(
        "Python|Arrow|Pandas", physical_plan(result_df)
    )


def test_line_frequency_quality(spark, data_dir, texts):
    result_df = queries.line_frequency_quality(spark, data_dir)
    assert collect_sorted(result_df, 6) == list(
        map(brute_force.text_statistics, texts.values())
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))


def test_huffman_token_files(spark, data_dir, texts):
    encoded = [
        brute_force.token_ids("byte_bpe_50k.json", text) for text in texts.values()
    ]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (start, len(ids), crc32(brute_force.pack_token_ids(ids)))
        for start, ids in zip(starts, encoded, strict=False)
    ]
    assert collect_sorted(queries.huffman_token_files(spark, data_dir), 4) == expected


@pytest.mark.parametrize(("scale", "least_recall"), [("sf0.01", 0.7), ("sf0.1", 0.9)])
def test_toxicity_on_held_out_labels(spark, scale, least_recall):
    """Some documents labelled toxic are junk with no abusive terms, so no lexicon can reach full recall."""
    labels = dict(load_table_rows("labels", "doc_id", "toxic", scale=scale))
    rows = queries.lexicon_toxicity(spark, shared_data_dir(scale)).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion[1, 1] >= least_recall * (
        confusion[1, 1] + confusion[1, 0]
    ), confusion
    assert confusion[1, 1] >= 0.95 * (confusion[1, 1] + confusion[0, 1]), confusion


def test_each_stage_is_applied_and_preserves_clean_documents(spark):
    input_dir = shared_data_dir("sf0.01")
    labels = dict(load_table_rows("labels", "doc_id", "toxic", scale="sf0.01"))
    source_rows = load_table_rows("documents", "doc_id", "text", "lang", scale="sf0.01")
    toxic = next(
        text
        for doc_id, text, lang in source_rows
        if labels.get(doc_id) and lang == "en"
    )
    clean = prose(200, "clean")
    benchmark_text = load_table_rows("benchmark", "text", scale="sf0.01")[0][0]
    # The email address is synthetic.
    rows = list(
        enumerate(
            [
                toxic,
                clean,
                clean,
                f"{clean} more",
                f"{prose(40, 5)} {benchmark_text}",
                "a@b.example",
            ],
            1,
        )
    )
    docs_df = documents(spark, rows + edge_case_documents())
    expected_dtypes, dropped_ids = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        counts_before, docs_df = row_counts(docs_df, "doc_id"), materialize(
            stage(spark, docs_df, input_dir)
        )
        dropped_ids.append(
            {doc_id for (doc_id,) in counts_before - row_counts(docs_df, "doc_id")}
        )
        assert docs_df.dtypes == expected_dtypes
    assert dropped_ids == [{1}, {3, 4, 9002, 9004, None}, {5}, set()]
    assert row_counts(docs_df.where("doc_id IN (2, 6)"), "text") == Counter(
        [(clean,), ("<EMAIL>",)]
    )
    assert row_counts(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir).where("piece = 0"),
        "doc_id",
    ) == row_counts(docs_df, "doc_id")


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_corpus_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
