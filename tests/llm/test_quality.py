from collections import Counter

from roadlake.llm.quality import keep_quality, quality_report
from tests.llm import brute_force
from tests.llm.corpus import row_counts, documents, edge_case_documents, prose

STATISTICS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
FOOTER = "Copyright {} by the owners of this site, who reserve all of their rights."
SITE_ROWS = [
    *[(i, f"{prose(30, i)}\n\n{FOOTER.format(2000 + i)}", "busy") for i in range(4)],
    (4, f"{FOOTER.format(7).upper()}\n{prose(5, 4)}", "busy"),
    (5, f"{prose(5, 5)}\n{FOOTER.format(7)}", "quiet"),
    *[(i, prose(30, "copied"), "busy") for i in range(10, 20)],
    *[(i, f"Home | News\n{prose(30, i)}", None) for i in range(20, 24)],
]


def test_statistics_match_brute_force(spark):
    repetitive_texts = [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e f",
        "#*$%&|<> é\nl\n \n \nl\nl\r\nl",
    ]
    rows = [*enumerate(repetitive_texts), (4, "ab " * 30_000), *edge_case_documents()]
    expected = Counter(
        (doc_id, *brute_force.text_statistics(text)) for doc_id, text in rows
    )
    assert (
        row_counts(quality_report(documents(spark, rows)), "doc_id", *STATISTICS)
        == expected
    )


def test_base_thresholds_at_boundary_values(spark):
    repeated_phrase = prose(5, "refrain")
    texts = [
        prose(9, 0),
        prose(10, 1),
        *[f"{repeated_phrase} {prose(n, n)} {repeated_phrase}" for n in (40, 39)],
        None,
    ]
    report_df = quality_report(documents(spark, list(enumerate(texts))))
    actual = [(row.base_failed, row.kept) for row in sorted(report_df.collect())]
    assert actual == [
        (True, False),
        (False, True),
        (False, True),
        (True, False),
        (True, False),
    ]


def test_line_frequency_counts_distinct_texts_per_host(spark, as_if_huge):
    report = {
        row.doc_id: (row.removed_lines, row.kept)
        for row in quality_report(documents(spark, SITE_ROWS)).collect()
    }
    expected = [([2], True), ([0], False), ([], True), ([], True), ([0], True)]
    assert [report[doc_id] for doc_id in (0, 4, 5, 10, 20)] == expected


def test_line_frequency_threshold_scales_with_host_size_up_to_cap(spark):
    sizes_and_limits = {"small": (100, 3), "large": (2000, 10), "huge": (5000, 15)}
    rows, expected = [], Counter()
    for host, (n_texts, limit) in sizes_and_limits.items():
        for i in range(n_texts):
            at_limit = "See you soon" * (i < limit)
            over_limit = FOOTER.format(i) * (i <= limit)
            expected[len(rows), (2,) if over_limit else (), i == 0] += 1
            rows.append(
                (
                    len(rows),
                    f"{prose(20 if i else 4, i)}\n{at_limit}\n{over_limit}",
                    host,
                )
            )
    assert (
        row_counts(
            quality_report(documents(spark, rows)),
            "doc_id",
            "removed_lines",
            "depleted",
        )
        == expected
    )


def test_removes_boilerplate_from_retained_documents(spark):
    docs_df = documents(spark, [*SITE_ROWS, SITE_ROWS[0], (99, None, None)])
    filtered_df = keep_quality(docs_df)
    counts = row_counts(filtered_df, "doc_id", "text")
    assert filtered_df.dtypes == docs_df.dtypes
    assert (
        counts[0, f"{prose(30, 0)}\n"] == 2
        and counts[20, prose(30, 20)] == 1
        and counts[SITE_ROWS[5][:2]] == 1
    )
    assert {doc_id for doc_id, _ in counts} == {row[0] for row in SITE_ROWS} - {4}


def test_empty_table(spark):
    assert quality_report(documents(spark, [])).collect() == []
