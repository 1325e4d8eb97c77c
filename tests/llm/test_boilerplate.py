import random
from collections import Counter

import pytest

from featurecast.llm import boilerplate
from featurecast.runtime.frames import create_local_df
from tests.event_log import max_shuffle_read_rows
from tests.llm.samples import NO_BROADCASTS, collect_by_doc_id, make_edge_case_documents
from tests.support import column, settings


def make_pages_df(spark, pages):
    rows = [(i, *page) for i, page in enumerate(pages)]
    return create_local_df(spark, rows, "doc_id long, host string, text string")


def get_cleaned_texts(pages_df, **options):
    rows_by_id = collect_by_doc_id(boilerplate.drop_boilerplate(pages_df, **options))
    return [row.text for _, row in sorted(rows_by_id.items())]


@pytest.mark.parametrize("changes", [{}, NO_BROADCASTS])
def test_drops_lines_by_per_host_document_frequency(spark, event_log, changes):
    rng = random.Random(0)
    hosts = ["hot"] * 20 + ["a", "b", "c", None]
    pages = [
        (rng.choice(hosts), [f"line {int(rng.paretovariate(0.8))}" for _ in range(6)])
        for _ in range(3000)
    ]
    page_counts = Counter(host for host, _ in pages)
    doc_freq = Counter((host, line) for host, lines in pages for line in set(lines))
    expected = [
        "\n".join(
            line for line in lines if doc_freq[host, line] / page_counts[host] <= 0.05
        )
        for host, lines in pages
    ]
    with settings(
        spark, changes | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        pages_df = make_pages_df(
            spark, [(host, "\n".join(lines)) for host, lines in pages]
        )
        assert get_cleaned_texts(pages_df) == expected
    assert max_shuffle_read_rows(event_log.read_new()) < page_counts["hot"] / 2


def test_handles_threshold_ties_whitespace_blank_lines_and_small_hosts(spark):
    site_texts = [
        "menu\nhalf\n\na",
        " menu\r\nhalf\n\nb",
        "menu\n\nc\nmenu",
        "d\n\nd\nd",
    ]
    small_host_pages = [("two", "menu\nx"), ("two", "menu\ny"), ("one", "menu\nz")]
    pages_df = make_pages_df(
        spark, [("site", text) for text in site_texts] + small_host_pages
    )
    expected = ["half\n\na", "half\n\nb", "\nc", "d\n\nd\nd", "x", "y", "menu\nz"]
    assert get_cleaned_texts(pages_df, ratio=0.5) == expected


def test_optionally_counts_duplicate_pages_once(spark):
    texts = ["menu\nstory"] * 5 + ["menu\na", "menu\nb"]
    pages_df = make_pages_df(spark, [("site", text) for text in texts])
    assert get_cleaned_texts(pages_df) == [""] * 5 + ["a", "b"]
    assert get_cleaned_texts(pages_df, copies_count_once=True) == ["story"] * 5 + [
        "a",
        "b",
    ]


def test_preserves_other_columns_for_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(100_000)))
    docs_df = make_edge_case_documents(spark, "menu", f"{long_text}\nmenu").selectExpr(
        "*", "NULL AS host"
    )
    cleaned_df = boilerplate.drop_boilerplate(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert Counter(cleaned_df.drop("text").collect()) == Counter(
        docs_df.drop("text").collect()
    )
    assert Counter(column(cleaned_df, "text")) == {
        None: 1,
        "": 4,
        " \n\t": 1,
        long_text: 1,
    }
    assert get_cleaned_texts(make_pages_df(spark, [])) == []


def test_extracts_host_and_text_from_raw_pages(spark):
    rows = [
        (
            "HTTP://me@Www.A.test:80/x",
            '<script>a="</p>"</script><p>One <b>line</b></p> <li>2<br>3',
        ),
        (
            "//b.test?q=c@d",
            "<!-- <p>hidden</p> -->1 < 2" + "<div>" * 50_000 + "<style>open",
        ),
        ("no address", ""),
        (None, None),
    ]
    pages_df = create_local_df(spark, rows, "url string, html string")
    actual = pages_df.select(
        boilerplate.extract_host("url"), boilerplate.html_to_text("html")
    ).collect()
    assert actual == [
        ("www.a.test", "One line\n2\n3"),
        ("b.test", "1 < 2"),
        ("", ""),
        (None, None),
    ]


def test_decodes_html_entities_only_once(spark):
    cases = {
        "&amp;lt; R&amp;D &copy;&#233;&#x1F600;&apos;": "&lt; R&D ©é😀'",
        **{
            unchanged: unchanged
            for unchanged in ("a & b &nosuch; &#0; &#xD800; &#9999999; &amp", "", None)
        },
    }
    texts_df = create_local_df(spark, [(text,) for text in cases], "text string")
    decoded_df = texts_df.select(boilerplate.decode_entities("text").alias("text"))
    assert column(decoded_df, "text") == list(cases.values())
