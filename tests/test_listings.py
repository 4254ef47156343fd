"""Tests for link extraction, crawls and download plans. All pages and URLs are synthetic."""

import html
from datetime import UTC, datetime, timedelta

from fieldpace.functions.html import decode_entities
from fieldpace.operators import listings
from fieldpace.operators.links import Site, extract_page_links, extract_report_links
from fieldpace.plans.fetching import write_fetch_list, write_manifest
from tests.support.tables import (
    BASE_TIMESTAMP,
    evaluate_column_function,
    make_df,
    make_listing_page,
    collect_tuples,
)


def test_extracts_links_from_html_edge_cases(spark):
    cases = {
        '<A HREF=/a/>x</A ><a href=\'/b "c"\'>y</a><a\nhref = "/d">z</a>': [
            ("/a/", "x"),
            ('/b "c"', "y"),
            ("/d", "z"),
        ],
        '<a data-href="/no" title="a > b href=/no" href="/a" href="/no">x</a>': [
            ("/a", "x")
        ],
        '<a name="top">x</a><abbr href="/no">x</abbr><a hreflang="pt">x</a>': [],
        '<a href="">x</a><a href>y</a><a href=""></a>': [
            ("", "x"),
            ("", "y"),
            ("", ""),
        ],
        '<!-- <a href="/no"> --><script>"<a href=/no><!--"</script><STYLE><a href=/no></STYLE><a href=/a>x</a>': [
            ("/a", "x")
        ],
        '<img alt="<a href=/no> <!--"><a href=/a>1 < 2</a><!-- <a href="/no">': [
            ("/a", "1 < 2")
        ],
        '<a href="/a"> <b>Novo</b>&nbsp;<i title=">"> x y </i>a <!-- </a> --> b<script>no</script></a>': [
            ("/a", "Novox yab")
        ],
        '<a href="/a?b=1&amp;c=2&copy=3">&lt;b&gt;&amp;amp;</a>': [
            ("/a?b=1&c=2&copy=3", "<b>&amp;")
        ],
        '<a href="/x/logo.v2.png//"><img></a><a href="/x/.hidden"> </a>': [
            ("/x/logo.v2.png//", "logo.v2"),
            ("/x/.hidden", ".hidden"),
        ],
        '<a href="/a">x<a href="/b">y': [("/a", "x"), ("/b", "y")],
        "<p class=x>text</p>" * 20_000
        + '<a href="/a">'
        + "<b></b>" * 20_000
        + "x</a>": [("/a", "x")],
        "": [],
        None: [],
    }
    pages = make_df(
        spark,
        [
            make_listing_page(1, page_no, None, html=markup)
            for page_no, markup in enumerate(cases)
        ],
        "listing_pages",
    )
    assert collect_tuples(
        extract_page_links(pages), "page_no", "link_pos", "href", "title"
    ) == [
        (page_no, link_pos, *link)
        for page_no, links in enumerate(cases.values())
        for link_pos, link in enumerate(links, 1)
    ]


def test_decode_entities_matches_html_unescape(spark):
    texts = [
        "&ccedil;&#227;o",
        "&#x43;&#X1F33E;",
        "&apos;&NotEqualTilde;",
        "a & b &c; &; &#; &#x;",
        "&amp &copy.",
        "&#150;&#129;",
    ]
    texts += [
        "&#0;&#x0;&#xD800;&#1114112;&#99999999999999999999;&#xFFFFFFFFFFFFFFFFFF;",
        "&#65x&#x00000041",
        "&&amp;&",
        "plain",
    ]
    assert evaluate_column_function(spark, decode_entities, texts) == list(
        map(html.unescape, texts)
    )
    texts += ["&nbsp2025", "Mar&ccedilo", "&notit;", "&copy=2"]
    assert evaluate_column_function(
        spark, lambda text: decode_entities(text, in_text=True), texts
    ) == list(map(html.unescape, texts))


def test_derives_url_year_and_file_name_from_report_links(spark):
    cases = [
        (
            "/s/2025/REL-01//",
            "Semana 01/03",
            "O/s/2025/REL-01/@@download/file",
            2025,
            "Semana 0103.xlsx",
        ),
        (
            "/s/rel-120261.xlsx",
            "",
            "O/s/rel-120261.xlsx/@@download/file",
            2026,
            "rel-120261.xlsx",
        ),
        (
            "https://h.example/rel/@@download/file/w.XLSX",
            "x",
            "https://h.example/rel/@@download/file/w.XLSX",
            2030,
            "w.XLSX",
        ),
        ("/s/rel/@@download", "x", "O/s/rel/@@download", 2030, "s.xlsx"),
        (
            "/2021-rel/1999/",
            "« Grãos & fibras² »",
            "O/2021-rel/1999/@@download/file",
            1999,
            "Grãos  fibras².xlsx",
        ),
        (
            "HTTP://h/rel",
            "é" * 79 + " tail",
            "OHTTP://h/rel/@@download/file",
            2030,
            "é" * 79 + " .xlsx",
        ),
        ("httprel@@download", "t", "httprel@@download", 2030, "t.xlsx"),
    ]
    markup = "".join(
        f'<a href="{href}">{title}</a><a href="/other">x</a>'
        for href, title, *_ in cases
    )
    pages = make_df(
        spark,
        [
            make_listing_page(
                1,
                0,
                None,
                html=markup,
                fetched_at=datetime(2030, 12, 31, 23, tzinfo=UTC),
            )
        ],
        "listing_pages",
    )
    links = collect_tuples(
        extract_report_links(pages, Site("O", "rel")),
        "link_pos",
        "url",
        "year",
        "file_name",
    )
    assert [link[1:] for link in links] == [case[2:] for case in cases]


def test_crawl_stop_conditions(spark, tmp_path):
    crawls = {
        1: {0: "ab", 1: "ba", 2: "c"},
        2: {0: "a", 1: None, 2: "ab"},
        3: {0: "a", 2: "b"},
        4: {0: "a", 1: "b", 2: "c", 3: "d", 9: "ea"},
        5: {1: "a"},
        6: {-1: "ab", 0: "a", 1: ""},
    }
    rows = [
        make_listing_page(listing_id, page_no, reports)
        for listing_id, reports_by_page in crawls.items()
        for page_no, reports in reports_by_page.items()
    ]
    pages = make_df(spark, rows * 2, "listing_pages")
    site = Site(page_limit=3)
    assert collect_tuples(listings.find_crawl_cutoffs(pages, site)) == [
        (1, 1, "no_new_links", 2, 1),
        (2, 1, "failed", 1, 1),
        (3, 1, "missing", 1, 1),
        (4, 3, "limit", 3, 2),
        (5, 0, "missing", 0, 1),
        (6, 1, "no_new_links", 1, 1),
    ]
    manifest_rows = collect_tuples(
        write_manifest(pages, tmp_path, site), "listing_id", "title"
    )
    assert manifest_rows == [
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (3, "a"),
        (4, "a"),
        (4, "b"),
        (4, "c"),
        (6, "a"),
    ]
    assert {(2, 3, 1, 1), (5, 1, 0, 0)} < set(
        collect_tuples(spark.read.parquet(f"{tmp_path}/reports/crawls.parquet"))
    )


def test_crawl_without_links_counts_as_previous_crawl(spark):
    crawls = [(9, "a"), (8, None), (7, "a")]
    rows = [
        make_listing_page(
            listing_id, 0, reports, fetched_at=BASE_TIMESTAMP + timedelta(day)
        )
        for day, (listing_id, reports) in enumerate(crawls)
    ]
    changes = listings.listing_changes(
        make_df(
            spark,
            [*rows, make_listing_page(1, 0, "z", publisher_id=2)],
            "listing_pages",
        )
    )
    assert collect_tuples(changes, "listing_id", "previous_id", "change") == [
        (7, 8, "added"),
        (8, 9, "removed"),
    ]


def test_fetch_list_deduplicates_paths_even_with_force(spark, tmp_path):
    markup = "".join(
        f'<a href="/2025/plantio-e-colheita-{index}">{title}</a>'
        for index, title in enumerate("aabb")
    )
    pages = make_df(
        spark, [make_listing_page(1, 0, None, html=markup)], "listing_pages"
    )
    files = make_df(
        spark,
        [
            {"publisher_id": 1, "path": "2025/a.xlsx"},
            {"publisher_id": 2, "path": "2025/b.xlsx"},
        ],
        "raw_files",
    )
    for force, expected in (
        (False, ["present", "present", "fetch", "collision"]),
        (True, ["fetch", "collision"] * 2),
    ):
        plan = collect_tuples(
            write_fetch_list(pages, files, tmp_path, force), "url", "status"
        )
        assert [status for _, status in plan] == expected
        to_fetch = spark.read.parquet(f"{tmp_path}/to_fetch.parquet")
        assert collect_tuples(to_fetch, "url") == [
            (url,) for url, status in plan if status == "fetch"
        ]
