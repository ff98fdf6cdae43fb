import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewake.llm import page_templates
from ratewake.llm.main_text import extract_main_text
from ratewake.llm.markup import parse_page
from ratewake.llm.page_templates import deduce_templates, infer_nesting
from ratewake.llm.queries import page_articles
from tests.llm.corpus import (
    collect_by_id,
    generate_words,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import get_sample_data_dir

HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div class='ad'>",
    "</div>",
    "<li>",
    "<a href=x>",
    "<!--",
    "<script>",
]
HTML_FRAGMENTS += ["<button>", "</body>", "<td>", "<", ">", '="', "&#x", "text "]


def line(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def make_page_without_markup_hints(page_id: int) -> tuple[str, str]:
    """Return an HTML page with no semantic markup hints and its expected article text."""
    seed = 100 * page_id
    paragraph_words = 60 if page_id else 4
    article = [
        line(seed, 5),
        *(line(seed + n, paragraph_words) for n in range(1, 3 + page_id % 3)),
    ]
    links = "".join(
        f"<li><a href='/{n}'>{line(seed + n, 6)}</a>" for n in range(10, 14)
    )
    comments = "".join(
        f"<div class=r><p>{line(seed + 20 + n, 50)}</div>" for n in range(page_id % 9)
    )
    body = "".join(f"<p>{text}</p>" for text in article[1:])
    return (
        f"<body><div class=a><div class=b>The Daily Example</div><ul>{links}</ul></div>"
        f"<div class=c id=n{page_id}><h1>{article[0]}</h1><div class=d>{body}"
        f"<p>Thank you for reading us.</p><ul class=e>{links}</ul></div></div>"
        f"<div class=f><p>{line(seed + 9, 40)}</p></div><div class=g>{comments}</div>"
        f"<div class=h>{line(0, 400)}</div></body>"
    ), "\n".join(article)


def pages(spark, rows: list[tuple]):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, "page_id long, url string, html string")


def test_extracts_article_blocks_from_sample_pages(spark):
    actual = collect_by_id(
        page_articles(spark, get_sample_data_dir("sf0.01")), "page_id"
    )
    rows = sample_rows("pages")
    assert len(actual) == len(rows)
    for row in rows:
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert tuple(actual[row["page_id"]])[1:] == (row["url"], text, len(text))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_template_extracts_articles_without_markup_hints(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(page_templates, "_BROADCAST_BYTES", broadcast_bytes)
    cases = [make_page_without_markup_hints(page_id) for page_id in range(30)]
    rows = [(f"https://News.example:8/{n}", page) for n, (page, _) in enumerate(cases)]
    pages_df = pages(spark, [*rows, ("http://alone.example/", cases[0][0])])
    templates_df = deduce_templates(pages_df)
    actual = collect_by_id(extract_main_text(pages_df, templates_df), "page_id")
    assert [actual[page_id].text for page_id in range(30)] == [
        article for _, article in cases
    ]
    assert actual[30].text != cases[0][1]

    [(host, classes)] = templates_df.collect()
    [root] = [c for c in classes if c.parent is None]
    assert (host, root.pages, root.occurrences) == ("news.example", 30, 30)
    assert len(classes) > 2 and {c.parent for c in classes} - {None} <= {
        c[0] for c in classes
    }


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_infers_template_for_small_section_of_large_host(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(page_templates, "_BROADCAST_BYTES", broadcast_bytes)
    cases = [make_page_without_markup_hints(page_id) for page_id in range(30)] + [
        make_page_without_markup_hints(0)
    ]
    cases += [
        (f"<article><h1>Head {n}</h1><p>Text {n}", f"Head {n}\nText {n}")
        for n in range(700)
    ]
    # Duplicates of an article with unique markup also form an equivalence class, but not a template.
    for prefix in (
        "<article><h1>Storm</h1><p>Lead.<pre>",
        "<article class=x><h1>Storm</h1>Lead.<p>",
    ):
        cases += [
            (f"{prefix}End.</article><div>Seen {n}", "Storm\nLead.\nEnd.")
            for n in range(3)
        ]
    pages_df = pages(spark, [("http://large.example/", page) for page, _ in cases])
    actual = collect_by_id(extract_main_text(pages_df), "page_id")
    assert [actual[page_id].text for page_id in range(len(cases))] == [
        text for _, text in cases
    ]


def test_infers_one_template_per_layout_and_applies_it_to_unseen_pages(spark):
    def make_page(page_id: int) -> tuple[str, str]:
        css_class = "box" + "x" * (page_id % 25)
        boilerplate = (
            f"<div class=z><p>Seen {page_id}<p>{line(page_id % 25, 200)}</div>"
        )
        return (
            "http://many.example/",
            f"<div class={css_class}><p>{line(page_id + 99, 30)}</div>{boilerplate}",
        )

    templates_df = deduce_templates(
        pages(spark, [make_page(page_id) for page_id in range(300)])
    )
    assert [len(row.classes) for row in templates_df.collect()].count(1) == 25
    pages_df = pages(spark, [make_page(page_id) for page_id in range(325)])
    actual = collect_by_id(extract_main_text(pages_df, templates_df), "page_id")
    assert [actual[n].text for n in range(325)] == [
        line(n + 99, 30) for n in range(325)
    ]


LAYOUTS = {
    "table": "<table><tr><td>{top}<tr><td>{menu}<td><h1>{head}</h1>{p}<td><p>{side}<tr><td>{end}",
    "bare": "<div>{menu}</div><div>{top}</div><div><h1>{head}</h1>{p}</div><div><p>{side}</div>"
    "<div>{end}</div>",
    "numbered": "<div class=c1>{menu}</div><div class=c2><p>{side}</div><div class=c3><p>{head}{p}"
    "</div><div class=c4><p>{end}</div>",
    "breaks": "<div>{top}</div><div>{head}<br><br>{br}</div><div>{side}</div><div>{end}</div>",
    "divs": "<div><div>{top}</div><div>{side}</div></div><div><h1>{head}</h1>{div}<div>{menu}",
    "sections": "<div><h1>{head}</h1>{section}</div><div><article>{side}</article><article>{end}",
}


def test_extracts_articles_when_sections_differ_only_by_position(spark):
    rows, expected = [], []
    for i, (host, layout) in enumerate(list(LAYOUTS.items()) * 5):
        seed = 100 * i
        lines = [line(seed + n, 40) for n in range(2 + i % 5)]
        parts = {
            tag: "".join(f"<{tag}>{text}</{tag}>" for text in lines)
            for tag in ("p", "div", "section")
        }
        parts |= {
            name: line(seed + 50 + n, 20)
            for n, name in enumerate(("top", "side", "end"))
        }
        menu = " | ".join(
            f"<a href=/{word}>{word}</a>" for word in generate_words(seed + 60, 9)
        )
        page = layout.format(
            head=line(seed + 70, 4), menu=menu, br="<br>".join(lines), **parts
        )
        rows += [(f"http://{host}.example/{i}", page), (None, page)]
        expected += ["\n".join([line(seed + 70, 4), *lines])] * 2
    actual = collect_by_id(extract_main_text(pages(spark, rows)), "page_id")
    assert [
        rows[n][0] for n, text in enumerate(expected) if actual[n].text != text
    ] == []


def test_handles_pages_without_template_and_edge_cases(spark):
    article_html = (
        f"<h1>Head</h1><p>One &amp; <b>two</b>\n th<i>ree</i>&#33;<br>{line(1, 30)}"
    )
    text = f"Head\nOne & two three!\n{line(1, 30)}"
    cases = {
        None: "",
        "": "",
        "just 1 < 2 words": "just 1 < 2 words",
        "<nav>Menu</nav><footer>End</footer><script>'<p>x'</script><!-- <p>y -->": "",
        f"<header>Site</header><div id=cookieNotice>{line(2, 99)}</div><div>{article_html}</div>": text,
        f"<form><div class=has-sidebar><main>{article_html}</main><aside>More</aside></div></form>": text,
        f"<article><header>{article_html}</header><div class=ad-slot>Buy</div><p hidden>No</p>"
        f"<section id=comments><article>{line(3, 99)}</article></section></article>": text,
        f"<div>{article_html}<span class=share>Like</span><button>Go</button></div>": text,
        f"<div>{article_html}<p><a href=/x>Source</a></div>": f"{text}\nSource",
        "<div>" * 20_000 + "deep": "deep",
        "<p>same</p>" * 20_000: "\n".join(["same"] * 20_000),
    }
    rows = [(None, page) for page in cases] + [
        ("http://twin.example/", article_html)
    ] * 5
    rows += [
        ("http://mirror.example/", f"<div class=ad>{n}</div>{article_html}")
        for n in range(20)
    ]
    pages_df = with_conflicting_columns(pages(spark, rows))
    actual = collect_by_id(
        extract_main_text(pages_df, keep=["page_id", "host"]), "page_id"
    )
    assert [actual[n].text for n in range(len(rows))] == [*cases.values()] + [text] * 25
    assert actual[0].host == "mine"
    assert extract_main_text(pages_df.limit(0)).count() == 0


# Host -> (page HTML, expected article blocks). {n} is the page ID and {own} is page-specific text.
WHOLE_ARTICLES = {
    "versions": (
        "<div>Site</div><article><h1>Storm</h1><p>Lead.</p><p>{own}</p></article><div>End</div>",
        "Storm|Lead.|{own}",
    ),
    "unmarked-versions": (
        "<div class=a>Site</div><div><h1>Storm</h1><div><p>{same}<p>Update {n}.</div></div>",
        "Storm|{same}|Update {n}.",
    ),
    "site-name": (
        "<h1>Site</h1><h2>Head {n}</h2><p>{own}<p>Thank you.",
        "Head {n}|{own}",
    ),
    "disclaimer": (
        "<article><h1>Head {n}</h1><p>Brief {n}.<p>{same}",
        "Head {n}|Brief {n}.",
    ),
    "links": (
        "<article><h1>Head {n}</h1><ol><li><a href=/>Up {n}</a></ol><p>{own}"
        "<h2><a href=#more>Part {n}</a></h2><ul><li><a href=/s>Source {n}</a></ul>"
        "<div class=k><ul><li><a href=/o>Other story {n}</a></ul></div><p>End {n}.</article>",
        "Head {n}|{own}|Part {n}|Source {n}|End {n}.",
    ),
    "linked-title": (
        "<div><h2><a href=/{n}>Head {n}</a></h2><p>{own}</div>",
        "Head {n}|{own}",
    ),
    "topics": (
        "<div class='post tag-social category-search has-comments'><h2>Head {n}</h2><p>{own}"
        "<div class=category-menu>Topics {n}</div></div>",
        "Head {n}|{own}",
    ),
    "anchors": (
        "<div><h1>Head {n}</h1><p>{own}<h2 id=side-effects>Effects {n}</h2>"
        "<section id=binary-search><p>Halve {n}.</section><section id=related-work><p>See {n}."
        "</section><section id=related-posts><p>Next {n}</section>"
        "<section id=user-comments><p>Nice {n}</section></div>",
        "Head {n}|{own}|Effects {n}|Halve {n}.|See {n}.",
    ),
}


def test_article_content_is_not_misclassified_as_boilerplate(spark):
    rows, expected = [], []
    for page_id, (host, case) in enumerate(list(WHOLE_ARTICLES.items()) * 15):
        page, blocks = (
            s.format(n=page_id, own=line(page_id, 40), same=line(999, 60)) for s in case
        )
        rows.append((f"http://{host}.example/{page_id}", page))
        expected.append(blocks.replace("|", "\n"))
    actual = collect_by_id(extract_main_text(pages(spark, rows)), "page_id")
    assert [actual[page_id].text for page_id in range(len(rows))] == expected


def test_extracts_article_spanning_multiple_containers_below_headline(spark):
    layouts = [
        "<main><h1>{head}</h1>{boxes}</main><div>{side}</div>",
        "<div><div class=t><h1>{head}</h1></div>{boxes}</div><div>{side}</div>",
        "<div class=s>{side}</div><h1>{head}</h1>{boxes}",
    ]
    rows, expected = [], []
    for page_id in range(15):
        headline, sidebar, *lines = (line(100 * page_id + n, 30) for n in range(7))
        containers = (
            f"<div class=intro><p>{'<p>'.join(lines[:3])}</div><div class=ad>Buy {page_id}</div>"
            f"<div class=rest><p>{'<p>'.join(lines[3:])}</div><div class=e><p>Thank you.</div>"
            f"<div class=k><ul><li><a href=/o>Other story {page_id}</a></ul></div>"
        )
        page = layouts[page_id % 3].format(
            head=headline, boxes=containers, side=sidebar
        )
        rows.append((f"http://site{page_id % 3}.example/", page))
        expected.append("\n".join([headline, *lines]))
    actual = collect_by_id(extract_main_text(pages(spark, rows)), "page_id")
    assert [actual[page_id].text for page_id in range(15)] == expected


def test_infer_nesting_rejects_misordered_or_overlapping_classes():
    outer, inner = (
        [(class_id, count, rank, 2) for rank in (0, 1)]
        for class_id, count in ((1, 9), (2, 5))
    )
    assert infer_nesting([outer[0], *inner, *inner, outer[1]]) == (
        {1: None, 2: 1},
        set(),
    )
    assert infer_nesting([outer[0], inner[1], inner[0], outer[1]])[1] == {2}
    assert infer_nesting([outer[0], inner[0], outer[1], inner[1]])[1] == {2}
    assert infer_nesting([inner[0], outer[0], inner[1], outer[1]])[1] == {2}


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_parses_arbitrary_markup_into_balanced_tree(markup):
    page = parse_page(markup)
    assert len(page.tokens) == 2 * len(page.elements) + len(page.blocks)
