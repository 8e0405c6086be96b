"""Tests that wrapper induction separates template from content, with or without semantic markup. The pages are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from platterhouse.llm import wrappers
from platterhouse.llm.frames import limit_arrow_batch_size
from platterhouse.llm.wrappers import extract_host_articles, extract_articles
from platterhouse.operators.rows import create_small_df
from tests.llm import layouts, plain
from tests.support import collect_sorted


def article(seed):
    return [plain.random_text(f"{seed}-{block}", 25) for block in range(2 + seed % 4)]


def paragraphs(seed):
    return "".join(f"<p>{block}</p>" for block in article(seed))


def unmarked_page(seed):
    """Build a page whose long notice and in-article share prompt are detectable as template only by comparing pages."""
    notice = f"<div>{plain.random_text('notice', 200)}</div>" * (seed % 3 > 0)
    article_html = f"<div>{paragraphs(seed)}<div>Tell your friends</div></div>"
    return f"<title>Site</title><div><h1>The Site</h1></div>{notice}{article_html}<div><p>{plain.random_text('terms', 300)}</div>"


def marked_page(seed):
    """Build a page where all text varies by seed, so only markup and position identify the boilerplate."""
    boilerplate = plain.random_text(f"other{seed}", 150)
    return f"""<body><form><div class="page has-sidebar"><header><p>{boilerplate}</header>
        <div><a href=/1>{seed} up</a> | <a href=/2>{seed} down</a></div>
        <main><article><header><h1>Story {seed}</h1></header>{paragraphs(seed)}<div class=adSlot>{boilerplate}</div></article>
        <section id="comments"><article><p>{boilerplate}</p></article></section></main>
        <aside>{boilerplate}</aside><div>Served in {seed} ms</div></div></form>"""


def test_constant_nodes_are_treated_as_template():
    assert extract_host_articles([unmarked_page(seed) for seed in range(12)]) == [
        "\n".join(article(n)) for n in range(12)
    ]
    assert (
        plain.random_text("terms", 300) in extract_host_articles([unmarked_page(1)])[0]
    )


@pytest.mark.parametrize("count", [1, 6])
def test_removes_varying_boilerplate(count):
    texts = extract_host_articles([marked_page(seed) for seed in range(count)])
    assert texts == [
        "\n".join([f"Story {seed}", *article(seed)]) for seed in range(count)
    ]


def test_extracts_from_table_layout_without_main_heading():
    def make_page(seed):
        cells = (
            f"<td>Weather: {seed} degrees<td><h2>Story {seed}</h2>{paragraphs(seed)}"
        )
        return f"<form><table class='with-sidebar'><tr><td>The Site<tr>{cells}</table></form>"

    assert extract_host_articles(list(map(make_page, range(4)))) == [
        "\n".join([f"Story {n}", *article(n)]) for n in range(4)
    ]


@pytest.mark.parametrize("count", [1, 3, 16])
@pytest.mark.parametrize("layout", layouts.LAYOUTS)
def test_removes_comments_and_sidebars_without_semantic_names(layout, count):
    seeds = range(2, 2 + count)
    assert extract_host_articles(list(map(layout, seeds))) == [
        "\n".join(layouts.make_article(seed)) for seed in seeds
    ]


@pytest.mark.parametrize(
    "part",
    [
        "<section class=s><h2>{}</h2><p>{}</p></section>",
        "<div class=s><div class=section-title>{}</div><p>{}</p></div>",
        "<ul><li>{}<ul><li>{}</ul></ul>",
        "<table><tr><th>{}<td>{}</table>",
        "<dl><dt>{}<dd>{}</dl>",
        "<div class=s><div>{}</div><pre>{}</pre></div>",
    ],
)
def test_repeated_article_sections_are_not_treated_as_comments(part):
    pages, expected = [], []
    for seed in range(4):
        fields = [
            (f"Part {seed}.{i}", plain.random_text(f"{seed}.{i}", 30)) for i in range(3)
        ]
        parts = "".join(part.format(*pair) for pair in fields)
        pages.append(f"<div><h1>Story {seed}</h1>{paragraphs(seed)}{parts}</div>")
        expected.append(
            "\n".join(
                [
                    f"Story {seed}",
                    *article(seed),
                    *(text for pair in fields for text in pair),
                ]
            )
        )
    assert extract_host_articles(pages) == expected


@pytest.mark.parametrize("siblings", [10, 47, 200])
def test_extracts_full_article_regardless_of_comment_count(siblings):
    def make_page(seed):
        comments = [
            plain.random_text(f"remark{seed}-{i}", 30)
            for i in range(siblings if seed < 2 else 3)
        ]
        thread = "".join(
            f"<div><div>reader{seed}-{i}</div><p>{text}</p></div>"
            for i, text in enumerate(comments)
        )
        return f"<div><h1>Story {seed}</h1><div>{paragraphs(seed)}</div>{thread}</div>"

    assert extract_host_articles(list(map(make_page, range(6)))) == [
        "\n".join([f"Story {n}", *article(n)]) for n in range(6)
    ]


@pytest.mark.parametrize("siblings", [10, 47, 200, 3_000])
def test_removes_trailing_notice_regardless_of_paragraph_count(siblings):
    pages, expected = [], []
    for seed, count in enumerate([siblings, 5, 2 * siblings, siblings + 1]):
        blocks = [plain.random_text(f"{seed}-{i}", 25) for i in range(count)]
        pages.append(
            f"<div><h1>Story {seed}</h1><div>{'</div><div>'.join(blocks)}</div><div>Tell your friends</div>"
        )
        expected.append("\n".join([f"Story {seed}", *blocks]))
    assert extract_host_articles(pages) == expected


@pytest.mark.parametrize("seed", range(20))
def test_wide_page_alignment_matches_exhaustive_sibling_comparison(monkeypatch, seed):
    rng = random.Random(seed)
    fragments = [
        "<div>{}</div>",
        "<div>same</div>",
        "<div><p>{}</p><div>Reply</div></div>",
        "<div class=k>{}</div>",
    ]
    layout, pages = rng.choices(fragments, k=60), []
    for i in range(5):
        parts, start = list(layout), rng.randrange(60)
        parts[start : start + rng.randrange(30)] = rng.choices(
            fragments, k=rng.randrange(30)
        )
        pages.append(
            f"<h1>Story {i}</h1>" + "".join(part.format(rng.random()) for part in parts)
        )
    texts = extract_host_articles(pages)
    monkeypatch.setattr(wrappers, "_SLACK", 1_000)
    assert extract_host_articles(pages) == texts


def test_extracts_posts_when_host_has_no_articles():
    def make_page(seed):
        posts = "".join(
            f"<div class=k><div class=w>Ann</div><p>{post}</p></div>"
            for post in article(seed)
        )
        return f"<div><h1>Topic {seed}</h1>{posts}</div>"

    for seed, text in enumerate(extract_host_articles(list(map(make_page, range(8))))):
        assert set(article(seed)) <= set(text.split("\n"))


def test_duplicated_article_is_not_treated_as_template():
    pages = [marked_page(0)] * 20 + [
        marked_page(0).replace("</p>", " more</p>", 1),
        marked_page(1),
    ]
    texts = extract_host_articles(pages)
    assert (
        texts[0]
        == "\n".join(["Story 0", *article(0)])
        == texts[-2].replace(" more", "")
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p>a &amp;amp; <b>b</b>c &#x41;&lt;i&gt;\n\t d<p>e<br>f",
            "a &amp; bc A<i> d\ne\nf",
        ),
        (
            '<script>x="</p><p>no"</script><STYLE>p{}</style><!-- <p>no --><P title="a>b">1 < 2</P></i></div>',
            "1 < 2",
        ),
        (
            "<p>yes<span hidden>no<span>no</span>no</span><input hidden><button>no</button><svg/> too",
            "yes too",
        ),
        (
            "<p>intro<ul><li>one<li>two</ul><table><tr><td>x<td>y<tr><td>z</table>",
            "intro\none\ntwo\nx\ny\nz",
        ),
        ("<p>cut off<script>never closed", "cut off"),
        pytest.param("<div>" * 5_000 + "deep", "deep", id="deep"),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_parses_html_leniently(source, text):
    assert extract_host_articles([source]) == [text]


@pytest.mark.parametrize("depth", [10, 70, 3_000])
def test_detects_boilerplate_and_template_at_any_nesting_depth(depth):
    assert extract_host_articles(["<div>" * depth + marked_page(1)]) == [
        "\n".join(["Story 1", *article(1)])
    ]
    pages = ["<div>" * depth + unmarked_page(seed) for seed in range(6)]
    assert extract_host_articles(pages) == [
        "\n".join(article(seed)) for seed in range(6)
    ]


def test_deeply_nested_end_tags_close_only_matching_elements():
    thread = (
        f"<div class=comments>{'<div>' * 100}first{'</div>' * 100}<p>second</p></div>"
    )
    assert extract_host_articles([f"<p>The story{thread}"]) == ["The story"]


TAGS = [
    "div",
    "div class=k1",
    "div class=k2",
    "li",
    "p",
    "h1",
    "h2",
    "a href=/",
    "article",
    "td",
    "title",
    "form",
]
HTML_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag.split()[0]}>" for tag in TAGS),
    " word ",
    " long " * 30,
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60).map("".join), max_size=5
    )
)
def test_arbitrary_markup_yields_only_words_from_source_page(pages):
    for page, text in zip(pages, extract_host_articles(pages), strict=True):
        assert set(text.split()) <= {"word", "long"}
        assert all(text.count(word) <= page.count(word) for word in ("word", "long"))


def test_detects_template_across_very_large_pages(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session)
    rows = [
        (seed, f"http://huge.example/{seed}", unmarked_page(seed)) for seed in (1, 2)
    ]
    pages_df = create_small_df(session, rows, "page_id bigint, url string, html string")
    pages_df = pages_df.withColumn(
        "html", expr("concat(html, '<script>', repeat('x', 17000000 + int(page_id)))")
    )
    assert collect_sorted(extract_articles(pages_df), "page_id", "text") == [
        (n, "\n".join(article(n))) for n in (1, 2)
    ]


def test_duplicate_pages_do_not_fill_a_cohort(any_spark):
    seeds = [1] * 1_000 + [2, 3, 4]
    rows = [
        (page_id, f"http://copied.example/{page_id}", unmarked_page(seed))
        for page_id, seed in enumerate(seeds)
    ]
    rows.append((-1, "http://other.example", "<p>alone"))
    pages_df = create_small_df(
        any_spark, rows, "page_id bigint, url string, html string"
    )
    expected = [
        (-1, "alone"),
        *((page_id, "\n".join(article(seed))) for page_id, seed in enumerate(seeds)),
    ]
    assert collect_sorted(
        extract_articles(pages_df), "page_id", "text"
    ) == plain.sort_rows(expected)


def test_handles_large_host_and_edge_case_rows(any_spark):
    rows = [
        (seed, f"http://big.example/{seed}", unmarked_page(seed)) for seed in range(200)
    ]
    expected = [(seed, "\n".join(article(seed))) for seed in range(200)]
    lines = [plain.random_text(seed, 5) for seed in range(20_000)]
    rows += [
        (None, None, None),
        (200, "", ""),
        (201, "http://long.example", f"<div>{'</div><div>'.join(lines)}"),
    ]
    rows += [
        (202, None, "<p>same<div>a</div>"),
        (203, None, "<p>same<div>b</div>"),
        rows[0],
    ]
    expected += [
        (None, ""),
        (200, ""),
        (201, "\n".join(lines)),
        (202, "same\na"),
        (203, "same\nb"),
        expected[0],
    ]
    pages_df = create_small_df(
        any_spark, rows, "page_id bigint, url string, html string"
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(["text", "host", "cohort"], lit("mine"))
    )
    assert collect_sorted(
        extract_articles(pages_df), "page_id", "text"
    ) == plain.sort_rows(expected)
    assert extract_articles(pages_df.limit(0)).collect() == []
