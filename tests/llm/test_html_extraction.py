"""The sites, articles and reader comments in these tests are synthetic."""

import random
import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runsift.llm.html_extraction import extract_main_text, infer_wrappers
from runsift.llm.html_tokens import CLOSE, TEXT, tokenize
from runsift.llm.queries import page_texts
from runsift.llm.wrappers import GROUP, fold_free_order, fold_repeats, generalise, parse
from tests.llm.support import (
    create_df,
    prose,
    read_parquet_rows,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"

TEMPLATES = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}"
    "</h1></header>{body}<div class='adSlot'>{noise}</div><footer>{noise}</footer></article>"
    "<section id=comments>{articles}</section></main><aside>{noise}</aside>",
    "named": "<form><div class='page has-sidebar'><div class=cookie-notice>{noise}</div>"
    "<h1>{title}</h1><div class='post-{number} body'>{body}</div><div class=sidebar><p>{noise}"
    "</div><div class=comments>{comments}</div></div></form>",
    "unnamed": "<div class=qa>{menu}</div><div class=qb>{fixed}</div><div class=qc><div class=qd>"
    "<h1>{title}</h1>{body}<div class=qe>Tell a friend</div><ul>{menu}</ul></div>"
    "<div class=qf>{comments}</div></div><div class=qg>{noise}</div>",
    "bare": "<div><ul>{menu}</ul></div><div>{fixed}</div><div><h1>{title}</h1>{body}</div>"
    "<div>{comments}</div><div>{noise}</div>",
    "table": "<table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}<td>{noise}"
    "<tr><td>{fixed}</table>",
    "sections": "<div class=qa>{menu}</div><div class=qb><h1>{title}</h1>{sections}</div>"
    "<div class=qc>{fixed}</div>",
    "blog": "<main><article class='post tag-ads'><header class=entry-header><h1>{title}</h1>"
    "</header><div class=entry>{body}</div></article><div id=comments>{articles}</div></main>",
    "numbered": "<div class=c1>{menu}</div><div class=c2>{noise}</div><div class=c3><h1>{title}"
    "</h1>{body}</div><div class=c4>{comments}</div><div class=c5><p>{noise}</p></div>",
    "rows": "<div class=row><h1>{title}</h1><div class=qa>{body}</div></div>"
    "<div class=row>{comments}</div><div class=row><p>{noise}</p></div>",
    "subtitled": "<div class=qa><h1>Site</h1>{menu}</div><div class=qb><h2>{title}</h2>{body}</div>"
    "<div class=qc>{comments}</div>",
    "enclosed": "<article><h1>{title}</h1>{body}<section class=qa><h3>Talk</h3>{articles}</section>"
    "</article>",
}


def generate_site_page(rng, template):
    def generate_sentence(length):
        return " ".join(prose(rng, length))

    title = generate_sentence(6)
    paragraphs = [
        generate_sentence(rng.randint(15, 60)) for _ in range(rng.randint(1, 6))
    ]
    tags = ["p"] + [rng.choice(["p", "p", "h2", "blockquote"]) for _ in paragraphs]
    comments = [generate_sentence(rng.randint(5, 70)) for _ in range(rng.randrange(6))]
    html = template.format(
        title=title,
        number=rng.randrange(1000),
        body="".join(f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, paragraphs)),
        sections="".join(f"<section><p>{text}</p></section>" for text in paragraphs),
        menu="".join(
            f"<li><a href='/'>{generate_sentence(2)}</a>"
            for _ in range(rng.randint(2, 9))
        ),
        comments="".join(
            f"<div><h4>{generate_sentence(1)}</h4><p>{text}</p></div>"
            for text in comments
        ),
        articles="".join(f"<article><p>{text}</p></article>" for text in comments),
        noise=generate_sentence(12),
        fixed="The same long statement stands on every page. " * 40,
    )
    return html, "\n\n".join([title, *paragraphs])


def run_extraction(spark, rows):
    extracted = extract_main_text(
        with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA))
    ).collect()
    assert all(row.n_chars == len(row.text) for row in extracted)
    return extracted


def test_extracts_articles_from_all_templates(spark):
    rng, rows, expected = random.Random(0), [], {}
    for host, template in TEMPLATES.items():
        for n in range(25):
            html, expected[f"https://{host}.example/{n}"] = generate_site_page(
                rng, template
            )
            rows.append((n, f"https://{host}.example/{n}", html))
    assert {row.url: row.text for row in run_extraction(spark, rows)} == expected


def generate_varied_layout_site(count, boxes, more_tags=()):
    """Generate pages with mostly unique layouts, adding a boilerplate box to the first `boxes`."""
    rng, rows, expected = random.Random(1), [], {}
    for n in range(count):
        title, *texts = (" ".join(prose(rng, 15)) for _ in range(13))
        tags = rng.choices(["p", "h2", "blockquote", *more_tags], k=len(texts))
        blocks = [f"<{tag}>{text}</{tag.split()[0]}>" for tag, text in zip(tags, texts)]
        if n < boxes:
            blocks.insert(
                rng.randint(1, len(blocks)), "<div class=qe>Tell a friend</div>"
            )
        url = f"https://varied.example/{n}"
        rows.append((n, url, f"<article><h1>{title}</h1>{''.join(blocks)}</article>"))
        expected[url] = "\n\n".join([title, *texts])
    return rows, expected


@pytest.mark.parametrize("more_tags", [(), ("ul", "div", "div class=picture")])
def test_removes_rare_boilerplate_from_host_with_many_layouts(spark, more_tags):
    rows, expected = generate_varied_layout_site(900, boxes=4, more_tags=more_tags)
    assert {row.url: row.text for row in run_extraction(spark, rows)} == expected


def test_extracted_text_is_independent_of_layouts_per_wrapper(spark):
    rng, (rows, expected) = random.Random(2), generate_varied_layout_site(30, boxes=3)
    for host, template in TEMPLATES.items():
        for n in range(25):
            html, expected[f"https://{host}.example/{n}"] = generate_site_page(
                rng, template
            )
            rows.append((n, f"https://{host}.example/{n}", html))
    for layouts_per_wrapper in (2, 256):
        actual = extract_main_text(
            create_df(spark, rows, PAGES_SCHEMA), layouts_per_wrapper
        ).collect()
        assert {row.url: row.text for row in actual} == expected


def test_infers_one_compact_wrapper_per_host(spark):
    pages = create_df(spark, generate_varied_layout_site(200, boxes=3)[0], PAGES_SCHEMA)
    (partitioned,), (unpartitioned,) = (
        infer_wrappers(pages, n).filter("wrapper IS NOT NULL").collect()
        for n in (20, 256)
    )
    assert partitioned.wrapper == unpartitioned.wrapper
    assert unpartitioned.wrapper.count(TEXT) < 30


def test_handles_null_empty_duplicate_and_large_pages(spark):
    duplicate = (
        5,
        "http://copies.example/",
        "<article><h1>One</h1><div>story</div></article>",
    )
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "::", "just  text"),
        (None, "x", "<nav>menu</nav>"),
    ]
    rows += [duplicate] * 4 + [
        (6, "//deep", "<div>" * 3000 + "deep"),
        (7, "//long", "<p>a b" * 30_000),
    ]
    expected = [(1, ""), (2, ""), (3, "just text"), (None, ""), (6, "deep")]
    expected += [(5, "One\n\nstory")] * 4 + [(7, "\n\n".join(["a b"] * 30_000))]
    actual = [(row.page_id, row.text) for row in run_extraction(spark, rows)]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert run_extraction(spark, []) == []


def test_removes_boilerplate_from_deeply_nested_pages(spark):
    template = (
        "<nav>%smenu</nav><article><h1>Title</h1><p>first</p><div class=ad>buy</div><p>last</p>"
        "</article><footer>imprint</footer>"
    )
    pages = [
        html
        for tag in ("<div>", "<div class=qa>", "<blockquote>", "<form>")
        for depth in (99, 100, 3000)
        for html in (
            tag * depth + template % "",
            tag * depth + template % (tag * depth),
        )
    ]
    rows = [(n, f"//deep{n}", html) for n, html in enumerate(pages)]
    assert [row.text for row in run_extraction(spark, rows)] == [
        "Title\n\nfirst\n\nlast"
    ] * len(rows)


def test_deeply_nested_end_tags_do_not_close_ancestors():
    html = "<div class=ad>" + "<div>" * 500 + "a" + "</div>" * 500 + "b</div>c"
    advert, sibling = parse(tokenize(html).tokens).children
    assert [text.sources for text in advert.texts()] == [
        [0],
        [1],
    ] and sibling.sources == [2]


def test_page_texts_query_extracts_sample_articles(spark, sample_dir):
    expected = {}
    for page in read_parquet_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = re.split(
            "</?(?:h1|p)>", article.replace("<b>", "").replace("<br>", " ")
        )
        texts = [" ".join(unescape(block).split()) for block in blocks]
        expected[page["page_id"]] = "\n\n".join(filter(None, texts))
    assert {
        row.page_id: row.text for row in page_texts(spark, sample_dir).collect()
    } == expected


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<P title='a>b'>x<b>y</b><br>z &amp;lt; &#x41;&nbsp;1 < 2",
            ["xy z &lt; A 1 < 2"],
        ),
        (
            "<script>'</p><p>'</script><!-- <p>no --><style>p{}</style>a<p>b<!-- open",
            ["a", "b"],
        ),
        ("<p>a<svg/>b<svg><text>no</text></svg></div></p></p>c", ["ab", "c"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
)
def test_tokenize_strips_markup(html, texts):
    assert tokenize(html).texts == texts


def learn_site_wrapper(*pages):
    wrapper, *samples = (fold_repeats(parse(tokenize(page).tokens)) for page in pages)
    for sample in samples:
        generalise(wrapper, sample)
    return wrapper


def test_mismatches_become_optional_and_repeated_groups():
    wrapper = learn_site_wrapper(
        "<h1>a</h1><dl><dt>b<dd>c</dl>", "<dl><dt>d<dd>e<dt>f<dd>g</dl><p>h<p>i"
    )
    assert (
        " ".join(wrapper.tokens())
        == "h1? #text / dl ()+ dt #text / dd #text / / / p* #text /"
    )


def test_merges_unordered_blocks_into_one_group():
    wrapper = parse("p #text / h2? #text / p? #text / h2? #text / ul? #text /".split())
    expected = "p #text / ()* h2? #text / p? #text / / ul? #text /"
    assert " ".join(fold_free_order(wrapper).tokens()) == expected
    assert [text.sources for text in wrapper.texts()] == [[0], [1, 3], [2], [4]]


def as_regex(term):
    inner = "".join(map(as_regex, term.children))
    if term.label not in ("", GROUP):
        inner = f"{TEXT} " if term.label == TEXT else f"{term.label} {inner}{CLOSE} "
    return f"(?:{inner}){['', '?', '+', '*'][term.optional + 2 * term.repeated]}"


TAG_SOUP = st.lists(
    st.sampled_from(["<div>", "</div>", "<p>x", "<h2>x</h2>", "<li>x", "</p>x"])
)


@given(st.lists(TAG_SOUP.map("".join), min_size=1, max_size=4))
@settings(deadline=None)
def test_wrapper_matches_all_training_pages(pages):
    pattern = as_regex(learn_site_wrapper(*pages))
    for page in pages:
        tokens = parse(tokenize(page).tokens).tokens()
        assert re.fullmatch(pattern, "".join(f"{token} " for token in tokens))
