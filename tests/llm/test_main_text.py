import itertools
import random

import pytest

from vigil.llm.main_text import cut, extract, learn, main_blocks


def cost(sides, evidence, ties):
    return (sum(abs(e) for side, e in zip(sides, evidence) if side != (e > 0) and e)
            + sum(c for a, b, c in ties if sides[a] != sides[b]))


@pytest.mark.parametrize("seed", range(40))
def test_no_labelling_is_cheaper_than_the_cut(seed):
    draw = random.Random(seed)
    n = draw.randrange(1, 10)
    evidence = [draw.choice([-3, -1, -0.5, 0, 0.5, 1, 2]) for _ in range(n)]
    ties = [(a, b, draw.choice([0.25, 0.5, 1, 2])) for a in range(n) for b in range(a + 1, n) if draw.random() < 0.5]
    least = min(cost(sides, evidence, ties) for sides in itertools.product([True, False], repeat=n))
    assert cost(cut(evidence, ties), evidence, ties) == pytest.approx(least)


def test_article_without_what_surrounds_it():
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>"</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a><li>Menu</ul></nav>
    <div class="cookie-notice">We use cookies.</div><div id="layout"><article><header><h1>A &amp; B</h1></header>
    <p>First&nbsp;line<br>goes   on.<p>So.<div class="ad">Buy this, it is cheap.</div><ul><li>One<li>Two <b>bold</ul>
    <form><p>Your name<input></form><script>x()</script><!-- no --><table><tr><td>1<td>2<tr><td>3</table>
    <div class="comments"><p>Great article, thank you very much for it!</p><div class="content">Me too.</div></div>
    </article><aside class="sidebar"><p>Related things to read, quite a long line of text here.</p></aside></div>
    <footer>&copy; us</footer>"""
    assert main_blocks(html, {}) == ["A & B", "First line goes on.", "So.", "One", "Two bold", "1 2", "3"]


@pytest.mark.parametrize("html, blocks", [
    (None, []), ("", []), ("   ", []), ("<nav>menu</nav>", []), ("plain &lt;text&gt;", ["plain <text>"]),
    ("<div class='wrap sidebar'><article>In</article></div>", ["In"]),
    ("<form><main><p>Whole page in a form</main></form>", ["Whole page in a form"]),
    ("<aside><article>Teaser</article></aside>", []),
    ("<p>cut off <b>here", ["cut off here"]), ("</div></p>x</i>y", ["xy"]), ("a<p hidden>b</p>c", ["a", "c"])])
def test_odd_pages(html, blocks):
    assert main_blocks(html, {}) == blocks


def test_long_and_deep_pages():
    assert len(main_blocks("<article>" + "<p>one more</p>" * 20_000 + "</article>", {})) == 20_000
    assert len(main_blocks("<div>x" * 20_000, {})) == 20_000
    assert len(main_blocks("<article>" + "<p>x<nav>y</nav>" * 5_000, {})) == 5_000


def page(draw, named):
    """A page of made-up words, with or without telling names, and its main text."""
    def line(n):
        return " ".join(draw.choice(["alpha", "beta", "gamma", "delta"]) for _ in range(n))
    body = [line(draw.randrange(12, 80)) + "." for _ in range(draw.randrange(3, 8))]
    article, nav, foot = ("article", "nav", "footer") if named else ("div", "div", "div")
    menu = "".join(f"<li><a href='/'>{line(2)}</a></li>" for _ in range(8))
    html = (f"<body><{nav}><ul>{menu}</ul></{nav}><{article}>" + "".join(f"<p>{p}</p>" for p in body)
            + f"</{article}><{foot}><a href='/'>{line(1)}</a></{foot}></body>")
    return html, "\n\n".join(body)


def test_pages_without_names_are_labelled_by_what_named_ones_teach(spark):
    draw = random.Random(1)
    pages = [(i, *page(draw, named=i % 2 == 0)) for i in range(200)]
    rows = spark.createDataFrame(pages, "page_id long, html string, expected string").repartition(3)
    found = extract(rows).collect()
    assert len(found) == 200 and all(r["text"] == r["expected"] for r in found)


def test_empty_table_nulls_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, None, "old", 3), (None, "<p>new", "old", 3), (None, "<p>new", "old", 3)],
                                 "page_id long, html string, text string, n long")
    assert sorted(r["text"] for r in extract(rows).collect()) == ["", "new", "new"]
    assert extract(rows).columns == ["page_id", "n", "text"]
    assert extract(rows.limit(0)).count() == 0 and learn(rows.limit(0))
