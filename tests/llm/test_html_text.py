import time

from tickframe.llm.html_layouts import layout
from tickframe.llm.html_text import Page, extract, fit_pages, kept_nodes, node_features


def test_held_out_layouts():
    trees, right = fit_pages(), 0
    for seed in range(10_000, 10_100):
        page = Page(layout(seed))
        kept = kept_nodes(page.parent, trees.log_odds(node_features(page)).tolist())
        right += all(kept[node] == page.main[node] for node, _ in page.blocks)
    assert right >= 95


def test_no_node_is_kept_below_a_dropped_one():
    assert kept_nodes([-1, 0, 1, 1, 0], [0, -5, 2, 2, 1]) == [True, False, False, False, True]
    assert kept_nodes([-1, 0, 1, 1, 0], [0, -3, 2, 2, -1]) == [True, True, True, True, False]


def test_pages(spark):
    article = ('<html><head><title>T</title><script>var a="</p>"</script></head><body><nav><ul><li><a href="/x">Home</a>'
               '</ul></nav><article><h1>Head &amp; line</h1><p>One <b>two&#33;<br>three\n  four<p>Five.</article>'
               "<footer>&copy; site</footer></body></html>")
    rows = [(1, article, "a"), (2, None, "b"), (3, "", None), (4, "plain &lt;text", "d"), (None, "<div>" * 3000 + "x", "e")]
    got = {r.page_id: r.text for r in extract(spark.createDataFrame(rows, "page_id long, html string, text string"),
                                             fit_pages()).collect()}
    assert got[1] == "Head & line\nOne two! three four\nFive."
    assert got[2] == got[3] == "" and got[4] == "plain <text"


def texts(html):
    return [text for _, text in Page(html).blocks]


def test_missing_end_tags_lose_no_text():
    assert texts("<article><p>One<button>x<p>Two<p>Three</article><p>Four") == ["One", "Two", "Three", "Four"]
    assert texts("<button>x<div>Menu</div></button>One <svg><g>y<path/></g></svg>line<p>Two") == ["One line", "Two"]
    assert texts("<p>One<select><option>a<svg>b</select> more<canvas>c") == ["One more"]
    assert texts("One</div></button></p><textarea><p>x</textarea>Two") == ["One", "Two"]


def test_unmatched_end_tags_take_little_time():
    start = time.process_time()
    assert texts("<div>" * 50_000 + "</p>" * 100_000 + "<button>" * 50_000 + "<p>x") == ["x"]
    assert time.process_time() - start < 20
