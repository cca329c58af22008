"""The quote-panel parser on hand-written pages (all markup is made up for the tests)."""

import datetime as dt

from tickframe.functions.html_panel import panel_pairs
from tickframe.plans import quotes


def row(label, value, tip="tip"):
    return f"<div><span><div>{label}</div><div>{tip}</div></span><div>{value}</div></div>"


def page(*rows, panel_attrs='class="eYanAe"', after=""):
    return f"<html><body><div {panel_attrs}>{''.join(rows)}</div>{after}</body></html>"


def test_rows_in_document_order():
    html = page(row("Market cap", "3.10T USD"), row("P/E ratio", "35.2"), row("Dividend yield", "0.72%"))
    assert panel_pairs(html) == [
        {"label": "Market cap", "value": "3.10T USD"},
        {"label": "P/E ratio", "value": "35.2"},
        {"label": "Dividend yield", "value": "0.72%"},
    ]


def test_no_panel_and_empty_panel():
    assert panel_pairs("<html><body><div>No match</div></body></html>") is None
    assert panel_pairs(None) is None
    assert panel_pairs(page()) == []


def test_class_token_rules():
    assert panel_pairs(page(row("a", "b"), panel_attrs='class="x eYanAe y"')) == [{"label": "a", "value": "b"}]
    assert panel_pairs(page(row("a", "b"), panel_attrs='class="eYanAeX"')) is None
    assert panel_pairs(page(row("a", "b"), panel_attrs='class="eyanae"')) is None
    mention = "<html><body><p>eYanAe</p><script>var c = '<div class=\"eYanAe\">';</script></body></html>"
    assert panel_pairs(mention) is None
    assert panel_pairs(page(row("a", "b"), panel_attrs='id="eYanAe"')) is None


def test_panel_of_any_tag():
    html = f"<section class='eYanAe'>{row('P/E ratio', '12')}</section>"
    assert panel_pairs(html) == [{"label": "P/E ratio", "value": "12"}]


def test_row_with_two_divs_is_ignored():
    html = page("<div><div>Market cap</div><div>1B</div></div>", row("P/E ratio", "9"))
    assert panel_pairs(html) == [{"label": "P/E ratio", "value": "9"}]


def test_wrapper_div_is_also_a_candidate():
    html = page("<div>" + row("Market cap", "1B") + "</div>")
    pairs = panel_pairs(html)
    # The wrapper's first div is the whole row, its third the tip; the row itself follows.
    assert pairs[-1] == {"label": "Market cap", "value": "1B"}
    assert pairs[0]["label"] == "Market captip1B"


def test_nested_tags_and_no_break_space_kept():
    html = page(row("Market cap", "<b>3.10T</b> USD"), row("Dividend yield", "0.5% x"))
    assert panel_pairs(html) == [
        {"label": "Market cap", "value": "3.10T USD"},
        {"label": "Dividend yield", "value": "0.5% x"},
    ]


def test_only_first_panel_and_cut_off_pages():
    second = '<div class="eYanAe">' + row("P/E ratio", "99") + "</div>"
    assert panel_pairs(page(row("P/E ratio", "1"), after=second)) == [{"label": "P/E ratio", "value": "1"}]
    cut = '<html><body><div class="eYanAe">' + row("P/E ratio", "7")
    assert panel_pairs(cut) == [{"label": "P/E ratio", "value": "7"}]


def test_void_and_unmatched_tags():
    html = page("<div><span><div>Market<br>cap</div><img src=x><div>t</div></span><div>1</div></div></p>")
    assert panel_pairs(html) == [{"label": "Marketcap", "value": "1"}]


def test_quote_statistics_values(spark):
    now = dt.datetime(2024, 3, 4, 23, 30)
    pages = [
        (1, "AAA", now, "u", 200, page(row("Market cap", "3.10T USD"), row("P/E ratio", "35.2"),
                                       row("Dividend yield", "0.72%"))),
        (2, "BBB", now, "u", 200, page(row("Market cap", "1B"), row("P/E ratio", "-"), row("Dividend yield", "-"))),
        (3, "CCC", now, "u", 200, page()),
        (4, "DDD", now, "u", 200, page(row("P/E ratio", "1,234.5"), row("P/E ratio", "2,000"))),
        (5, "EEE", now, "u", 200, page(row("Market cap ", "1B"), row("market cap", "2B"))),
        (6, "FFF", now, "u", 503, page(row("P/E ratio", "5"))),
        (7, "GGG", now, "u", 200, "<html>No results</html>"),
        (8, "HHH", now, "u", 200, None),
    ]
    df = spark.createDataFrame(pages, "page_seq long, stock string, fetched_at timestamp, url string, "
                                      "status int, html string")
    symbols = spark.createDataFrame([(s, i) for i, s in enumerate("AAA BBB CCC DDD EEE FFF GGG HHH".split())],
                                    "stock string, pos long")
    rows = {r.stock: r for r in quotes.quote_statistics(df, symbols).collect()}
    assert set(rows) == {"AAA", "BBB", "CCC", "DDD", "EEE"}
    assert (rows["AAA"].market_cap, rows["AAA"].pe_ratio, rows["AAA"].dividend) == ("3.10T USD", 35.2, "0.72%")
    assert (rows["BBB"].pe_ratio, rows["BBB"].dividend) == (None, "0")
    assert (rows["CCC"].market_cap, rows["CCC"].pe_ratio, rows["CCC"].dividend) == ("0", 0.0, "0")
    assert rows["DDD"].pe_ratio == 2000.0
    assert rows["EEE"].market_cap == "0"
    assert [rows[s].id for s in ["AAA", "BBB", "CCC", "DDD", "EEE"]] == [1, 2, 3, 4, 5]
    assert rows["AAA"].date == dt.date(2024, 3, 4)


def test_parser_never_raises_on_random_markup():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up fragments of broken markup, stitched together at random.
    pieces = st.sampled_from([
        "<div", ">", "</div>", '<div class="eYanAe">', "<span>", "</span>", "<br>", "</br>", "<!--", "-->",
        "<script>", "</script>", "&amp;", "&#x41;", "&bogus;", "<![CDATA[x]]>", "text", " ", "\n", "<",
        "</", "'", '"', "<div class=eYanAe", "<p/>", "<template>", "</template>", "é", "\x00",
    ])

    @settings(max_examples=400, deadline=None)
    @given(parts=st.lists(pieces, max_size=40))
    def check(parts):
        result = panel_pairs("".join(parts))
        assert result is None or isinstance(result, list)

    check()


def test_deeply_nested_page_and_encoded_class(spark):
    row = "<div><span><div>P/E ratio</div><div>tip</div></span><div>12.5</div></div>"
    deep = "<div>" * 5000 + "x" + "</div>" * 5000
    pages = spark.createDataFrame(
        [(1, "A", f'<div class="eYanAe">{row}</div>{deep}'), (2, "B", deep + f'<div class="eYan&#65;e">{row}</div>'),
         (3, "C", '<p class="eYanAe">' + "<b>" * 5000 + row), (4, "D", deep)], "page_seq long, stock string, html string")
    got = {r.page_seq: r.pairs for r in quotes.quote_stat_pairs(pages).collect()}
    assert [tuple(p) for p in got[1]] == [tuple(p) for p in got[2]] == [tuple(p) for p in got[3]] == [("P/E ratio", "12.5")]
    assert got[4] is None
    assert len(panel_pairs(f'<div class="eYanAe">{deep}</div>')) == 4997


def test_only_some_pages_of_a_batch_are_python_text_at_a_time():
    import tracemalloc

    import pyarrow as pa

    from tickframe.functions.html_panel import _panel_pairs_udf

    pages = pa.array([None, *[f"<p>{i} {'x' * 20_000}</p>" for i in range(1000)]])
    tracemalloc.start()
    try:
        found = _panel_pairs_udf.func(pages)
        assert tracemalloc.get_traced_memory()[1] < 10_000_000  # the pages take 20 MB
    finally:
        tracemalloc.stop()
    assert len(found) == len(pages) and found.null_count == len(pages)
