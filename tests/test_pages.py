"""Tests for parsing boards from captured HTML. Pages are synthetic, some deliberately malformed."""

import html
import time
from decimal import Decimal

from pyspark.sql import functions as F

from draftlens.functions.markup import decode_entities
from draftlens.plans.pages import extract_status, extract_board_rows
from tests.boards import HEADER, ROW, make_page
from tests.support import table, collect_sorted_tuples

STATUS_CASES = [
    (make_page(), "ok", 1),
    (make_page(""), "ok", 0),
    (make_page(ROW + "<tr></tr>"), "ok", 2),
    (make_page(start="<TABLE class=x ID='adp'>"), "ok", 1),
    (make_page(start="<table\nid = adp>"), "ok", 1),
    (make_page(start='<table title="a > b" hidden id="adp">'), "ok", 1),
    (make_page("<tr><td>1<td>A<tr><td>2<td>B"), "ok", 2),
    (
        make_page('<tr><td title="colspan=2" data-colspan=2>colspan=2</td></tr>'),
        "ok",
        1,
    ),
    (make_page(f"<!-- {ROW}<table> -->{ROW}"), "ok", 1),
    (
        f"<!-- {make_page('')} --><script>'{make_page('')}'</script>{make_page()}{make_page('')}",
        "ok",
        1,
    ),
    (
        "<p "
        + 'a="b" ' * 50_000
        + ">"
        + make_page(f"<tr><td>{'<b>x</b>' * 50_000}</td></tr>"),
        "ok",
        1,
    ),
    (None, "no_table", 0),
    ("", "no_table", 0),
    (f"<!-- {make_page()}", "no_table", 0),
    (make_page(start='<table id="ADP">'), "no_table", 0),
    (make_page(start='<table id="adp2" data-id="adp">'), "no_table", 0),
    (make_page(start="<table title=' id=adp '>"), "no_table", 0),
    (make_page(start='<div id="adp"><table>'), "no_table", 0),
    (make_page(start='<tablet id="adp">'), "no_table", 0),
    (make_page().replace("</table>", ""), "bad_table", 0),
    (make_page("<tr><td><table></table></td></tr>"), "bad_table", 0),
    (make_page("<tr><TD class=a ROWSPAN=1>x</TD></tr>"), "bad_table", 0),
    (make_page(header=HEADER.replace("ADP", "adp")), "bad_table", 0),
    (make_page(header=ROW + HEADER), "bad_table", 0),
    (make_page("", header=""), "bad_table", 0),
]


def make_captures_df(spark, pages):
    rows = [
        {"capture_id": capture_id, "html": text}
        for capture_id, text in enumerate(pages)
    ]
    return table(spark, "capture_id long, html string", rows)


def test_extract_status_classifies_every_page(spark):
    statuses = collect_sorted_tuples(
        extract_status(make_captures_df(spark, [text for text, *_ in STATUS_CASES]))
    )
    assert statuses == [
        (capture_id, *case[1:]) for capture_id, case in enumerate(STATUS_CASES)
    ]


def test_unclosed_tags_do_not_slow_down_parsing(spark):
    malformed_pages = [
        "<table " * 50_000,
        make_page("<tr><td>" + "<a " * 50_000 + "<td " * 50_000),
    ]
    start_time = time.monotonic()
    assert (
        extract_board_rows(make_captures_df(spark, malformed_pages))
        .filter("rk IS NULL")
        .count()
        == 1
    )
    assert time.monotonic() - start_time < 60


def test_cells_are_mapped_by_header_cleaned_and_cast(spark):
    column_names = [
        "<b>#</b>&nbsp;Picks",
        "Note",
        "Player",
        "Player",
        "ADP",
        "Rk",
        "Team",
        "Position(s)",
    ]
    header = (
        "<tr>"
        + "".join(f"<th>{name}</th>" for name in [*column_names, "Min", "Max"])
        + "</tr>"
    )
    link = " <a href='>'>Jos&eacute;\n O&#x27;Lark</a> "
    first_row = ["007", "x", link, "x", "1.5", "1", "&lt;b&gt;"]
    second_row = ["1234567890", "", "&nbsp;", "", "1.234", "-2", "NA", "QB", "1.0", "٣"]
    body = "".join(
        f"<tr><td>{'</td>junk<td>'.join(cells)}</td></tr>"
        for cells in (first_row, second_row)
    )
    assert collect_sorted_tuples(
        extract_board_rows(
            make_captures_df(spark, [make_page(body, header), "<p>closed</p>"])
        )
    ) == [
        (0, 1, 1, "José O'Lark", "<b>", None, Decimal("1.5"), None, None, 7),
        (0, 2, None, None, "NA", "QB", None, None, None, None),
    ]


def test_decode_entities_matches_html_unescape(spark):
    texts = [
        "A &amp; B & C &amp;lt; &",
        "&quot;&apos;&ccaron;&lpar;&unknown; &amp &#65",
        "&#233;&#xE9;&#X1F3C8;&#0000065;&#146;",
        "&#0;&#xD800;&#1114112;&#99999999999999999999;&#;&#x;",
    ]
    df = table(spark, "text string", [{"text": text} for text in texts])
    for text, decoded in df.select("text", decode_entities(F.col("text"))).collect():
        assert decoded == html.unescape(text)
