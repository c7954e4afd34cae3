"""The HTML extractor against a hand-traced page (all text made up for the test)."""

from html.parser import HTMLParser

import pyarrow as pa

from boardtrend.sources.html import PAGES_AT_ONCE, parse_batches, parse_grids, parse_page, render_text

PAGE = """<h2>Summary</h2>
<table><tr><td>All<td>12<td>90<td>7.50 : 1</table>
<h2><b>의학과</b> 경쟁률 현황</h2>
<div><table><tr><td>not a sibling</td></tr></table></div>
<table>
  <thead><tr><th>a</th><th>b</th><th>c</th><th>d</th><th>e</th></tr></thead>
  <tbody><tr><td></td><td>&nbsp;R&amp;D  track </td><td>12</td><td>90</td><td>7.50 : 1</td></tr></tbody>
  <tfoot><tr><td colspan="2">Total</td><td>12</td><td>90</td><td>7.50 : 1</td></tr></tfoot>
</table>"""


def test_body_rows_headers_and_heading_table():
    p = parse_page(PAGE, "의학과 경쟁률 현황")
    body = [r["cells"] for r in p.rows if r["section"] == "tbody"]
    assert body == [["All", "12", "90", "7.50 : 1"], ["not a sibling"], ["", "R&D track", "12", "90", "7.50 : 1"]]
    assert p.header_count == 5
    assert p.heading_found and p.heading_table == 2
    chosen = [r["cells"] for r in p.rows if r["table_idx"] == p.heading_table]
    assert chosen == [[], ["", "R&D track", "12", "90", "7.50 : 1"], ["Total", "12", "90", "7.50 : 1"]]


def test_missing_heading_and_malformed_markup():
    p = parse_page("<p>점검 중<table><tr><td>a<br>b <td> x <!-- c --> y<script>z</script><td>cut<tabl", "없음")
    assert not p.heading_found and p.heading_table is None
    assert [r["cells"] for r in p.rows] == [["a\nb", "x y", "cut"]]
    assert parse_page(None).rows == [] and parse_page("<<<>>>").rows == []


def test_tfoot_inside_tbody_and_th_rows():
    page = "<table><tbody><tr><th>h<th>h</tr><tr><td>1<td>2</tr><tfoot><tr><td>T</tr></tfoot></tbody></table>"
    p = parse_page(page)
    assert [(r["section"], r["cells"]) for r in p.rows] == [("tbody", []), ("tbody", ["1", "2"]), ("tfoot", ["T"])]


def test_render_text_collapses_spaces():
    assert render_text(["  a   b ", None, " c  "]) == "a b\nc"


def test_nested_tables_and_marked_sections():
    page = ("<table><thead><tr><th>a<td><table><tr><th>b</table></thead>"
            "<tr><td>A<table><tr><td>x<td>y</table><td>B</table><![if IE]><table><tr><td>after</table>")
    p = parse_page(page)
    assert [r["cells"] for r in p.rows] == [["b"], [], ["Axy", "x", "y", "B"], ["x", "y"], ["after"]]
    assert p.header_count == 2


def test_workers_hold_the_rows_of_few_pages():
    pages = [f"<table><tr><td>{n}<td>x</table>" for n in range(5 * PAGES_AT_ONCE + 1)]
    batch = pa.RecordBatch.from_pydict({"capture_id": range(len(pages)), "html": pages})
    parsed, grids = list(parse_batches([batch])), list(parse_grids([batch]))
    assert max(part.num_rows for part in parsed + grids) == PAGES_AT_ONCE
    rows = [row for part in parsed for row in part.to_pylist()]
    assert [(row["capture_id"], row["rows"][0]["cells"]) for row in rows] == [(n, [str(n), "x"]) for n in range(len(pages))]
    assert [row["cells"] for part in grids for row in part.to_pylist()] == [[str(n), "x"] for n in range(len(pages))]


def test_plain_tags_are_read_without_a_search_for_attributes(monkeypatch):
    page = "<table><thead><tr><th>A<tbody><tr><td>x<br>y</td><td><b>1</b></td></tr></table><h2>End</h2>"
    marked = page.replace(">", " class='c'>")  # the same tags with attributes
    expected = parse_page(marked)
    for name in ("parse_starttag", "parse_endtag"):
        monkeypatch.delattr(HTMLParser, name)
    found = parse_page(page)
    assert [row["cells"] for row in found.rows] == [row["cells"] for row in expected.rows] == [[], ["x\ny", "1"]]
    assert found.header_count == expected.header_count == 1


def test_tags_inside_scripts_are_no_markup():
    page = "<table><tr><td>a<script>'</td><td>'</script>b</td><td>c</table>"
    assert [row["cells"] for row in parse_page(page).rows] == [["ab", "c"]]
