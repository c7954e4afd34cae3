from boardtrend.plans.merged_cells import spanned_records, wrong_colleges
from boardtrend.sources.html import fill_grid, parse_page

# A made-up board: the second college is merged, so its second row only has four cells.
BOARD = """<table><thead><tr><th>t<th>c<th>u<th>q<th>a<th>r</thead>
<tr><td rowspan=4>T</td><td rowspan=2>Arts</td><td>History<td>1<td>2<td>2:1
<tr><td>Music<td>3<td>3<td>1:1
<tr><td rowspan=" 2 ">Science &amp; more<td>Math<td>4<td>8<td>2:1
<tr><td>Physics<td>5<td>5<td>1:1
<tr><td>U<td>Law<td>Law<td>6<td>6<td>1:1</table>"""


def test_cells_cover_the_rows_and_columns_they_span():
    page = parse_page("""<table><tr><td rowspan=2>a<th colspan=2>b<td rowspan=0>c<tr><td colspan=x>d<td>e<td>f<tr><td>g
        <tbody><tr><td rowspan=9>h<td>i<tbody><tr><td>j</table>""")
    assert fill_grid(page.rows) == [["a", "b", "b", "c"], ["a", "d", "e", "c", "f"], ["g", "", "", "c"], ["h", "i"], ["j"]]


def test_records_with_a_wrong_college_are_found(spark):
    pages = spark.createDataFrame([(1, "s", None, "track", False, None, BOARD), (2, "s", None, "track", False, None, None)],
                                  "capture_id long, source_id string, captured_at timestamp, layout string, legacy boolean, constant_college string, html string")
    records = spanned_records(pages)
    assert [tuple(row["spans"]) for row in records.orderBy("row_order").collect()] == [
        ("T", None, "Arts", "History", "1", "2", "2:1"), ("T", None, "Arts", "Music", "3", "3", "1:1"),
        ("T", None, "Science & more", "Math", "4", "8", "2:1"), ("T", None, "Science & more", "Physics", "5", "5", "1:1"),
        ("U", None, "Law", "Law", "6", "6", "1:1")]
    assert [tuple(row) for row in wrong_colleges(records).collect()] == [(1, 3, "s", "Science & more", "Arts")]
