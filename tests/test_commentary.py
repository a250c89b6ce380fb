"""Commentary extraction from saved pages (markup made up for the tests)."""

from crease.functions.html_blocks import extract_blocks
from crease.operators import commentary
from crease.operators.commentary import commentary_ball_link, extract_commentary
from tests.fixtures import deliveries_df

OVER = 'class="cb-mat-mnu-wrp cb-ovr-num ng-binding ng-scope"'
TEXT = 'class="cb-com-ln ng-binding ng-scope cb-col cb-col-90"'

PAGE = f"""<div id="comm_1">
  <div><div {OVER}> 19.6 </div></div>
  <p {TEXT}> B to A, <b>FOUR</b> &amp; the win </p>
</div>
<div id="comm_2"><p {TEXT}>Skipped: no over</p></div>
<div id="x_comm_3"><div {OVER}>19.5</div><p {TEXT}>Skipped: wrong id prefix</p></div>
<div id="comm_4">
  <div class="cb-ovr-num cb-mat-mnu-wrp ng-binding ng-scope">19.4</div>
  <p {TEXT}>Skipped: class order differs</p>
</div>
<div id="comm_5"><div {OVER}>19.3</div><p {TEXT}></p></div>"""


def test_block_rules_page():
    assert extract_blocks(PAGE) == [("19.6", "B to A, FOUR & the win"), ("19.3", "")]


def test_malformed_markup():
    page = (f'<script>var t = "</p>";</script><ul><li>a<li>b</ul>'
            f'<div id="comm_9"><div {OVER}>\t0.1\n</div><p {TEXT}> first  line\n'
            f'<div id="comm_10"><div {OVER}>0.2</div><p {TEXT}>second</div></div>')
    assert extract_blocks(page) == [("0.1", "first  line"), ("0.2", "second")]


def test_no_blocks():
    assert extract_blocks("<html><body><p>nothing</p></body></html>") == []
    assert extract_blocks("") == []


def test_extract_and_link(spark):
    pages = spark.createDataFrame(
        [("crawl/a.html", 5, 1, PAGE.replace("19.6", "0.3")), ("mirror/a.html", None, None, PAGE),
         ("crawl/empty.html", 5, 1, "<p>none</p>")],
        "page_id string, match_id bigint, inning int, html string")
    rows = extract_commentary(pages)
    got = sorted((r.page_id, r.block_no, r.over_label) for r in rows.collect())
    assert got == [("crawl/a.html", 0, "0.3"), ("crawl/a.html", 1, "19.3"),
                   ("mirror/a.html", 0, "19.6"), ("mirror/a.html", 1, "19.3")]
    link = {r.block_no: r for r in commentary_ball_link(rows, pages, deliveries_df(spark)).collect()}
    assert set(link) == {0, 1}
    assert (link[0].over_no, link[0].ball, link[0].batter, link[0].total_runs) == (0, 3, "E", 0)
    assert link[1].batter is None                             # no such ball


def test_many_pages_go_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(commentary, "PAGES_PER_TASK", 5)
    pages = spark.createDataFrame([(f"p{i}", PAGE) for i in range(60)], "page_id string, html string")
    rows = extract_commentary(pages)
    assert rows.rdd.getNumPartitions() == 12 and rows.count() == 120
