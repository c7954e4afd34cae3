"""Pages read from files in made-up folders."""

import datetime as dt
from boardtrend.plans.records import history_path, rejects_path
from boardtrend.sources.html import decode_page

ROW = "<table><tr><td>의과대학<td>의예과<td>5<td>10<td>2.00 : 1</table>"
AT = "captured_at=2026-09-09T01%3A02%3A03.000456"


def test_pages_are_decoded_by_what_they_declare():
    assert decode_page('<meta charset="EUC-KR">똠'.encode("cp949")).endswith("똠")
    assert decode_page("<!-- <meta charset=euc-kr> --><META http-equiv=x content='text/html; charset=utf-8'>합".encode()).endswith("합")
    assert decode_page("<meta charset=unheard-of>합".encode()).endswith("합") and decode_page("합".encode()) == "합"
