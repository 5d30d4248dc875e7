"""The sheet tokenizer reads back whatever a standard CSV writer wrote, for any cell text."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from issueloom.sources.sheets import _sheet_parser

cell = st.text(alphabet=st.sampled_from(list('ab ,"\r\nxé ;')), max_size=6)
record = st.lists(cell, min_size=1, max_size=4)


@settings(max_examples=300, deadline=None)
@given(st.lists(record, min_size=1, max_size=6), st.sampled_from(["\r\n", "\n"]), st.booleans(), st.booleans())
def test_round_trip(records, ending, bom, final_newline):
    parse = _sheet_parser()
    buf = io.StringIO()
    csv.writer(buf, lineterminator=ending, quoting=csv.QUOTE_MINIMAL).writerows(records)
    text = buf.getvalue()
    if not final_newline:
        text = text[: -len(ending)]
    data = (b"\xef\xbb\xbf" if bom else b"") + text.encode("utf-8")
    got, endings, has_bom = parse(data)
    # The writer quotes a lone empty cell (""), so no record becomes a blank line.
    expected = [[c.replace("\r\n", "\n").replace("\r", "\n") for c in r] for r in records]
    assert got == expected
    assert has_bom == bom
    assert endings <= {ending}
