"""Splitting raw CSV files into records."""

from __future__ import annotations

from tillwise.sources.landings import parse_file


def test_only_line_feeds_end_a_record():
    # Made up for the test: lone carriage returns in plain and quoted fields, and at the end of the file.
    content = 'a,b\r\nx\ry,1\n"p\rq\r\nr",2\r\r\n\n,3\r'
    assert list(parse_file(content)) == [["a", "b"], ["x\ry", "1"], ["p\rq\r\nr", "2\r"], ["", "3\r"]]
    assert list(parse_file(None)) == list(parse_file("\n\r\n")) == []
