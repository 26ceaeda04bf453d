"""Brute-force code-list extraction with Python's HTML parser, to check the Spark extraction."""

from __future__ import annotations

import re
from html.parser import HTMLParser


class _Doc(HTMLParser):
    """Collects tables (class, rows of cell texts) and list-item texts in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[tuple[str, list[list[str]]]] = []
        self.items: list[str] = []
        self._table = None
        self._row = None
        self._cell = None
        self._item = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._table = (dict(attrs).get("class") or "", [])
            self.tables.append(self._table)
        elif tag == "tr" and self._table is not None:
            self._row = []
            self._table[1].append(self._row)
        elif tag in ("td", "th") and self._row is not None:
            self._cell = []
        elif tag == "li":
            self._item = []

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self._cell is not None:
            self._row.append("".join(self._cell))
            self._cell = None
        elif tag == "tr":
            self._row = None
        elif tag == "table":
            self._table = None
        elif tag == "li" and self._item is not None:
            self.items.append("".join(self._item))
            self._item = None

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)
        if self._item is not None:
            self._item.append(data)


def _text(s: str) -> str:
    return re.sub(r"\[\d+\]", "", s).strip()


def language_codes(html: str) -> dict[str, str]:
    doc = _Doc()
    doc.feed(html)
    table = next(rows for cls, rows in doc.tables if "wikitable" in cls)
    out: dict[str, str] = {}
    for row in table[1:]:
        if len(row) < 2:
            continue
        name, code = _text(row[0]), _text(row[1])
        if re.fullmatch("[a-z]{2}", code) and name and code not in out:
            out[code] = name
    return out


def region_codes(html: str) -> dict[str, tuple[str, str]]:
    doc = _Doc()
    doc.feed(html)
    out: dict[str, tuple[str, str]] = {}
    for item in doc.items:
        t = _text(item)
        m = re.fullmatch(r"([a-z]{2}) (.{3,})", t, re.S)
        if m and m.group(1) not in out:
            out[m.group(1)] = (m.group(2), "0")
    for _, rows in doc.tables:
        for row in rows:
            if len(row) >= 2:
                code, name = _text(row[0]), _text(row[1])
                if re.fullmatch("[a-z]{4}", code) and len(name) >= 3 and code not in out:
                    out[code] = (name, "1")
    return out
