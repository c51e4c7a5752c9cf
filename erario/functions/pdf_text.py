"""Text of PDF pages, line by line as it stands on the page.

Reads what report generators write: a plain cross-reference table, page streams stored plain or Flate-compressed, and
upright text in a fixed-pitch font with Windows-1252 codes. Pieces of text may come in any order; their positions tell the
lines and the blanks between words.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Width of a character, and the gap read as a blank, as shares of the font size; how far a piece may lie off its line.
PITCH, BLANK, OFF_LINE = 0.6, 0.2, 0.3

_REF = rb"(\d+)\s+\d+\s+R\b"
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}
_TOKEN = re.compile(rb"\((?:[^()\\]|\\.|\((?:[^()\\]|\\.)*\))*\)|<[0-9A-Fa-f\s]*>|\[|\]|/?[^\s()<>\[\]/]+", re.S)


class PdfError(ValueError):
    """The bytes are no PDF that can be read whole."""


def _objects(data: bytes) -> tuple[dict[int, bytes], bytes]:
    """Objects by number, and the trailer."""
    at = re.search(rb"startxref\s+(\d+)\s+%%EOF\s*\Z", data)
    if not data.lstrip().startswith(b"%PDF-") or not at or not data.startswith(b"xref", int(at[1])):
        raise PdfError("no cross-reference table")
    table, _, trailer = data[int(at[1]) : at.start()].partition(b"trailer")
    number, starts = 0, {}
    for line in table.split(b"\n")[1:]:
        entry = line.split()
        if len(entry) == 2:
            number = int(entry[0])
        elif len(entry) == 3:
            if entry[2] == b"n":
                starts[number] = int(entry[0])
            number += 1
    ends = sorted([*starts.values(), int(at[1])])
    return {n: data[start : ends[bisect_right(ends, start)]] for n, start in starts.items()}, trailer


def _dictionary(body: bytes) -> bytes:
    return re.split(rb"\bstream\r?\n|\bendobj\b", body, maxsplit=1)[0]


def _stream(objects: dict[int, bytes], number: int) -> bytes:
    body = objects[number]
    head = _dictionary(body)
    start = re.compile(rb"\s*stream\r?\n").search(body, len(head) - 1 if body[len(head) - 1 : len(head)].isspace() else len(head))
    length = re.search(rb"/Length\s+(?:" + _REF + rb"|(\d+))", head)
    if not start or not length:
        raise PdfError("page without a stream")
    size = int(length[2]) if length[2] else int(re.search(rb"obj\s+(\d+)", objects[int(length[1])])[1])
    data = body[start.end() : start.end() + size]
    return zlib.decompress(data) if b"/FlateDecode" in head else data


def _page_numbers(objects: dict[int, bytes], number: int, seen: set[int]) -> Iterator[int]:
    """Pages in reading order, from the tree's root down."""
    if number in seen:
        raise PdfError("page tree in a circle")
    seen.add(number)
    node = _dictionary(objects[number])
    kids = re.search(rb"/Kids\s*\[(.*?)\]", node, re.S)
    if kids:
        for kid in re.findall(_REF, kids[1]):
            yield from _page_numbers(objects, int(kid), seen)
    else:
        yield number


def _string(token: bytes) -> str:
    if token[:1] == b"<":
        digits = re.sub(rb"\s", b"", token[1:-1])
        raw = bytes.fromhex((digits + b"0" * (len(digits) % 2)).decode())
    else:

        def plain(m: re.Match) -> bytes:
            return bytes([int(m[1], 8) & 255]) if m[1] else b"" if m[2] in (b"\n", b"\r\n", b"\r") else _ESCAPES.get(m[2], m[2])

        raw = re.sub(rb"\\(?:([0-7]{1,3})|(\r\n|.))", plain, token[1:-1], flags=re.S)
    return raw.decode("cp1252", "replace")


def _pieces(content: bytes) -> Iterator[tuple[float, float, float, str]]:
    """(y, x, font size, text) of every string a page shows."""
    size, leading, line, x, stack = 1.0, 0.0, (0.0, 0.0), 0.0, []
    for token in _TOKEN.findall(content):
        if token[:1] in b"(<[]/" or re.fullmatch(rb"[-+]?\d*\.?\d+|\d+\.", token):
            stack.append(token)
            continue
        numbers = [float(t) for t in stack if t[:1] not in b"(<[]/"]
        if token == b"Tf":
            size = numbers[-1]
        elif token == b"TL":
            leading = numbers[-1]
        elif token == b"BT":
            line, x = (0.0, 0.0), 0.0
        elif token == b"Tm":
            line = numbers[-2], numbers[-1]
            x = line[0]
        elif token in (b"Td", b"TD"):
            leading = -numbers[-1] if token == b"TD" else leading
            line = line[0] + numbers[-2], line[1] + numbers[-1]
            x = line[0]
        elif token in (b"T*", b"'", b'"'):
            line = line[0], line[1] - leading
            x = line[0]
        if token in (b"Tj", b"TJ", b"'", b'"'):
            for t in stack:
                if t[:1] in b"(<":
                    text = _string(t)
                    yield line[1], x, size, text
                    x += PITCH * size * len(text)
                elif token == b"TJ" and t not in (b"[", b"]"):
                    x -= float(t) * size / 1000
        stack = []


def page_text(content: bytes) -> str:
    """The lines of a page from top to bottom, each from left to right."""
    lines: list[list[tuple[float, float, str]]] = []
    top = None
    for y, x, size, text in sorted(_pieces(content), key=lambda p: -p[0]):
        if top is None or top - y > OFF_LINE * size:
            lines.append([])
            top = y
        lines[-1].append((x, size, text))
    out = []
    for line in lines:
        written, end = "", None
        for x, size, text in sorted(line, key=lambda p: p[0]):
            apart = end is not None and x - end > BLANK * size
            written += (" " if apart else "") + text
            end = x + PITCH * size * len(text)
        out.append(re.sub(r"\s+", " ", written).strip())
    return "\n".join(out)


def pdf_pages(data: bytes | None) -> list[str] | None:
    """The text of each page in reading order; None for what is no PDF, or not a whole one."""
    try:
        objects, trailer = _objects(data or b"")
        root = re.search(rb"/Root\s+" + _REF, trailer)
        pages = re.search(rb"/Pages\s+" + _REF, _dictionary(objects[int(root[1])]))
        out = []
        for number in _page_numbers(objects, int(pages[1]), set()):
            contents = re.search(rb"/Contents\s*(?:\[(.*?)\]|(" + _REF + rb"))", _dictionary(objects[number]), re.S)
            parts = re.findall(_REF, contents[1] or contents[2]) if contents else []
            out.append(page_text(b"\n".join(_stream(objects, int(p)) for p in parts)))
        return out
    except (PdfError, zlib.error, KeyError, TypeError, IndexError, ValueError):
        return None


def pdf_page_texts(content: Column) -> Column:
    """``pdf_pages`` of each file, a batch at a time."""

    @F.pandas_udf("array<string>")
    def pages(contents: pd.Series) -> pd.Series:
        return pd.Series([pdf_pages(c) for c in contents], dtype=object)

    return pages(content)
