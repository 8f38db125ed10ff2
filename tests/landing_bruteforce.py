"""Plain-Python statement of the landing-file rules, used as a brute-force check.

A character-by-character RFC 4180 reader, independent of the Spark code.
"""

from __future__ import annotations

FEED = ["invoice_and_item_number", "date", "store_number", "store_name", "address", "city",
        "zip_code", "store_location", "county_number", "county", "category", "category_name",
        "vendor_number", "vendor_name", "item_number", "item_description", "pack",
        "bottle_volume_ml", "state_bottle_cost", "state_bottle_retail", "bottles_sold",
        "sale_dollars", "volume_sold_liters", "volume_sold_gallons"]


def status(content, path):
    if content is None:
        return "missing"
    if len(content) == 0:
        return "empty"
    if not path.lower().endswith(".csv"):
        return "unsupported"
    return "admitted"


def encoding(b: bytes):
    if b[:4] in (b"\xff\xfe\x00\x00", b"\x00\x00\xfe\xff"):
        return "UTF-32", True
    if b[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return "UTF-16", True
    if b[:3] == b"\xef\xbb\xbf":
        return "UTF-8", True
    head = b[:10000]
    try:
        head.decode("utf-8")
        return "UTF-8", False
    except UnicodeDecodeError as e:
        if e.reason == "unexpected end of data":
            return "UTF-8", False
        return "ISO-8859-1", False


def decode(b: bytes, enc: str) -> str:
    if enc == "UTF-8":
        t = b.decode("utf-8", "replace")
        return t[1:] if t.startswith("﻿") else t
    if enc == "ISO-8859-1":
        return b.decode("latin-1")
    if enc == "UTF-16":
        return b.decode("utf-16", "replace")
    return b.decode("utf-32", "replace")


def delimiter(text: str):
    line = text.split("\n", 1)[0]
    if line.endswith("\r"):
        line = line[:-1]
    counts = {d: 0 for d in [",", ";", "\t", "|"]}
    inq = False
    for ch in line:
        if ch == '"':
            inq = not inq
        elif not inq and ch in counts:
            counts[ch] += 1
    best = max(counts.values())
    for d in [",", ";", "\t", "|"]:
        if counts[d] == best:
            return d, best


def records(text: str, sep: str):
    """List of records, each a list of field values (None for empty); only a field's first character opens quotes."""
    recs, fields, cur, inq, i = [], [], [], False, 0
    start = 0
    n = len(text)
    while i < n:
        ch = text[i]
        if inq:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    inq = False
            else:
                cur.append(ch)
        elif ch == '"' and i == start:
            inq = True
        elif ch == sep:
            fields.append("".join(cur))
            cur = []
            start = i + 1
        elif ch == "\n" or (ch == "\r" and i + 1 < n and text[i + 1] == "\n"):
            if ch == "\r":
                i += 1
            fields.append("".join(cur))
            recs.append(fields)
            fields, cur = [], []
            start = i + 1
        else:
            cur.append(ch)
        i += 1
    if cur or fields or not text.endswith("\n"):
        fields.append("".join(cur))
        recs.append(fields)
    return [[v if v != "" else None for v in r] for r in recs]


def parse_file(content: bytes, enc=None, sep=None):
    e = enc or encoding(content)[0]
    text = decode(content, e)
    d = sep or delimiter(text)[0]
    return records(text, d)


def load_auto_rows(file_id, content):
    recs = parse_file(content)
    header = [h if h is not None else "" for h in recs[0]]
    out = []
    for no, r in enumerate(recs[1:], start=1):
        row = [file_id, no]
        for c in FEED:
            row.append(r[header.index(c)] if c in header and header.index(c) < len(r) else None)
        out.append(tuple(row))
    return out
