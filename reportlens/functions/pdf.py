"""Text of simple PDF files: the strings each page shows, in page-tree order.

A small fallback for when no PDF library is installed. It follows the page
tree from the catalog, reads each page's content streams (plain or
Flate-compressed) and joins the strings shown by the ``Tj``, ``TJ``, ``'``
and ``"`` operators; a new text line (``T*``, ``'``, ``"``) adds a line
break. Hex strings starting with the UTF-16 byte-order mark are UTF-16, other
strings Latin-1. It does not handle object streams, font encodings or
cross-reference streams: such files raise ``ValueError`` and become error rows.
"""

from __future__ import annotations

import re
import zlib

_OBJ = re.compile(rb"(\d+)\s+(\d+)\s+obj\b(.*?)endobj", re.S)
_REF = rb"(\d+)\s+\d+\s+R"
_STREAM = re.compile(rb"stream\r?\n(.*?)\r?\nendstream", re.S)
_TOKEN = re.compile(rb"\((?:\\.|[^\\)])*\)|<[0-9A-Fa-f\s]*>|\[|\]|T\*|Tj|TJ|'|\"|[^\s()<>\[\]]+", re.S)
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"(": b"(", b")": b")", b"\\": b"\\"}


def _objects(data: bytes) -> dict[int, bytes]:
    return {int(m.group(1)): m.group(3) for m in _OBJ.finditer(data)}


def _ref(body: bytes, key: bytes):
    m = re.search(rb"/" + key + rb"\s+" + _REF, body)
    return int(m.group(1)) if m else None


def _pages(objs: dict[int, bytes], node: int, seen: set) -> list[int]:
    if node in seen or node not in objs:
        raise ValueError(f"broken page tree at object {node}")
    seen.add(node)
    body = objs[node]
    if re.search(rb"/Type\s*/Page\b", body):
        return [node]
    kids = re.search(rb"/Kids\s*\[(.*?)\]", body, re.S)
    if not kids:
        raise ValueError(f"page tree node {node} has no kids")
    return [p for k in re.findall(_REF, kids.group(1)) for p in _pages(objs, int(k), seen)]


def _content(objs: dict[int, bytes], page: bytes) -> bytes:
    m = re.search(rb"/Contents\s*(\[(.*?)\]|" + _REF + rb")", page, re.S)
    if not m:
        return b""
    refs = re.findall(_REF, m.group(2)) if m.group(2) is not None else [m.group(3)]
    out = []
    for r in refs:
        body = objs[int(r)]
        s = _STREAM.search(body)
        if not s:
            raise ValueError(f"content object {int(r)} has no stream")
        raw = s.group(1)
        out.append(zlib.decompress(raw) if b"/FlateDecode" in body[: s.start()] else raw)
    return b"\n".join(out)


def _string(token: bytes) -> str:
    if token.startswith(b"<"):
        raw = bytes.fromhex(re.sub(rb"\s", b"", token[1:-1]).decode() + ("0" if len(re.sub(rb"\s", b"", token[1:-1])) % 2 else ""))
    else:
        raw = re.sub(rb"\\([0-7]{1,3}|.)", lambda m: bytes([int(m.group(1), 8) & 0xFF]) if m.group(1)[:1].isdigit()
                     else _ESCAPES.get(m.group(1), m.group(1)), token[1:-1], flags=re.S)
    if raw.startswith(b"\xfe\xff"):
        return raw[2:].decode("utf-16-be")
    return raw.decode("latin-1")


def _page_text(stream: bytes) -> str:
    parts, operands = [], []
    for tok in _TOKEN.findall(stream):
        if tok in (b"Tj", b"'", b'"'):
            if tok != b"Tj":
                parts.append("\n")
            parts.extend(_string(t) for t in operands if t[:1] in (b"(", b"<"))
            operands = []
        elif tok == b"TJ":
            parts.extend(_string(t) for t in operands if t[:1] in (b"(", b"<"))
            operands = []
        elif tok == b"T*":
            parts.append("\n")
            operands = []
        elif tok[:1] in (b"(", b"<", b"[", b"]"):
            operands.append(tok)
        elif not re.fullmatch(rb"[-+.\d]+|/\S+", tok):
            operands = []
    return "".join(parts)


def pdf_page_texts(data: bytes) -> list[str]:
    """The text of every page of a simple PDF file, in page order."""
    if not data.startswith(b"%PDF-"):
        raise ValueError("not a PDF file")
    objs = _objects(data)
    trailer = data[data.rfind(b"trailer"):] if b"trailer" in data else b""
    root = _ref(trailer, b"Root")
    if root is None or root not in objs:
        raise ValueError("no document catalog")
    pages_root = _ref(objs[root], b"Pages")
    if pages_root is None:
        raise ValueError("catalog has no page tree")
    return [_page_text(_content(objs, objs[p])) for p in _pages(objs, pages_root, set())]
