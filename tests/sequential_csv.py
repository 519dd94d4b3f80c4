"""A sequential, line-by-line CSV archive reader used as a brute-force check."""

from __future__ import annotations


def read_archive_sequentially(lines: list[tuple[str, int, str]]) -> list[tuple[str, int, list]]:
    """lines: (file, line_no, text). Returns (file, first_line, fields) per record."""
    out = []
    by_file: dict[str, list[tuple[int, str]]] = {}
    for f, no, text in lines:
        by_file.setdefault(f, []).append((no, text))
    for f, rows in by_file.items():
        rows.sort()
        record_first = None
        buf = ""
        in_quote = False
        for no, text in rows:
            if record_first is None:
                record_first, buf = no, text
            else:
                buf += "\n" + text
            in_quote = _ends_in_quote(buf)
            if not in_quote:
                out.append((f, record_first, _fields(buf)))
                record_first = None
        if record_first is not None:
            out.append((f, record_first, _fields(buf)))
    return out


def _scan(text: str):
    """Character state machine; yields (fields, ends_inside_quote)."""
    fields, cur, state, quoted = [], [], "start", False
    for ch in text:
        if state == "start":
            if ch == '"':
                state, quoted = "quoted", True
            elif ch == ",":
                fields.append(None)
            else:
                cur.append(ch)
                state = "plain"
        elif state == "plain":
            if ch == ",":
                fields.append("".join(cur))
                cur, state, quoted = [], "start", False
            else:
                cur.append(ch)
        elif state == "quoted":
            if ch == '"':
                state = "quote_seen"
            else:
                cur.append(ch)
        elif state == "quote_seen":
            if ch == '"':
                cur.append('"')
                state = "quoted"
            elif ch == ",":
                fields.append("".join(cur))
                cur, state, quoted = [], "start", False
            else:
                cur.append(ch)
                state = "plain"
    inside = state == "quoted"
    if state == "start":
        fields.append(None)
    else:
        fields.append("".join(cur) if (cur or quoted) else None)
    return fields, inside


def _ends_in_quote(text: str) -> bool:
    return _scan(text)[1]


def _fields(text: str) -> list:
    return _scan(text)[0]
