"""Plain-Python readings of the parsing rules, used as independent references in tests."""

from __future__ import annotations

import json
import math
from html.parser import HTMLParser

INT32 = (-(2 ** 31), 2 ** 31 - 1)
LISTING_TEXT = ["id", "timestamp", "batch_date", "code_insee", "ville", "dpe", "description"]
LISTING_INT = ["surface", "nb_pieces"]
LISTING_ORDER = ["id", "timestamp", "batch_date", "code_insee", "ville", "surface", "nb_pieces", "price", "dpe",
                 "description"]


def _reject_constant(name):
    raise ValueError(name)


def strict_json(text):
    return json.loads(text, parse_constant=_reject_constant)


def outcome(status, body):
    if status != 200 or body is None or body == "":
        return "error"
    try:
        doc = strict_json(body)
    except ValueError:
        return "error"
    if not isinstance(doc, dict):
        return "no_data"
    data = doc.get("data")
    if data is None or data is False or data == 0 or data == "" or data == [] or data == {}:
        return "no_data"
    if isinstance(data, list) and all(isinstance(e, dict) for e in data):
        return "ok"
    return "error"


def seismic(raw):
    if isinstance(raw, bool):
        return 0
    if isinstance(raw, int):
        return max(0, min(raw, 5))
    if isinstance(raw, str):
        parts = raw.split()
        if parts:
            token = parts[0]
            digits = token[1:] if token[:1] in "+-" else token
            if digits and digits.isascii() and digits.isdigit():
                return max(0, min(int(token), 5))
    return 0


def summarize(body):
    data = strict_json(body)["data"]
    return (any(e.get("libelle_risque_long") == "Inondation" for e in data),
            any(e.get("libelle_risque_long") == "Industriel" for e in data),
            seismic(data[0].get("classement_sismique")))


def _object(value: bytes | None):
    if value is None:
        return None
    try:
        doc = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def _text(v, any_value=True):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False) if any_value else None


def _int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if INT32[0] <= v <= INT32[1] else None


def _number(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def decode_listing(value):
    doc = _object(value)
    if doc is None:
        return tuple([None] * len(LISTING_ORDER))
    out = {}
    for f in LISTING_TEXT:
        out[f] = _text(doc.get(f))
    for f in LISTING_INT:
        out[f] = _int(doc.get(f))
    out["price"] = _number(doc.get("price"))
    return tuple(out[f] for f in LISTING_ORDER)


def decode_risk(value):
    doc = _object(value)
    if doc is None:
        return (None, None, None, None)
    b = [doc.get(k) if isinstance(doc.get(k), bool) else None for k in ("risque_inondation", "risque_industriel")]
    return (_text(doc.get("code_insee")), b[0], b[1], _int(doc.get("risque_sismique")))


def decode_rate(value):
    doc = _object(value)
    if doc is None:
        return (None, None, 4.5, None)
    nominal = _number(doc.get("taux_nominal_20ans"))
    return (_text(doc.get("date_valeur"), any_value=False), _number(doc.get("taux_euribor_3m")),
            4.5 if nominal is None else nominal, _number(doc.get("taux_usure")))


class _Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, attrs, parent, []


class _TreeBuilder(HTMLParser):
    """A document tree: every element with its children and text, void elements empty."""

    VOID = set("area base br col embed hr img input link meta param source track wbr".split())

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", [], None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, attrs, self.current)
        self.current.children.append(node)
        if tag not in self.VOID:
            self.current = node

    def handle_endtag(self, tag):
        node = self.current
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def _elements(node):
    for c in node.children:
        if isinstance(c, _Node):
            yield c
            yield from _elements(c)


def _text_of(node):
    return "".join(c if isinstance(c, str) else _text_of(c) for c in node.children)


def index_rate(status, html):
    if status != 200 or html is None:
        return None
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    card = next((e for e in _elements(builder.root) if e.tag == "div"
                 and "card-body" in " ".join(v or "" for k, v in e.attrs if k == "class").split()), None)
    if card is None:
        return None
    table = next((e for e in _elements(card) if e.tag == "table"), None)
    if table is None:
        return None
    cells = [e for e in _elements(table) if e.tag == "td"]
    if not cells:
        return None
    text = _text_of(cells[-1]).strip().replace("%", "").strip()
    body = text[1:] if text[:1] in "+-" else text
    whole, _, frac = body.partition(".")
    if not body or not (whole or frac) or not (whole == "" or (whole.isascii() and whole.isdigit())) \
            or not (frac == "" or (frac.isascii() and frac.isdigit())):
        return None
    return float(text)


def same_float(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b
