"""Per-page extraction helpers that run inside Spark tasks (``mapInArrow``).

Each returns plain Python values for one page; the field rules that follow
(fallbacks, filling, parsing of lines and JSON) are Spark expressions.
"""

from __future__ import annotations

from estatelake.functions.html import Node, element_text, parse, raw_text, text_lines

# Labelled-card selectors per field, in the order they are tried:
# ("attr-contains", attribute, text) | ("attr-equals", attribute, text, tag) | ("tag", tag) | ("tag-in", outer, inner)
LABELLED_SELECTORS = {
    "title": [("tag", "h2"), ("tag-in", "h2", "a"), ("attr-contains", "aria-label", "Title")],
    "price": [("attr-contains", "aria-label", "Price"), ("attr-equals", "aria-label", "price", "span"),
              ("attr-contains", "data-testid", "price")],
    "location": [("attr-contains", "aria-label", "Location"), ("attr-contains", "data-testid", "location")],
    "area": [("attr-contains", "aria-label", "Area"), ("attr-contains", "data-testid", "area")],
    "bedrooms": [("attr-contains", "aria-label", "Bed"), ("attr-contains", "data-testid", "bed")],
    "bathrooms": [("attr-contains", "aria-label", "Bath"), ("attr-contains", "data-testid", "bath")],
}
FIELDS = ["title", "price", "location", "area", "bedrooms", "bathrooms"]


def _match(sel: tuple, n: Node) -> bool:
    kind = sel[0]
    if kind == "tag":
        return n.tag == sel[1]
    if kind == "tag-in":
        if n.tag != sel[2]:
            return False
        p = n.parent
        while p is not None:
            if p.tag == sel[1]:
                return True
            p = p.parent
        return False
    if kind == "attr-contains":
        v = n.attrs.get(sel[1])
        return v is not None and sel[2] in v
    if kind == "attr-equals":
        return n.tag == sel[3] and n.attrs.get(sel[1]) == sel[2]
    raise ValueError(kind)


def _within(card: Node, sel: tuple) -> Node | None:
    return card.find(lambda n: _match(sel, n))


def positional_cards(root: Node) -> list[dict]:
    cards = root.find_all(lambda n: n.tag == "article" and "listing-card" in n.classes())
    out = []
    for i, card in enumerate(cards, start=1):
        data = card.find(lambda n: n.tag == "data")
        details = card.find(lambda n: n.tag == "div" and "listing-card-details" in n.classes())
        h2 = details.find(lambda n: n.tag == "h2") if details is not None else None
        loc = card.find(lambda n: n.tag == "div" and {"text-caption-1", "text-gray__dark_2"} <= n.classes())
        ul = card.find(lambda n: n.tag == "ul" and "list-none" in n.classes())
        items = [c for c in ul.children if isinstance(c, Node) and c.tag == "li"] if ul is not None else []
        vals = [element_text(items[j]) if j < len(items) else None for j in range(3)]
        out.append({
            "position": i, "element": "article",
            "title": element_text(h2), "price": data.attrs.get("value") if data is not None else None,
            "location": element_text(loc), "area": vals[0], "bedrooms": vals[1], "bathrooms": vals[2],
        })
    return out


def labelled_cards(root: Node) -> list[dict]:
    """Per article: for each field the candidate of each selector (text, else aria-label,
    else NULL) in selector order, and its non-empty spans as (label, text)."""
    out = []
    for i, card in enumerate(root.find_all(lambda n: n.tag == "article"), start=1):
        row = {"position": i, "element": "article"}
        for field in FIELDS:
            cands = []
            for sel in LABELLED_SELECTORS[field]:
                el = _within(card, sel)
                if el is None:
                    cands.append(None)
                    continue
                text = element_text(el)
                aria = el.attrs.get("aria-label")
                cands.append(text if text else (aria if aria else None))
            row[field + "_c"] = cands
        spans = []
        for sp in card.find_all(lambda n: n.tag == "span"):
            text = element_text(sp)
            if text:
                spans.append({"label": sp.attrs.get("aria-label"), "text": text})
        row["spans"] = spans
        out.append(row)
    return out


def card_line_elements(root: Node) -> list[dict]:
    """Every article and every li containing an article, in start-tag order, with its lines."""
    out = []
    pos = 0
    for n in root.iter():
        if n.tag == "article" or (n.tag == "li" and n.find(lambda d: d.tag == "article") is not None):
            pos += 1
            out.append({"position": pos, "element": n.tag, "lines": text_lines(n)})
    return out


def embedded_facts(root: Node) -> tuple[str | None, str | None]:
    """(content of script#__NEXT_DATA__, content attribute of meta[itemprop=numberOfItems])."""
    script = root.find(lambda n: n.tag == "script" and n.attrs.get("id") == "__NEXT_DATA__")
    meta = root.find(lambda n: n.tag == "meta" and n.attrs.get("itemprop") == "numberOfItems")
    return raw_text(script), (meta.attrs.get("content") if meta is not None else None)


def extract_page(source: str, html: str) -> dict:
    """All facts of one page for its layout: cards (or lines), script JSON and item count."""
    root = parse(html)
    facts = {"cards": [], "next_data": None, "item_count": None}
    if source == "positional":
        facts["cards"] = positional_cards(root)
    elif source == "labelled":
        facts["cards"] = labelled_cards(root)
    elif source == "textcards":
        facts["cards"] = card_line_elements(root)
    elif source == "embedded":
        facts["next_data"], facts["item_count"] = embedded_facts(root)
    return facts
