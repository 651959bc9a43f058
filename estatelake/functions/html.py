"""A small HTML tree and its visible text, for extraction inside Spark tasks.

Only what stored search pages need: a forgiving tree builder (void elements,
implied end of ``p`` and ``li``, unmatched end tags ignored, script and style
content kept as raw text), element lookup by tag / class / attribute, and the
text of an element as trimmed lines. Block elements and ``br`` break lines.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCK = {"p", "div", "li", "article", "section", "ul", "h1", "h2", "h3", "h4", "h5", "h6"}
# Opening one of these closes an open <p> (as browsers do).
CLOSES_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2",
            "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul", "li"}
SCOPE_STOP = {"table", "td", "th", "button", "html"}
HIDDEN = {"script", "style"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None") -> None:
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def iter(self):
        """This element and all descendant elements in document (start-tag) order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))

    def find_all(self, pred) -> list["Node"]:
        return [n for n in self.iter() if n is not self and pred(n)]

    def find(self, pred) -> "Node | None":
        for n in self.iter():
            if n is not self and pred(n):
                return n
        return None


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def _close_through(self, tag: str, stop: set[str]) -> None:
        node = self.cur
        while node is not self.root and node.tag != tag:
            if node.tag in stop:
                return
            node = node.parent
        if node is not self.root:
            self.cur = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close_through("p", SCOPE_STOP)
        if tag == "li":
            self._close_through("li", SCOPE_STOP | {"ul", "ol"})
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.cur.tag == tag:
            self.cur = self.cur.parent

    def handle_endtag(self, tag):
        node = self.cur
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str) -> Node:
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


def text_lines(node: Node) -> list[str]:
    """Visible text lines: tags removed, entities decoded, script/style ignored,
    br and block elements as line breaks, lines trimmed, empty lines dropped."""
    if node.tag in HIDDEN:
        return []
    parts: list[str] = []
    ahead: list[Node | str] = node.children[::-1]
    while ahead:
        c = ahead.pop()
        if isinstance(c, str):
            parts.append(c)
        elif c.tag == "br":
            parts.append("\n")
        elif c.tag in BLOCK:
            parts.append("\n")
            ahead.append("\n")
            ahead.extend(reversed(c.children))
        elif c.tag not in HIDDEN:
            ahead.extend(reversed(c.children))
    return [s for s in (line.strip() for line in "".join(parts).split("\n")) if s]


def element_text(node: Node | None) -> str | None:
    """Lines of an element joined by newline; NULL for a missing element."""
    return None if node is None else "\n".join(text_lines(node))


def raw_text(node: Node | None) -> str | None:
    """Unprocessed text content (used for script bodies)."""
    if node is None:
        return None
    return "".join(c for c in node.children if isinstance(c, str))
