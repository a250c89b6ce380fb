"""Commentary blocks of one saved HTML page, read with the standard library's parser.

A block is a ``div`` whose id starts with a prefix (``comm_``). Within it, the
first descendant ``div`` whose class attribute is exactly the over class and
the first descendant ``p`` whose class attribute is exactly the text class
are taken; a block lacking either is skipped, an empty element counts. The
text of an element is all text inside it with tags dropped and entities
decoded, stripped of white space at both ends. Script and style contents
are not text. Malformed markup is closed the way browsers close it: a
``p`` ends at the end of its enclosing element or at the next block-level
start tag, and an end tag closes every element opened after its match.
"""

from __future__ import annotations

from html.parser import HTMLParser

BLOCK_ID_PREFIX = "comm_"
OVER_CLASS = "cb-mat-mnu-wrp cb-ovr-num ng-binding ng-scope"
TEXT_CLASS = "cb-com-ln ng-binding ng-scope cb-col cb-col-90"

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr", "keygen"}
# Start tags that close an open paragraph.
CLOSES_P = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir",
            "div", "dl", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3",
            "h4", "h5", "h6", "header", "hgroup", "hr", "li", "listing", "main", "menu", "nav",
            "ol", "p", "pre", "section", "summary", "table", "ul"}
# Elements a paragraph or list item is never closed across.
SCOPE = {"applet", "button", "caption", "html", "marquee", "object", "table", "td", "th",
         "template"}
NOT_TEXT = {"script", "style", "template"}


class _Element:
    __slots__ = ("tag", "block", "captures")

    def __init__(self, tag):
        self.tag = tag
        self.block = None      # the block this element opens, if any
        self.captures = []     # text buffers this element fills


class _Block:
    __slots__ = ("seq", "over", "text")

    def __init__(self, seq):
        self.seq = seq
        self.over = None
        self.text = None


class _BlockParser(HTMLParser):
    def __init__(self, id_prefix, over_class, text_class):
        super().__init__(convert_charrefs=True)
        self.id_prefix, self.over_class, self.text_class = id_prefix, over_class, text_class
        self.stack: list[_Element] = []
        self.done: list[_Block] = []
        self.seq = 0

    # -- element stack
    def _open_blocks(self):
        return [e.block for e in self.stack if e.block is not None]

    def _pop_to(self, index: int) -> None:
        while len(self.stack) > index:
            element = self.stack.pop()
            if element.block is not None:
                self.done.append(element.block)

    def _close_in_scope(self, tag: str, boundaries: set) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.stack[i].tag
            if t == tag:
                self._pop_to(i)
                return
            if t in boundaries:
                return

    # -- parser events
    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close_in_scope("p", SCOPE)
        if tag == "li":
            self._close_in_scope("li", SCOPE | {"ol", "ul"})
        a = {}
        for k, v in attrs:
            a.setdefault(k, v)
        element = _Element(tag)
        klass = a.get("class")
        if tag == "div" and klass == self.over_class:
            for block in self._open_blocks():
                if block.over is None:
                    block.over = []
                    element.captures.append(block.over)
        elif tag == "p" and klass == self.text_class:
            for block in self._open_blocks():
                if block.text is None:
                    block.text = []
                    element.captures.append(block.text)
        if tag == "div" and (a.get("id") or "").startswith(self.id_prefix):
            element.block = _Block(self.seq)
            self.seq += 1
        if tag in VOID:
            if element.block is not None:
                self.done.append(element.block)
            return
        self.stack.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack and self.stack[-1].tag == tag:
            self._pop_to(len(self.stack) - 1)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                self._pop_to(i)
                return

    def handle_data(self, data):
        if any(e.tag in NOT_TEXT for e in self.stack):
            return
        for element in self.stack:
            for buf in element.captures:
                buf.append(data)

    def finish(self):
        self.close()
        self._pop_to(0)
        return sorted(self.done, key=lambda b: b.seq)


def extract_blocks(html: str, id_prefix: str = BLOCK_ID_PREFIX, over_class: str = OVER_CLASS,
                   text_class: str = TEXT_CLASS) -> list[tuple[str, str]]:
    """The (over label, commentary) pairs of a page, in document order."""
    if not html or id_prefix not in html:
        return []
    parser = _BlockParser(id_prefix, over_class, text_class)
    parser.feed(html)
    out = []
    for block in parser.finish():
        if block.over is not None and block.text is not None:
            out.append(("".join(block.over).strip(), "".join(block.text).strip()))
    return out
