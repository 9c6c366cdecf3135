"""Extract the main text of web pages by composite text density.

A page's elements form a tree. An element's density is its characters per tag, lowered by the share of
them that are link text, so that menus score little and prose scores much. The sum of the densities of an
element's children is highest for the one that directly holds the article's paragraphs. The path from the
body to the densest element gives the threshold: what is less dense than the thinnest element on that path
is not worth a look. Of the rest the element of the highest sum is the article. Elements that are never
part of an article (menus, forms, adverts, comments of readers) are left out first, by tag and class. A
class such as "with-sidebar" may also name a wrapper of the article; of wrappers the children are judged.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from courtside.llm.common import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOT_TEXT = frozenset("script style noscript template svg math iframe object canvas head title select textarea button".split())
NOT_MAIN = frozenset("nav header footer aside form dialog menu".split())
BLOCKS = frozenset("address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# Words in class, id or role that mark what is around an article: the first wherever they are, the second inside an
# article only as a name of their own, the third there only for elements that are mostly links.
FOREIGN = r"ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|comments?|reader-comments?|disqus|replies|sidebar|side-bar|related|newsletter|subscribe|popup|modal"
BESIDE = r"banner|notice|share|sharing|social|breadcrumbs?|navbar|navigation|nav|footer|masthead|pagination|widget"
AROUND = re.compile(rf"(?:^|[\s_-])(?:{FOREIGN}|{BESIDE}|menu|header)(?:$|[\s_-])", re.I)
NEVER_MAIN = re.compile(rf"(?:^|[\s_-])(?:{FOREIGN})(?:$|[\s_-])|(?:^|\s)(?:{BESIDE})(?:$|\s)", re.I)
PARAGRAPH_ENDS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th".split())


class Node:
    __slots__ = ("tag", "parent", "parts", "chars", "tags", "link_chars", "link_tags", "left_out", "marks", "block", "density", "total")

    def __init__(self, tag: str, parent: Node | None, left_out: bool, marks: str = ""):
        """marks: class, id and role of an element that may be around the article, else empty."""
        self.tag, self.parent, self.left_out, self.marks = tag, parent, left_out, marks
        self.block: Node = self if parent is None or tag in BLOCKS else parent.block  # the innermost one around its text
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, False)
        self.all = [self.root]
        self.open: Counter[str] = Counter()

    def go_up(self, to: Node) -> None:
        """End all open elements below one of them."""
        while self.at is not to:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self.at.tag == "head" and tag not in IN_HEAD and tag not in ("html", "head"):
            self.end_head()
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:  # a block ends an open paragraph, and an item ends the one before it
            node = self.at.block
            if node.tag == "p" or node.tag == tag and tag in PARAGRAPH_ENDS:
                self.go_up(node.parent)
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        node = Node(tag, self.at, tag in NOT_TEXT or tag in NOT_MAIN, marks if AROUND.search(marks) else "")
        self.at.parts.append(node)
        self.all.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.open[tag] > 0:
            node = self.at
            while node.tag != tag:
                node = node.parent
            self.go_up(node.parent)

    def end_head(self):
        """Leave an open head: its end tag is optional."""
        self.handle_endtag("head")

    def handle_data(self, data):
        if self.at.tag == "head" and data.strip():
            self.end_head()
        self.at.parts.append(data)


def leave_out_around(nodes: list[Node]) -> None:
    """Leave out the elements whose class, id or role marks them as around the article, but not those that
    wrap it: they contain the article the page names, or most of its text outside links.

    The named article is the article element with most such text, or else the main element. What lies
    outside of it is no wrapper, however long: readers may write more than the author. Inside of it a name such as
    entry-header or a list of class menu says little, so these are left out only if most of their text is links."""
    if not any(node.marks for node in nodes):
        return
    plain, linked = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0)
    for node in reversed(nodes):
        if node.left_out:
            plain[node] = linked[node] = 0
            continue
        plain[node] += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            plain[node], linked[node] = 0, plain[node] + linked[node]
        if node.parent:
            plain[node.parent] += plain[node]
            linked[node.parent] += linked[node]
    named = next((max(found, key=plain.get) for tag in ("article", "main") if (found := [n for n in nodes if n.tag == tag and plain[n]])), None)
    wrappers, node = set(), named
    while node:
        wrappers.add(node)
        node = node.parent
    inside = {named or nodes[0]}
    for node in nodes:
        if node.parent in inside:
            inside.add(node)
        if not node.marks or node in wrappers or node in inside and 2 * plain[node] > plain[nodes[0]]:
            continue
        node.left_out = named is None or node not in inside or bool(NEVER_MAIN.search(node.marks)) or linked[node] > plain[node]


def measure(nodes: list[Node]) -> None:
    """Sum characters and tags upwards (nodes come parents first), then give each node its density and
    the sum of its children's. What lies in an element that is left out counts nowhere."""
    for node in nodes:
        node.left_out = node.left_out or node.parent is not None and node.parent.left_out
    for node in reversed(nodes):
        if node.left_out:
            node.chars = node.tags = node.link_chars = node.link_tags = 0
            continue
        node.chars += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent:
            node.parent.chars += node.chars
            node.parent.tags += node.tags + 1
            node.parent.link_chars += node.link_chars
            node.parent.link_tags += node.link_tags
    body = nodes[0]
    body_links = body.link_chars / max(body.chars, 1)
    for node in reversed(nodes):
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * max(node.link_chars, 1) + body_links * node.chars + math.e)
            ratio = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = node.chars / max(node.tags, 1) * math.log(max(ratio, 1) + 1) / math.log(base + 1)
            node.density *= 1 - node.link_chars / node.chars
        if node.parent and node.chars:
            node.parent.total += node.density


def main_node(nodes: list[Node]) -> Node:
    """The element of the highest sum among those as dense as the thinnest on the densest one's path."""
    node = max(nodes, key=lambda n: n.total)
    threshold = node.density
    while node:
        threshold = min(threshold, node.density)
        node = node.parent
    best = max((n for n in nodes if n.density >= threshold), key=lambda n: n.total)
    while best.parent and best.parent.tag not in ("html", "body") and (best.tag not in BLOCKS or best.tag in PARAGRAPH_ENDS or best.tag in ("ul", "ol", "dl", "table", "tbody")):
        best = best.parent  # a paragraph, a list or a table is part of an article, not all of it
    node = best
    while node:  # all of the article, if the page names it
        if node.tag in ("article", "main"):
            return node
        node = node.parent
    return best


def blocks(top: Node) -> list[str]:
    """The texts of the blocks under a node, in page order, white space made one space each."""
    out, text = [], []

    def end() -> None:
        if words := "".join(text).split():
            out.append(" ".join(words))
        text.clear()

    waiting: list = [top]
    while waiting:
        part = waiting.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            text.append(part)
        elif part.tag == "br":
            text.append(" ")
        elif not part.left_out:
            if part.tag in BLOCKS:
                end()
                waiting.append(None)
            waiting.extend(reversed(part.parts))
    end()
    return out


def extract(html: str) -> str:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    leave_out_around(builder.all)
    measure(builder.all)
    return " ".join(blocks(main_node(builder.all))) if builder.root.chars else ""


def _extracted(batches):
    for batch in batches:
        texts = [extract(html) for html in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return per row page_id, url, text (the blocks of the main element, joined by one space; empty if there
    is none) and n_chars.

    A null or empty html has no text, and broken markup is read as far as it goes. Rows are read one by one,
    so repeated rows come back as often as they occur; an empty table gives an empty one."""
    rows = pages.selectExpr("CAST(page_id AS LONG) AS page_id", "url", "coalesce(html, '') AS html")
    return rows.mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark, folder: str) -> DataFrame:
    """Extract the main text of all pages."""
    return extract_main_text(read_table(spark, folder, "pages"))
