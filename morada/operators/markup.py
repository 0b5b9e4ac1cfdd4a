"""Parse and query a single HTML page. This runs in Python because Spark's XPath functions reject malformed HTML."""

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple
from xml.etree.ElementTree import Element, TreeBuilder

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Selector(NamedTuple):
    """A tag and CSS class. A single class matches any token of the class attribute; several must match it exactly."""

    tag: str
    css_class: str = ""


def parse_page(html: str | None) -> Element:
    """Parse HTML into an element tree. Unclosed elements end with their parent; comment and script text is dropped."""
    if html is None:
        raise ValueError("no content")
    parser = _HTMLTreeParser()
    parser.feed(html)
    parser.drop_unfinished_markup()
    parser.close()
    parser.handle_endtag("#page")
    return parser.tree.close()


def find_all(node: Element | None, selector: Selector) -> Iterator[Element]:
    """Yield the matching descendants in document order, or nothing if `node` is None."""
    required_classes = selector.css_class.split()
    for element in () if node is None else node.iter(selector.tag):
        classes = element.get("class", "").split()
        if element is not node and (
            not required_classes
            or required_classes == classes
            or selector.css_class in classes
        ):
            yield element


def find(node: Element | None, *path: Selector) -> Element | None:
    """Follow a path of nested selectors, taking the first match at each step. Return None if any step has no match."""
    for selector in path:
        node = next(find_all(node, selector), None)
    return node


def get_text(node: Element | None) -> str | None:
    """Return all text inside a node, untrimmed and with entities decoded."""
    return None if node is None else "".join(node.itertext())


def iter_child_nodes(node: Element) -> Iterator[Element | None]:
    """Yield the direct children in order, with None as a placeholder for each text node."""
    if node.text:
        yield None
    for child in node:
        yield child
        if child.tail:
            yield None


class _HTMLTreeParser(HTMLParser):
    """Lenient parser that builds an element tree from the standard library's `HTMLParser` events."""

    def __init__(self) -> None:
        super().__init__()
        self.tree = TreeBuilder()
        self._open: list[str] = []
        self._open_counts: Counter[str] = Counter()
        self.handle_starttag("#page", [])

    def drop_unfinished_markup(self) -> None:
        """Close an unterminated comment or discard an incomplete tag in a truncated page, so neither is parsed as text."""
        if self.rawdata.startswith("<") and not self.cdata_elem:
            if self.rawdata.startswith(("<!", "<?")):
                self.handle_comment("")
            self.rawdata = ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tree.start(tag, {name: value or "" for name, value in attrs})
        if tag in _VOID_TAGS:
            self.tree.end(tag)
        else:
            self._open.append(tag)
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            closed_tag = self._open.pop()
            self._open_counts[closed_tag] -= 1
            self.tree.end(closed_tag)

    def handle_data(self, data: str) -> None:
        if self._open[-1] not in ("script", "style"):
            self.tree.data(data)

    def handle_comment(self, data: str) -> None:
        self.handle_startendtag("#comment", [])

    handle_decl = handle_pi = unknown_decl = handle_comment
