"""Lenient HTML parsing into an element tree that holds the counts used to compute text density."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags, grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer header "
        "hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select textarea".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that commonly mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A node in the element tree. `content` holds its text and child elements in document order.

    `furniture` marks definite boilerplate. `named_furniture` marks suspected boilerplate: a form, a nested
    article, or an element with a boilerplate keyword in its class, id or role.
    """

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    furniture: bool = False
    named_furniture: bool = False
    content: list["Element | str"] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    furniture_chars: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    def children(self) -> list["Element"]:
        """Return the direct child elements."""
        return [item for item in self.content if not isinstance(item, str)]

    def path(self) -> list["Element"]:
        """Return this element and its ancestors, up to the body."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.current = Element("body")
        self.elements = [self.current]
        self.open_tags = Counter()
        self.unseen_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if not self.unseen_depth:
            self._close_implied(tag)
        element = Element(tag, self.current)
        in_article = self.open_tags["article"] or self.open_tags["main"]
        element.furniture = tag in _BOILERPLATE_TAGS or (
            tag == "header" and not in_article
        )
        element.named_furniture = tag == "form" or (
            tag == "article" and self.open_tags["article"] > 0
        )
        if attrs:
            self._read_attributes(element, dict(attrs), in_article)
        self.unseen_depth += tag in _INVISIBLE_TAGS
        if not self.unseen_depth:
            self.current.content.append(element)
            self.elements.append(element)
        if tag not in _VOID_TAGS:
            self.current = element
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self.open_tags[tag]:
            closed_tag, self.current = self.current.tag, self.current.parent
            self.open_tags[closed_tag] -= 1
            self.unseen_depth -= closed_tag in _INVISIBLE_TAGS
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self.unseen_depth:
            self.current.content.append(data)
            self.current.chars += len(data.strip())

    def _close_implied(self, tag: str) -> None:
        if tag == "a":
            self.handle_endtag("a")
        elif tag in BLOCK_TAGS and tag != "br":
            self.handle_endtag("p")
            while self.current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self.current.tag)

    @staticmethod
    def _read_attributes(
        element: Element, attributes: dict[str, str | None], in_article: bool
    ) -> None:
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        ):
            element.furniture = True
        if element.tag in BLOCK_TAGS and element.tag not in HEADING_TAGS:
            element.classes = attributes.get("class") or ""
            names = f"{element.classes} {attributes.get('id') or ''} {attributes.get('role') or ''}"
            tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(names)}
            element.named_furniture |= bool(tokens & _BOILERPLATE_KEYWORDS) or (
                "header" in tokens and not in_article
            )


def parse_page(html: str) -> list[Element]:
    """Return the visible elements in document order, body first. Malformed markup is repaired, never rejected."""
    builder = _TreeBuilder()
    # Browsers read "<![" as the start of a comment, while some versions of the parser reject it.
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
    builder.close()
    return builder.elements
