"""Lenient HTML parser that builds an element tree with a hash per subtree. Accepts any text."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator

import xxhash

# Void elements have no content; raw text content is neither parsed as markup nor rendered.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Elements that begin a new block of text.
PROSE_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th tr".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside caption center details dialog div dl fieldset figure footer form
    header hgroup main menu nav ol section summary table tbody tfoot thead ul""".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer header masthead menu nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe""".split()
)
# Class prefixes that describe an element's contents or topic, not its role, e.g. has-comments.
MODIFIER_WORDS = frozenset("category has no tag with without".split())

MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*+>?""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Splits a class or id into words at separators or case changes: cookie-notice, cookieNotice.
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Decimal character references can exceed Python's int digit limit. Eight already exceed Unicode.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element. Its subtree statistics are complete once it is closed."""

    n_chars = n_link_chars = n_links = fingerprint = 0
    is_chrome = has_headline = holds_article = False

    def __init__(self, tag: str, parent: Element | None):
        self.tag = tag
        self.children = []
        self.is_block = tag in BLOCK_TAGS
        self.block_tag = tag if self.is_block or parent is None else parent.block_tag
        self.in_article = tag == "article" or (parent is not None and parent.in_article)
        self.in_code = tag in ("code", "pre") or (parent is not None and parent.in_code)
        self.is_main = tag == "main"


class ParsedPage:
    """A parsed HTML page. ``blocks`` lists the block elements that contain text."""

    def __init__(self, markup: str):
        self.root = Element("", None)
        self.blocks: list[Element] = []
        self._open = [self.root]
        self._open_tags = Counter()
        pos = 0
        markup = markup.removeprefix("\N{BYTE ORDER MARK}")
        while match := MARKUP_PATTERN.search(markup, pos):
            if match.start() > pos:
                self._add_text(markup[pos : match.start()])
            pos = match.end()
            closing, tag, attributes = match.groups()
            if tag is None or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if closing:
                self._end(tag)
            elif attributes.endswith("/") and (tag == "svg" or self._open_tags["svg"]):
                # Self-closing syntax only takes effect in SVG.
                continue
            elif tag in RAW_TEXT_TAGS:
                pos = RAW_TEXT_END_PATTERNS[tag].search(markup, pos).start()
            else:
                self._start(tag, attributes)
        self._add_text(markup[pos:])
        while len(self._open) > 1:
            self._close()

    def article(
        self, is_template: Callable[[Element], bool] = lambda element: False
    ) -> str:
        """Extract text without templates or boilerplate, from article/main elements if present."""

        def should_drop(element: Element) -> bool:
            wraps_page = (
                element.holds_article
                or element.has_headline
                and self.is_dominant(element)
            )
            return is_template(element) or (element.is_chrome and not wraps_page)

        for is_content_root in (
            lambda element: element.tag == "article",
            lambda element: element.is_main,
        ):
            nodes = _walk([self.root], should_drop, stop=is_content_root)
            if content_roots := [
                node for node in nodes if isinstance(node, Element) and node.n_chars
            ]:
                if any(node.has_headline for node in content_roots):
                    content_roots = [
                        node for node in content_roots if not _is_teaser(node)
                    ]
                fragments = (
                    text
                    for node in content_roots
                    for text in _walk([node, " "], should_drop)
                )
                break
        else:
            fragments = _walk(
                [self.root],
                lambda element: should_drop(element) or _is_link_list(element),
            )
        return " ".join("".join(fragments).split())

    def is_dominant(self, element: Element) -> bool:
        """Return whether ``element`` contains more than half of the page's text."""
        return 2 * element.n_chars > self.root.n_chars

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._open[-1].children.append(text)
        self._open[-1].n_chars += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while (
                block := self._open[-1].block_tag
            ) == "p" or block in IMPLIED_END_TAGS.get(tag, ()):
                self._end(block)
        if tag in ("br", "hr"):
            self._add_text(" ")
        elif tag not in VOID_TAGS:
            element = Element(tag, self._open[-1])
            _classify_element(element, attributes)
            self._open[-1].children.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close().tag != tag:
                pass
        elif tag in BLOCK_TAGS or tag == "br":
            self._add_text(" ")

    def _close(self) -> Element:
        element, parent = self._open.pop(), self._open[-1]
        self._open_tags[element.tag] -= 1
        if not element.n_chars:
            return element
        if element.tag == "a":
            element.n_links, element.n_link_chars = 1, element.n_chars
        parent.n_chars += element.n_chars
        parent.n_links += element.n_links
        parent.n_link_chars += element.n_link_chars
        parent.has_headline |= element.has_headline or element.tag == "h1"
        is_main_content = element.is_main or (
            element.tag == "article" and element.has_headline
        )
        parent.holds_article |= element.holds_article or is_main_content
        element.is_chrome &= not is_main_content
        # Exclude attributes from the hash: menus mark the current page and links carry session ids.
        parts = [
            c.strip() if isinstance(c, str) else hex(c.fingerprint)
            for c in element.children
        ]
        element.fingerprint = fingerprint(
            "\0".join([element.tag, *filter(None, parts)])
        )
        if element.is_block:
            self.blocks.append(element)
        return element


def fingerprint(text: str) -> int:
    """Return a hash of ``text`` that fits a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def _classify_element(element: Element, attributes: str) -> None:
    """Set the element's ``is_chrome`` and ``is_main`` flags from its tag and attributes."""
    signals = BOILERPLATE_TAGS & {element.tag}
    if attributes:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
        }
        if "hidden" in attrs or HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
            signals |= {"hidden"}
        # Ignore heading and paragraph ids: they are anchors generated from the text.
        element_id = "" if element.block_tag in PROSE_TAGS else attrs.get("id", "")
        names = f"{attrs.get('class', '')} {element_id}"
        role = attrs.get("role", "").lower()
        # In code blocks, classes such as "comment" are syntax highlighting, not boilerplate.
        signals |= _find_boilerplate_words(
            "" if element.in_code else names
        ) | BOILERPLATE_ROLES & {role}
        element.is_main |= role == "main"
    # A header inside an article is its headline, so it is not boilerplate.
    element.is_chrome = bool(signals - {"header"} if element.in_article else signals)


def _find_boilerplate_words(names: str) -> frozenset[str]:
    """Return the boilerplate keywords found in the classes and ids in ``names``."""
    keywords = frozenset()
    for name in names.split():
        words = [
            word.lower() for word in NAME_WORD_PATTERN.findall(f"{name} {name.lower()}")
        ]
        if MODIFIER_WORDS.isdisjoint(words[:1]):
            keywords |= BOILERPLATE_WORDS.intersection(words)
    return keywords


def _is_teaser(article: Element) -> bool:
    return not article.has_headline and 2 * article.n_link_chars > article.n_chars


def _is_link_list(element: Element) -> bool:
    is_container = element.is_block and element.tag != "p" and not element.has_headline
    return (
        is_container
        and element.n_links > 1
        and 5 * element.n_link_chars > 4 * element.n_chars
    )


def _walk(
    nodes: list[Element | str],
    skip: Callable[[Element], bool],
    stop: Callable[[Element], bool] = lambda element: False,
) -> Iterator[Element | str]:
    """Yield text, spaces around blocks, and unexpanded ``stop`` elements in document order."""
    stack = nodes[::-1]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            yield node
            continue
        if node.is_block:
            yield " "
            stack.append(" ")
        if skip(node):
            continue
        if stop(node):
            yield node
        else:
            stack.extend(reversed(node.children))
