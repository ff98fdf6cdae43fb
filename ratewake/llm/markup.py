"""Parse HTML into a token sequence, with token roles differentiated by their DOM path."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Tags grouped by HTML parsing and layout behavior.
_RAW_TEXT = "script|style|title|textarea|noscript|template|iframe"
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p li dt dd pre blockquote figcaption caption address".split()
)
_GROUPING_TAGS = set("ul ol dl figure hgroup table thead tbody tfoot tr".split())
_CONTAINER_TAGS = set(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "summary td th".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _GROUPING_TAGS | _CONTAINER_TAGS
# Each start tag implicitly closes the innermost open element if it has one of the listed tags.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form label menu nav select svg".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright disqus foot "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toc toolbar widget".split()
)
_ARTICLE_WORDS = {"article", "content", "entry", "post", "story"}
# Together with the sets above, keywords showing that an id describes layout rather than a topic.
_REGION_WORDS = set(
    "area articles bar block body bottom box buttons container form header left links list main "
    "media page panel posts reader right section site slot stories thread title top user "
    "wrapper".split()
)
_LAYOUT_WORDS = _BOILERPLATE_WORDS | _ARTICLE_WORDS | _REGION_WORDS
# CSS class prefixes that describe an element's state or an article's topic rather than its role.
_STATE_PREFIXES = ("has-", "no-", "with-", "without-")
_TOPIC_PREFIXES = ("author-", "category-", "tag-", "topic-")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_RAW_TEXT})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element. ``path`` is a hash of its role and the roles of its ancestors.

    A *box* is a layout region of the page, as opposed to a paragraph, list or table within one.
    ``box`` is the nearest enclosing box, which may be the element itself. ``surrounding`` flags
    boilerplate and hidden elements.
    """

    tag: str
    parent: "Element | None"
    names: str
    classes: str
    surrounding: bool
    content: "list[Element | Block]" = field(default_factory=list)
    is_box: bool = False
    box: "Element | None" = None
    path: int = 0


@dataclass(eq=False, slots=True)
class Block:
    """A run of whitespace-normalized text and its parent element."""

    element: Element
    text: str
    link_chars: int
    token: int = 0


@dataclass
class Page:
    """Blocks and elements in document order, with one token per block, start tag and end tag."""

    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    tokens: list[int] = field(default_factory=list)


def _hash_token(parent_path: int, text: str) -> int:
    return xxh3_64_intdigest(text.encode(), parent_path) >> 1


def parse_page(html: str | None) -> Page:
    """Parse HTML leniently, inferring missing end tags and ignoring unmatched ones."""
    parser = _Parser()
    parts = _MARKUP.split(html or "")
    parser.add_text(parts[0])
    for i in range(1, len(parts), 5):
        if tag := parts[i + 2]:
            if parts[i + 1]:
                parser.end(tag.lower())
            else:
                parser.start(tag.lower(), parts[i + 3])
        if text := parts[i + 4]:
            parser.add_text(text)
    return parser.finish()


class _Parser:
    def __init__(self):
        self.page = Page()
        self.current: Element | None = None
        self.open_tags = Counter()
        self.pending = []
        self.link_chars = 0
        self.in_link = False
        # Track the inline element whose text is being skipped, and its tag's nesting depth.
        self.muted_tag = ""
        self.muted_depth = 0
        self.muted_in = None
        self.push("body", "", "", False)

    def add_text(self, text: str) -> None:
        if not self.muted_depth:
            self.pending.append(unescape(text))
            self.link_chars += len(self.pending[-1]) if self.in_link else 0

    def flush(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                block = Block(self.current, text, min(self.link_chars, len(text)))
                self.page.blocks.append(block)
                self.current.content.append(block)
            self.pending, self.link_chars = [], 0

    def push(self, tag: str, *element_args) -> None:
        element = Element(tag, self.current, *element_args)
        if self.current:
            self.current.content.append(element)
        self.current = element
        self.open_tags[tag] += 1
        self.page.elements.append(element)

    def pop(self) -> str:
        closed, self.current = self.current, self.current.parent
        self.open_tags[closed.tag] -= 1
        if closed is self.muted_in:
            self.muted_depth = 0
        return closed.tag

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.flush()
            while self.current.tag == "p" or self.current.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.pop()
            self.push(tag, *self.describe(tag, attributes))
        elif (
            tag in _VOID_TAGS
            or attributes.endswith(" /")
            or tag in ("html", "head", "body")
        ):
            if tag in ("br", "hr"):
                self.flush()
        elif self.muted_depth:
            self.muted_depth += tag == self.muted_tag
        elif self.describe(tag, attributes)[-1]:
            self.muted_tag, self.muted_depth, self.muted_in = tag, 1, self.current
        elif tag == "a":
            self.in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.flush()
            while self.open_tags[tag] and self.pop() != tag:
                pass
        elif self.muted_depth:
            self.muted_depth -= tag == self.muted_tag
        if tag == "a" or tag in _CONTAINER_TAGS or tag == "li":
            self.in_link = False

    def describe(self, tag: str, attributes: str) -> tuple[str, str, bool]:
        """Return an element's role keywords (without digits), CSS classes and boilerplate flag."""
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        words, classes = _role_names(tag, attrs) if attrs else ([], "")
        is_header = tag == "header" or "header" in words
        in_article = self.open_tags["article"] or not _ARTICLE_WORDS.isdisjoint(words)
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_WORDS.isdisjoint(words)
            or (is_header and not in_article)
            or "hidden" in attrs
            or ("style" in attrs and _INVISIBLE.search(attrs["style"]))
        )
        return " ".join(words), classes, bool(is_boilerplate)

    def finish(self) -> Page:
        self.flush()
        stack: list[Element | Block | int] = [self.page.elements[0]]
        while stack:
            item = stack.pop()
            if isinstance(item, Element):
                _assign_roles(item)
                stack += [~item.path, *reversed(item.content)]
                item = item.path
            self.page.tokens.append(item.token if isinstance(item, Block) else item)
        return self.page


def _split_name_words(names: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(names)]


def _role_names(tag: str, attributes: dict[str, str]) -> tuple[list[str], str]:
    """Return the keywords and CSS classes that identify an element's role.

    State and topic names are ignored to avoid false positives: an article with class ``tag-social``
    is not a social widget, and a heading or section with id ``side-effects`` is not a sidebar.
    """
    classes = attributes.get("class", "")
    anchor = attributes.get("id", "")
    if "-" in classes:
        names = classes.split()
        is_article = tag == "article" or not _ARTICLE_WORDS.isdisjoint(names)
        ignored_prefixes = _STATE_PREFIXES + _TOPIC_PREFIXES * is_article
        classes = " ".join(
            name for name in names if not name.startswith(ignored_prefixes)
        )
    if (tag in HEADING_TAGS or tag == "section") and not _LAYOUT_WORDS.issuperset(
        _split_name_words(anchor)
    ):
        anchor = ""
    return (
        _split_name_words(f"{classes} {anchor} {attributes.get('role', '')}"),
        classes,
    )


def _assign_roles(parent: Element) -> None:
    """Assign a token to each direct child of an element.

    Sibling boxes with identical CSS classes share a role, as do sections. Other boxes with the
    same name, or no name, are distinguished by position, like the cells of a layout table.
    Repeated divs with the same classes and a single text block each are treated as paragraphs.
    """

    def is_leaf_div(child: Element) -> bool:
        return (
            child.tag == "div"
            and len(child.content) == 1
            and type(child.content[0]) is Block
        )

    children = []
    for item in parent.content:
        if isinstance(item, Block):
            item.token = _hash_token(parent.path, f" {item.text}")
        else:
            children.append(item)
    leaf_counts = (
        Counter(child.classes for child in children if is_leaf_div(child))
        if children
        else {}
    )
    variants_by_role: dict[str, dict] = {}
    for child in children:
        role = f"{child.tag} {child.names}"
        if is_leaf_div(child) and leaf_counts[child.classes] > 1:
            role += (
                " link"
                if 2 * child.content[0].link_chars > len(child.content[0].text)
                else ""
            )
        elif child.tag in _CONTAINER_TAGS or child.tag in ("table", "tr"):
            child.is_box = child.tag in _CONTAINER_TAGS
            variant = child.classes or (child.tag == "section") or child
            variants = variants_by_role.setdefault(role, {})
            role += f" {variants.setdefault(variant, len(variants))}"
        child.box = child if child.is_box else parent.box
        child.path = _hash_token(parent.path, role)
