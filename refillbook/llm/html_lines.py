"""Convert HTML to plain text, with one line per text block and blank lines at layout boundaries."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field, replace
from operator import attrgetter
from typing import NamedTuple

# Content levels: how specifically the markup identifies text as the page's main content.
UNMARKED, MAIN, ARTICLE = range(3)
# Text weights for blocks whose names fully or partially match boilerplate keywords.
DOUBTED, HALF_DOUBTED = 0.1, 0.5

# HTML tags grouped by their effect on the surrounding text.
_LAYOUT_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (_LAYOUT_TAGS | _HEADING_TAGS).union(
    "address blockquote body br caption dd details dialog dl dt fieldset figcaption figure hgroup "
    "hr html legend li menu ol p pre summary table tbody tfoot th thead tr ul".split()
)
_CLASSIFIABLE_TAGS = _BLOCK_TAGS - {"body", "html", "th", "thead", "tr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAG_PATTERN = "|".join(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Optional end tags: the elements each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Elements with non-prose content: controls, graphics and fallbacks.
_NON_PROSE_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
# Elements and roles that HTML defines as outside a page's main content.
_LANDMARKS = frozenset(
    "aside dialog footer menu nav banner complementary contentinfo navigation search".split()
)
# Keywords in classes, ids and roles that suggest boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments cookie cookies footer gdpr header masthead modal nav navbar newsletter pager "
    "pagination popup promo replies share sharing sidebar signup sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# These keywords can also be topics, so they suggest boilerplate only in names with no other words.
_TOPICAL_WORDS = frozenset(
    "consent copyright disclaimer foot form menu navigation notice related reply search side "
    "social".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# A class such as "has-sidebar" or "tag-cookies" doesn't say what the element itself is.
_QUALIFIERS = frozenset("category has no tag with without".split())
# Headings that introduce reader comments or other boilerplate sections.
_BOILERPLATE_HEADING_RE = re.compile(
    r"(?:(?P<comments>(?:\d+ |readers?'? |user )?comments|\d+ (?:comment|reply|replies|responses?)"
    r"|leave a (?:comment|reply))"
    r"|advertisements?|sponsored(?: content| links)?|share this|most (?:popular|read)"
    r"|(?:related|recent|popular) (?:articles|links|posts|stories))(?: \(\d+\))?:?",
    re.IGNORECASE,
)

# Unterminated constructs match to the end of the page, which keeps the scan linear.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_RE = re.compile(
    rf"""(?P<text>(?:[^<]++|<(?![a-z/!?]))++)
    | <!--.*?(?:-->|\Z)
    | <(?P<unshown>{_NON_RENDERED_TAG_PATTERN})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>
      (?P<inside>.*?) (?:</(?P=unshown)\b[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
    | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_RE = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REFERENCE_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Box:
    """A potential boilerplate block. ``weight`` is its own weight, capped by enclosing boxes."""

    outer: "Box | None"
    own_weight: float
    id_words: list[str] = field(default_factory=list)
    weight: float = field(init=False)

    def __post_init__(self) -> None:
        self.weight = min(self.own_weight, self.outer.weight if self.outer else 1)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the context inherited by the text inside it.

    ``place`` identifies the nearest layout element, ``section`` the nearest section including its
    subsections, and ``container`` the element that set the content level, ``mark``. Siblings with
    the same class share a ``look``, and sibling sections with the same class share a ``series``.
    Single blocks in identical sibling wrappers share a ``place``.
    """

    tag: str = ""
    box: Box | None = None
    mark: int = UNMARKED
    container: int = 0
    container_tag: str = ""
    place: int = 0
    look: int = 0
    section: int = 0
    series: int = 0
    heading: str = ""
    in_link: bool = False
    is_hidden: bool = False
    block_depth: int = 0
    texts_before: int = 0
    classes: str = ""
    # Number of blank lines emitted before and after the element.
    edges: tuple[int, int] = (0, 0)
    # The heading tag that opened an implicit section. An equal or higher heading closes it.
    opened_by: str = ""

    @property
    def weight(self) -> float:
        """The weight of each character inside the element."""
        return self.box.weight if self.box else 1


class Line(NamedTuple):
    """A block's text, its number of link characters, and its enclosing element."""

    text: str = ""
    linked: int = 0
    at: Element = Element()


_BLANK_LINE = Line()
_INHERITED = attrgetter(
    *"box mark container container_tag place look section series".split(),
    *"heading in_link is_hidden block_depth".split(),
)


def split_identifier(name: str) -> list[str]:
    """Split a name such as ``side-effects`` or ``cookieNotice2`` into lowercase words."""
    return [word.lower() for word in _NAME_WORD_RE.findall(name)]


def _tokenize_element_names(attrs: dict[str, str]) -> list[set[str]]:
    """Tokenize each class, id, role and itemprop name, skipping names that contain a qualifier."""
    raw_names = " ".join(
        attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
    )
    name_tokens = [set(split_identifier(name)) for name in raw_names.split()]
    return [words for words in name_tokens if words and words.isdisjoint(_QUALIFIERS)]


def _join_text_runs(runs: list[tuple[str, Element]]) -> str:
    return " ".join("".join(text for text, _ in runs).split())


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_LONG_CHAR_REFERENCE_RE.sub(r"&#\1", text))
        if "&" in text
        else text
    )


@dataclass(slots=True)
class _PageParser:
    """Tracks open elements and collects each block's text runs and the element boundaries."""

    dive: int
    stack: list[Element] = field(default_factory=lambda: [Element()])
    open_tags: Counter = field(default_factory=Counter)
    parts: list[tuple[Element, int] | list[tuple[str, Element]]] = field(
        default_factory=list
    )
    runs: list[tuple[str, Element]] = field(default_factory=list)
    texts: int = 0
    # The last line's element, and a hash of the classes of wrappers that contain only that line.
    last: tuple[Element, int] | None = None

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        if tag in _VOID_TAGS or (
            raw_attrs.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        tags_to_close = (
            {"p", *_IMPLIED_END_TAGS.get(tag, ())} if tag in _BLOCK_TAGS else ()
        )
        while self.stack[self.stack[-1].block_depth].tag in tags_to_close:
            self.close_down_to(self.stack[-1].block_depth)
        while tag in _HEADING_TAGS and tag <= self.stack[-1].opened_by:
            self.close_down_to(len(self.stack) - 1)

        attrs = {
            name.lower(): "".join(groups)
            for name, *groups in _ATTRIBUTE_RE.findall(raw_attrs)
        }
        element = self.open(tag)
        element.in_link |= tag == "a"
        if (
            tag in _NON_PROSE_TAGS
            or "hidden" in attrs
            or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
        ):
            element.is_hidden = True
        if tag in _BLOCK_TAGS:
            element.block_depth = len(self.stack) - 1
        if tag in _HEADING_TAGS:
            element.heading = tag
        elif tag in _CLASSIFIABLE_TAGS:
            name_tokens = _tokenize_element_names(attrs)
            self.weigh(element, attrs, name_tokens)
            if tag in _LAYOUT_TAGS:
                self.lay_out(element, attrs.get("class", ""), name_tokens)

    def open(self, tag: str) -> Element:
        element = Element(tag, *_INHERITED(self.stack[-1]), texts_before=self.texts)
        self.stack.append(element)
        self.open_tags[tag] += 1
        self.parts.append((element, 0))
        return element

    def weigh(
        self, element: Element, attrs: dict[str, str], name_tokens: list[set[str]]
    ) -> None:
        """Assign a down-weighted box to an element whose tag or names suggest boilerplate."""
        tag = element.tag
        in_content = element.mark or self.open_tags["section"]
        keywords = _BOILERPLATE_WORDS - {"header"} if in_content else _BOILERPLATE_WORDS
        if tag in _LANDMARKS or attrs.get("role") in _LANDMARKS:
            element.box = Box(element.box, 0)
        elif (
            tag in keywords
            or tag == "form"
            or (tag == "article" and self.open_tags[tag] > 1)
        ):
            element.box = Box(element.box, DOUBTED)
        elif any(words - _TOPICAL_WORDS <= keywords for words in name_tokens):
            element.box = Box(
                element.box, DOUBTED, split_identifier(attrs.get("id", ""))
            )
        elif tag in ("div", "ol", "ul") and any(
            words & keywords for words in name_tokens
        ):
            element.box = Box(element.box, HALF_DOUBTED)
        if element.box is not self.stack[-2].box and element.box.own_weight <= DOUBTED:
            element.edges = self.dive, self.dive

    def lay_out(
        self, element: Element, classes: str, name_tokens: list[set[str]]
    ) -> None:
        """Record a layout element's position in the page structure and its content level."""
        tag, element_id = element.tag, len(self.parts)
        element.look = (
            hash((element.look, tag, classes))
            if classes or tag == "article"
            else element_id
        )
        element.classes = classes
        is_subsection = (
            tag == "section" and not classes and element.place == element.section > 0
        )
        if tag == "section" and not is_subsection:
            element.section, element.series = element_id, hash((element.place, classes))
        element.place = element.place if is_subsection else element_id
        words = {tag}.union(*name_tokens)
        content_level = (
            ARTICLE if words & _ARTICLE_WORDS else MAIN if "main" in words else UNMARKED
        )
        if tag == "main":
            element.box = None
        if content_level > element.mark:
            if element.mark:
                element.box = Box(element.box, 1)
            element.mark, element.container, element.container_tag = (
                content_level,
                element_id,
                tag,
            )
            element.edges = element.edges[0], self.dive

    def end(self, tag: str) -> None:
        subheading_runs = self.runs if tag == self.stack[-1].heading != "h1" else None
        if tag in _BLOCK_TAGS:
            self.end_line()
        is_inline = tag not in _BLOCK_TAGS and tag not in _NON_PROSE_TAGS
        initial_open_count = self.open_tags[tag]
        while self.open_tags[tag] == initial_open_count > 0:
            if is_inline and self.stack[-1].tag in _BLOCK_TAGS:
                return
            self.close_down_to(len(self.stack) - 1)
        if subheading_runs:
            self.follow_heading(tag, subheading_runs)

    def follow_heading(self, tag: str, runs: list[tuple[str, Element]]) -> None:
        """Down-weight a boilerplate heading and the comments or container it introduces."""
        heading_match = _BOILERPLATE_HEADING_RE.fullmatch(_join_text_runs(runs))
        if not heading_match:
            return
        parent = self.stack[-1]
        box = Box(parent.box, DOUBTED)
        runs[:] = [(text, replace(element, box=box)) for text, element in runs]
        starts_container = (
            parent.tag in ("div", "section", "td")
            and self.texts == parent.texts_before + 1
        )
        if heading_match["comments"] or starts_container:
            section = self.open("")
            section.box, section.opened_by, section.edges = (
                box,
                tag,
                (self.dive, self.dive),
            )

    def close_down_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            element = self.stack.pop()
            self.open_tags[element.tag] -= 1
            if element.tag in _LAYOUT_TAGS:
                self.end_line()
                groups_blocks = (
                    self.texts - element.texts_before > 1 or element.tag == "section"
                )
                blank_lines = 2 if groups_blocks else int(element.tag != "td")
                element.edges = tuple(
                    max(padding, blank_lines) for padding in element.edges
                )
                if element.tag == "div" and self.texts == element.texts_before + 1:
                    line_element, wrapper_hash = self.last = self.last[0], hash(
                        (self.last[1], element.classes)
                    )
                    line_element.place = hash((self.stack[-1].place, wrapper_hash))
            self.parts.append((element, 1))

    def end_line(self) -> None:
        if any(not text.isspace() for text, _ in self.runs):
            self.parts.append(self.runs)
            self.texts += 1
            self.last = self.runs[0][1], 0
        self.runs = []


def extract_page_lines(markup: str, boundary_padding: int) -> list[Line]:
    """Extract text lines in order, skipping scripts, styles, comments, controls and hidden elements.

    Each layout element boundary emits one blank line, or two if the element groups several blocks,
    so the distance between lines reflects their separation in the layout. Boundaries of likely
    boilerplate and the end of marked content emit ``boundary_padding`` blank lines. A heading that
    matches the start of the page title is treated as an ``h1``. Unclosed and unmatched tags are
    tolerated.
    """
    parser = _PageParser(boundary_padding)
    page_title = ""
    for token in _TOKEN_RE.finditer(markup):
        text, non_rendered_tag, inner_text, end_slash, tag, raw_attrs = token.groups()
        if text and not parser.stack[-1].is_hidden:
            parser.runs.append((_unescape_html(text), parser.stack[-1]))
        elif non_rendered_tag and non_rendered_tag.lower() == "title":
            page_title = page_title or " ".join(_unescape_html(inner_text).split())
        elif end_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), raw_attrs)
    parser.end_line()
    parser.close_down_to(1)

    lines = []
    for part in parser.parts:
        if isinstance(part, tuple):
            element, side = part
            lines += [_BLANK_LINE] * element.edges[side]
        elif text := _join_text_runs(part):
            link_runs = [(run, el) for run, el in part if el.in_link and not el.heading]
            line_element = part[0][1]
            matches_title = page_title.startswith(text) and 3 * len(text) >= len(
                page_title
            )
            if line_element.heading and matches_title and line_element.weight:
                line_element = replace(line_element, heading="h1", box=None)
            lines.append(Line(text, len(_join_text_runs(link_runs)), line_element))
    return lines
