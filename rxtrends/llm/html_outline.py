"""Parse an HTML page into text blocks and their containers in a single error-tolerant pass."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Container tags group text blocks; the remaining block break tags only delimit them.
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav "
    "ol section table td ul".split()
)
_BLOCK_BREAK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote body br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary th "
    "tr".split()
)
# Void elements and tags that do not affect the outline.
_UNTRACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Elements implicitly closed by the next start tag of the same name.
_OPTIONAL_END_TAGS = frozenset("a dd dt li option p td th tr".split())

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
# Boilerplate that, unlike a form or a "has-sidebar" layout, never wraps the article itself.
_STRICT_BOILERPLATE_NAMES = frozenset(
    "aside comment comments footer nav related replies template".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Classes that encode an article's topic or state, such as "tag-social" and "comments-open".
_VOLATILE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with)[-_]\S+|\S+[-_](?:closed|open))(?!\S)"
)

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_DIGITS_PATTERN = re.compile("[0-9]+")
# References with thousands of digits would exceed Python's integer string conversion limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)

# Discount a container's text in its parent's score, to favour the innermost enclosing container.
_SCORE_PROPAGATION_FACTOR = 0.7
_ARTICLE_TAG_BONUS, _ARTICLE_WORD_BONUS = 3.0, 2.0
_INSIDE_BOILERPLATE_WEIGHT = 0.3
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element containing ``blocks[first:end]`` and ``containers[first_inner:end_inner]``.

    ``path_id`` is a hash of its ``path``. The parser skips its text if ``is_muted`` is set.
    """

    tag: str
    parent: "Element | None" = None
    step: str = "body"
    path_id: int = 0
    is_furniture: bool = False
    is_sealed: bool = False
    is_muted: bool = False
    may_win: bool = True
    weight: float = 1.0
    bonus: float = 1.0
    first: int = 0
    end: int = 0
    first_inner: int = 1
    end_inner: int = 0
    prose: float = 0.0
    prose_by_step: dict[str, float] = field(default_factory=dict)
    chars: int = 0
    link_chars: int = 0
    links: int = 0

    @property
    def path(self) -> str:
        """The DOM path from the body: tags and classes (or ids), with numbers replaced by ``#``."""
        segments, element = [], self
        while element:
            segments.append(element.step)
            element = element.parent
        return ">".join(reversed(segments))

    @property
    def score(self) -> float:
        """The count of non-link, non-boilerplate characters, discounted by nesting depth."""
        return self.prose * self.weight * self.bonus

    def finish(self) -> None:
        """Finalise the score and propagate text counts to the parent, unless this is a menu.

        Children are grouped by path segment, such as an article's sections, and only the group with
        the most text counts. A wrapper of dissimilar columns therefore never outscores the best one.
        """
        self.prose += _SCORE_PROPAGATION_FACTOR * max(
            self.prose_by_step.values(), default=0
        )
        if (
            self.links >= _MENU_LINKS
            and self.link_chars > _MENU_LINK_SHARE * self.chars
        ):
            self.is_furniture, self.may_win = True, False
        if (parent := self.parent) and not self.is_furniture:
            parent.prose_by_step[self.step] = (
                parent.prose_by_step.get(self.step, 0) + self.prose
            )
            parent.chars += self.chars
            parent.link_chars += self.link_chars
            parent.links += self.links


def _tokenize_names(names: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}


def _get_stable_classes(tag: str, classes: str) -> str:
    """Strip page-specific classes from article elements. Other elements keep all their classes."""
    stable_classes = _VOLATILE_CLASS_PATTERN.sub("", classes)
    return (
        classes
        if _ARTICLE_WORDS.isdisjoint({tag, *_tokenize_names(stable_classes)})
        else stable_classes
    )


def _build_element(tag: str, raw_attrs: str, parent: Element) -> Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    if "class" in attributes:
        attributes["class"] = _get_stable_classes(tag, attributes["class"])
    words = _tokenize_names(
        " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    )
    is_main = tag == "main" or attributes.get("role") == "main"
    is_hidden = "hidden" in attributes or bool(
        _DISPLAY_NONE_PATTERN.search(attributes.get("style", ""))
    )
    is_excluded = is_hidden or not (
        is_main or _STRICT_BOILERPLATE_NAMES.isdisjoint({tag, *words})
    )
    has_boilerplate_name = not (
        is_main or tag == "article" or words.isdisjoint(_BOILERPLATE_WORDS)
    )

    element = Element(tag, parent, is_sealed=is_excluded or parent.is_sealed)
    element.is_furniture = (
        is_excluded or has_boilerplate_name or tag in _BOILERPLATE_TAGS
    )
    if tag in _CONTAINER_TAGS:
        classes = _DIGITS_PATTERN.sub(
            "#", attributes.get("class") or attributes.get("id", "")
        ).split()
        element.step = ".".join([tag, *sorted(set(classes))])
        element.path_id = (
            xxhash.xxh64_intdigest(element.step.encode(), parent.path_id) >> 1
        )
        if is_article := not _ARTICLE_WORDS.isdisjoint({tag, *words}):
            element.bonus = (
                _ARTICLE_TAG_BONUS if tag == "article" else _ARTICLE_WORD_BONUS
            )
        is_eligible = parent.may_win or is_article
        element.may_win = is_eligible and not (
            element.is_furniture or element.is_sealed
        )
        element.weight = parent.weight * (
            _INSIDE_BOILERPLATE_WEIGHT if element.is_furniture else 1
        )
    return element


@dataclass
class Outline:
    """A page's text blocks in document order and its containers in pre-order."""

    blocks: list[str] = field(default_factory=list)
    containers: list[Element] = field(default_factory=list)

    def text_of(self, container: Element) -> str:
        """Return a container's text, excluding nested boilerplate."""
        content_blocks, start = [], container.first
        for descendant in self.containers[container.first_inner : container.end_inner]:
            if descendant.is_furniture and start <= descendant.first:
                content_blocks += self.blocks[start : descendant.first]
                start = descendant.end
        return " ".join(content_blocks + self.blocks[start : container.end])

    def best_containers(self, limit: int) -> list[Element]:
        """Return up to ``limit`` non-empty, non-overlapping containers, highest score first."""
        selected = []
        for container in sorted(self.containers, key=lambda c: -c.score):
            if len(selected) == limit or not container.score:
                break
            is_disjoint = all(
                container.end <= s.first or s.end <= container.first for s in selected
            )
            if container.may_win and is_disjoint:
                selected.append(container)
        return selected


class _OutlineParser:
    """Tracks the stack of open elements and implicitly closes those with a missing end tag."""

    def __init__(self):
        self.container = Element("body")
        self.outline = Outline(containers=[self.container])
        self.stack = [self.container]
        self.n_open = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0

    def counts(self) -> tuple[int, int]:
        return len(self.outline.blocks), len(self.outline.containers)

    def text(self, raw: str) -> None:
        if raw and not self.stack[-1].is_muted:
            self.pieces.append(unescape(raw))
            if self.n_open["a"]:
                self.link_chars += len(self.pieces[-1])

    def end_block(self) -> None:
        if not self.pieces:
            return
        if block := " ".join("".join(self.pieces).split()):
            self.outline.blocks.append(block)
            link_chars = min(self.link_chars, len(block))
            self.container.chars += len(block)
            self.container.link_chars += link_chars
            self.container.prose += len(block) - link_chars
        self.pieces, self.link_chars = [], 0

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_BREAK_TAGS:
            self.close("p")
        if tag in _OPTIONAL_END_TAGS and self.stack[-1].tag == tag:
            self.close(tag)
        is_plain = (
            not raw_attrs
            and tag not in _CONTAINER_TAGS
            and tag not in _BOILERPLATE_TAGS
        )
        element = (
            Element(tag) if is_plain else _build_element(tag, raw_attrs, self.container)
        )
        element.is_muted = self.stack[-1].is_muted
        if tag in _CONTAINER_TAGS:
            self.outline.containers.append(element)
            element.first, element.first_inner = self.counts()
            self.container = element
        elif element.is_furniture and not (self.n_open["pre"] or self.n_open["code"]):
            element.is_muted = True
        self.container.links += tag == "a"
        self.stack.append(element)
        self.n_open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its open descendants."""
        while self.n_open[tag] and self.pop().tag != tag:
            pass

    def pop(self) -> Element:
        element = self.stack.pop()
        self.n_open[element.tag] -= 1
        if element is self.container:
            self.end_block()
            element.end, element.end_inner = self.counts()
            element.finish()
            self.container = element.parent
        return element


def parse_outline(html: str) -> Outline:
    """Parse any string into an outline, tolerating malformed or truncated HTML."""
    html = _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
    parser, position = _OutlineParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        parser.text(html[position : match.start()])
        position = match.end()
        _, is_end_tag, name, raw_attrs = match.groups("")
        tag = name.lower()
        if tag in _BLOCK_BREAK_TAGS:
            parser.end_block()
        if tag and tag not in _UNTRACKED_TAGS:
            if not is_end_tag:
                parser.start(tag, raw_attrs)
            if is_end_tag or (raw_attrs.endswith("/") and tag != "a"):
                parser.close(tag)
    parser.text(html[position:])
    while parser.stack:
        parser.pop()
    return parser.outline
