"""Parse a web page into text blocks, each tagged with the page zone it belongs to."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# Page zones: unmarked, main content, article and hidden.
PLAIN = "plain"
MAIN = "main"
ARTICLE = "article"
UNSEEN = "unseen"

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset("article div main section td".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the elements it implicitly closes when their end tag is omitted.
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and words in a class, id or role, that suggest boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe".split()
)
# Generic words that make a boilerplate name unambiguous, as in comment-list or site-footer.
_CONTAINER_WORDS = frozenset(
    "area articles bar block body box buttons container content form item items link links list "
    "main page panel posts section signup site slot stories text unit widget wrap wrapper".split()
)
# Combined with other words, these may name a topic rather than boilerplate, as in related-work.
_AMBIGUOUS_WORDS = frozenset(
    "complementary header menu navigation notice related share social".split()
)
_COMMENT_WORDS = frozenset("comment comments replies".split())
# Fraction of an element's text that counts as main content when its name suggests boilerplate.
_CREDIT = 0.25
# Classes such as has-sidebar or tag-cookies describe the content and do not indicate boilerplate.
_MODIFIER_WORDS = frozenset("category has layout no tag with without".split())
# A container is treated as an article if it has a name such as post, entry-content or articleBody.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_BODY_WORDS = frozenset("blog body content main news text".split())

# An empty comment that also closes any comment, attribute or tag left open by a truncated page.
_MARKUP_TERMINATOR = """<!--"'-->"""


@dataclass(eq=False, slots=True)
class Suspect:
    """A suspected boilerplate element, with ``outer`` as its nearest suspected ancestor.

    ``credit`` is its weight as a candidate for the page's main content. If ``needs_title`` is set,
    it is only a candidate when it contains the page title. ``is_vague`` marks an ambiguous element
    that may be a section of an article.
    """

    number: int
    outer: "Suspect | None"
    credit: float
    needs_title: bool
    is_vague: bool


class Block(NamedTuple):
    """A text block and its context in the page.

    ``heading`` is the heading level (1 to 6) and ``box`` is the id of the nearest container. Each
    is 0 if there is none.
    """

    text: str
    link_chars: int
    zone: str
    heading: int
    box: int
    is_paragraph: bool
    suspect: Suspect | None


class _Element(NamedTuple):
    tag: str
    zone: str
    in_link: bool = False
    in_code: bool = False
    in_paragraph: bool = False
    heading: int = 0
    box: int = 0
    suspect: Suspect | None = None
    suspect_of_title: Suspect | None = None


def parse_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Some HTMLParser versions reject marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<! [") + _MARKUP_TERMINATOR)
    parser.close()
    parser.end_block()
    return parser.blocks


def _tokenize_element_names(attributes: dict) -> Iterator[set[str]]:
    """Yield the words of each class, id, itemprop and role name that has no modifier word."""
    for key in ("class", "id", "itemprop", "role"):
        for name in (attributes.get(key) or "").split():
            words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
            if words.isdisjoint(_MODIFIER_WORDS):
                yield words


def _score_boilerplate(
    ancestor: Suspect | None,
    tag: str,
    names: list[set[str]],
    is_article: bool,
    element_id: int,
) -> Suspect:
    """Score an element from its tag and its ``names`` that contain a boilerplate word."""
    matched_words = set().union(*names) & _BOILERPLATE_WORDS
    is_boilerplate_tag = tag in _BOILERPLATE_TAGS
    is_explicit = is_boilerplate_tag or any(
        words - matched_words <= _CONTAINER_WORDS for words in names
    )
    # Some sites wrap the whole page in a form, but a form is never a section of an article.
    is_ambiguous = (
        not is_explicit
        and tag != "form"
        and (is_article or matched_words <= _AMBIGUOUS_WORDS)
    )
    needs_title = is_explicit or not (
        is_ambiguous or matched_words.isdisjoint(_COMMENT_WORDS)
    )
    weight = 0 if is_boilerplate_tag else _CREDIT
    if ancestor:
        weight = weight * ancestor.credit
        needs_title = needs_title or ancestor.needs_title
    return Suspect(element_id, ancestor, weight, needs_title, is_ambiguous)


def _build_child_element(
    parent: _Element, tag: str, attributes: dict, element_id: int
) -> _Element:
    boilerplate_names = []
    is_article = tag == "article"
    # Inside code listings, classes such as comment are only used for syntax highlighting.
    if (
        attributes
        and tag not in ("html", "body")
        and tag not in _HEADING_TAGS
        and not parent.in_code
    ):
        for words in _tokenize_element_names(attributes):
            if words & _BOILERPLATE_WORDS:
                boilerplate_names.append(words)
            if tag in _CONTAINER_TAGS and words & _ARTICLE_WORDS:
                is_article |= words - _ARTICLE_WORDS <= _BODY_WORDS
    style = (attributes.get("style") or "").replace(" ", "").lower()

    zone = ARTICLE if is_article else parent.zone
    suspect = parent.suspect
    title_suspect = parent.suspect_of_title
    is_hidden = (
        tag in _IGNORED_TAGS or "hidden" in attributes or "display:none" in style
    )
    if is_hidden or parent.zone == UNSEEN:
        zone = UNSEEN
    elif "main" in (tag, attributes.get("role")):
        zone = ARTICLE if zone == ARTICLE else MAIN
        suspect = None
        title_suspect = None
    elif tag == "h1":
        suspect = title_suspect
    elif boilerplate_names or tag in _BOILERPLATE_TAGS or tag == "form":
        suspect = _score_boilerplate(
            suspect, tag, boilerplate_names, is_article, element_id
        )
        markers = (set().union(*boilerplate_names) & _BOILERPLATE_WORDS) | (
            {tag} & _BOILERPLATE_TAGS
        )
        # An article's header is boilerplate, except for the title it contains.
        if markers != {"header"} or zone == PLAIN:
            title_suspect = suspect
        if tag not in _BLOCK_TAGS and not suspect.is_vague:
            zone = UNSEEN
    return _Element(
        tag,
        zone,
        parent.in_link or (tag == "a" and "href" in attributes),
        tag in ("code", "pre") or (parent.in_code and tag not in _BLOCK_TAGS),
        tag == "p" or (parent.in_paragraph and tag not in _BLOCK_TAGS),
        int(tag[1]) if tag in _HEADING_TAGS else parent.heading,
        element_id if tag in _CONTAINER_TAGS else parent.box,
        suspect,
        title_suspect,
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", PLAIN)]
        self._open_tags: Counter[str] = Counter()
        self._numbers = count(1)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._holder: _Element | None = None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(self._open[-1].tag)
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in _VOID_TAGS:
            self._open.append(
                _build_child_element(
                    self._open[-1], tag, dict(attrs), next(self._numbers)
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.zone != UNSEEN:
            self._pieces.append(data)
            if element.in_link:
                self._link_chars += len(" ".join(data.split()))
            if self._holder is None and data.strip():
                self._holder = element

    def end_block(self) -> None:
        if element := self._holder:
            text = " ".join("".join(self._pieces).split())
            context = (
                element.zone,
                element.heading,
                element.box,
                element.in_paragraph,
                element.suspect,
            )
            self.blocks.append(Block(text, self._link_chars, *context))
        self._pieces, self._link_chars, self._holder = [], 0, None
