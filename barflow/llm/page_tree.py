"""Parse possibly malformed HTML into a tree of elements and the text blocks that each directly contains."""

import re
from dataclasses import dataclass, field
from html import unescape

# HTML tags grouped by role. Unlisted tags are treated as inline, so their text belongs to the enclosing block.
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre blockquote figcaption caption summary".split()
)
CONTAINER_TAGS = frozenset(
    "article main section div header footer nav aside form menu dialog figure details address center "
    "fieldset ul ol dl table hgroup search".split()
)
NON_TEXT_TAGS = frozenset(
    "script style title textarea noscript template iframe noembed noframes svg object video audio canvas".split()
)
SELF_CLOSING_TAGS = frozenset("svg object video audio canvas".split())
CONTROL_TAGS = frozenset("button select option label datalist".split())
EMPTY = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to `<p>`.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# These patterns never backtrack, and unclosed markup consumes the rest of the input, so parsing takes linear time.
_TAG_PATTERN = (
    r"""(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)"""
)
_COMMENT, _DECLARATION = r"!--(?:.*?--(?=>)|.*+)", r"[!?/][^>]*+"
_MARKUP_PATTERN = re.compile(f"<(?:{_TAG_PATTERN}|{_COMMENT}|{_DECLARATION})>?", re.S)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.I) for tag in NON_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#0*+[0-9]{8,};?")


@dataclass(eq=False)
class Element:
    tag: str
    names: str = ""
    hidden: bool = False
    parent: "Element | None" = None
    children: list["Element"] = field(default_factory=list)


@dataclass
class Block:
    """The text between two block boundaries, with the number of characters that are inside links."""

    element: Element
    text: str
    n_linked: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the block-level elements in pre-order and the text blocks in document order.

    `names` holds an element's class, id and role. Character references are decoded, and each run of whitespace
    or `<br>` is collapsed to one space. Text in scripts, styles, comments and hidden inline elements is dropped.
    """
    current = Element("body")
    elements, blocks, open_counts = [current], [], {}
    text_buffer, n_linked, in_link, suppressing_tag, position = [], 0, False, None, 0

    def flush_block() -> None:
        nonlocal n_linked
        if text := " ".join("".join(text_buffer).split()):
            blocks.append(Block(current, text, n_linked))
        text_buffer.clear()
        n_linked = 0

    def close_element() -> str:
        nonlocal current
        closed_tag, current = current.tag, current.parent
        open_counts[closed_tag] -= 1
        return closed_tag

    while position < len(html):
        markup = _MARKUP_PATTERN.search(html, position)
        text = html[position : markup.start() if markup else None]
        if text and not suppressing_tag:
            text_buffer.append(
                unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            n_linked += len(text_buffer[-1].strip()) if in_link else 0
        if not markup:
            break
        position, (is_end_tag, tag, attributes) = markup.end(), markup.groups("")
        tag = tag.lower()
        if tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS:
            if is_end_tag and not open_counts.get(tag) and tag != "p":
                continue
            flush_block()
            suppressing_tag, in_link = None, in_link and not is_end_tag
            if is_end_tag:
                while open_counts.get(tag) and close_element() != tag:
                    pass
                continue
            while current.tag == "p" or current.tag in IMPLIED_END_TAGS.get(tag, ()):
                close_element()
            current = Element(tag, *_parse_attributes(attributes), current)
            current.parent.children.append(current)
            elements.append(current)
            open_counts[tag] = open_counts.get(tag, 0) + 1
        elif tag == "br":
            text_buffer.append(" ")
        elif tag == "hr":
            flush_block()
        elif is_end_tag:
            suppressing_tag, in_link = (
                None if tag == suppressing_tag else suppressing_tag
            ), in_link and tag != "a"
        elif tag in NON_TEXT_TAGS and not (
            tag in SELF_CLOSING_TAGS and attributes.endswith("/")
        ):
            end_tag = _END_TAG_PATTERNS[tag].search(html, position)
            position = end_tag.end() if end_tag else len(html)
        elif tag and tag not in EMPTY:
            in_link = in_link or (tag == "a" and "href" in attributes.lower())
            if tag in CONTROL_TAGS or (
                ("hidden" in attributes or "none" in attributes)
                and _parse_attributes(attributes)[1]
            ):
                suppressing_tag = suppressing_tag or tag
    flush_block()
    return elements, blocks


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    if not attributes:
        return "", False
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", "").lower())
    )
    return " ".join(
        values[name] for name in ("class", "id", "role") if name in values
    ), bool(is_hidden)
