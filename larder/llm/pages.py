"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block of text stands on a line of its own, and menus, headers
and other parts of the page's frame leave empty lines. Text lengths are summed over a sliding
window of lines. The sum surges where the article begins and dives to nothing where it ends;
the text between those points is kept.

Where a page marks its article, that changes the lengths: lines inside count as long ones,
lines outside for a quarter, so that only long text can stand outside a marked article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.batches import text_slices, texts_of

WINDOW = 3
SURGE = 80  # characters in a window that make an article's beginning or end
# content of these elements is never part of an article
DROPPED = "title script style noscript template nav header footer aside form button select textarea iframe svg menu dialog"
# elements that end one line of text and begin another
BLOCKS = (
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul"
)
# words of a class, id or role that mark an element as something else than the article
MARKS = (
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar social sponsor sponsored subscribe widget"
)
# removed parts that stand within an article and don't end it
INSIDE = "ad ads advert advertisement banner newsletter notice popup promo share sharing social sponsor sponsored subscribe widget"
#: elements whose end tag may be left out, with the tags that end them when they open
ENDED_BY = {"p": BLOCKS.replace("br ", ""), "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr tbody tfoot", "td": "td th tr tbody tfoot", "th": "td th tr tbody tfoot", "option": "option"}
NESTS = frozenset("ul ol menu dl table select".split())  # may hold such elements of their own
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
DROPPED_TAGS, BLOCK_TAGS, MARK_WORDS, INSIDE_WORDS = (frozenset(x.split()) for x in (DROPPED, BLOCKS, MARKS, INSIDE))
ENDED_BY = {tag: frozenset(x.split()) for tag, x in ENDED_BY.items()}

# a comment, tag or declaration; one that never ends takes the rest of the page, as in browsers
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']+|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
RAW_ENDS = {tag: re.compile(rf"</{tag}\b[^>]*>", re.I) for tag in ("script", "style", "textarea", "title", "noscript", "iframe")}


def _marks(tag: str, attributes: str) -> frozenset[str]:
    """What tells that an element is no part of the article; nothing if it may be."""
    if tag in DROPPED_TAGS:
        return frozenset([tag])
    if tag in ("html", "body", "main", "article") or "=" not in attributes:
        return frozenset()
    return MARK_WORDS.intersection(word for m in NAMED.findall(attributes) for word in re.split(r"[^a-z]+", "".join(m).lower()))


class _Removed:
    """An element being removed. It also ends where HTML lets its end tag be left out."""

    def __init__(self, tag: str):
        self.tag, self.inner, self.held = tag, [], Counter()  # block elements open inside it

    def ends(self, tag: str, closing: bool, outside: Counter) -> bool:
        """Take the next tag; whether the element ends before it (its own end tag included)."""
        if not closing:
            if tag in ENDED_BY.get(self.tag, ()) and not any(self.held[t] for t in NESTS):
                return True
            if tag == self.tag or tag in BLOCK_TAGS and tag != "br":
                self.inner.append(tag)
                self.held[tag] += 1
            return False
        if self.held[tag]:
            while (last := self.inner.pop()) != tag:
                self.held[last] -= 1
            self.held[tag] -= 1
            return False
        return tag == self.tag or outside[tag] > 0


def page_lines(page: str) -> tuple[list[str], list[bool]]:
    """The page's text blocks in order, and whether each lies in a marked article.

    Each removed part of the page's frame leaves `WINDOW` empty lines.
    """
    lines, marked, line, at = [], [], [], 0
    removed: _Removed | None = None
    outside = Counter()  # block elements open where text is kept

    def end_line() -> None:
        if text := " ".join(html.unescape("".join(line)).split()):
            lines.append(text)
            marked.append(outside["article"] + outside["main"] > 0)
        line.clear()

    while found := TOKEN.search(page, at):
        if not removed:
            line.append(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag, closing = found[2].lower(), bool(found[1])
        single = tag in VOID or found[3].endswith("/")
        if removed and not single and removed.ends(tag, closing, outside):
            own, removed = removed.tag == tag and closing, None
            if own:
                continue
        if not removed:
            marks = frozenset() if closing or single else _marks(tag, found[3])
            if marks:
                end_line()
                if not marks <= INSIDE_WORDS:
                    lines.extend([""] * WINDOW)
                    marked.extend([outside["article"] + outside["main"] > 0] * WINDOW)
                removed = _Removed(tag)
            elif tag in BLOCK_TAGS:
                end_line()
                if not single:
                    outside[tag] = max(0, outside[tag] + (-1 if closing else 1))
        if not closing and tag in RAW_ENDS:  # their content is not markup
            stop = RAW_ENDS[tag].search(page, at)
            at = stop.end() if stop else len(page)
            if removed and removed.tag == tag:
                removed = None
    if not removed:
        line.append(page[at:])
    end_line()
    return lines, marked


def main_text(page: str) -> str:
    """The text from the first surge to the last dive, joined by spaces."""
    lines, marked = page_lines(page)
    sizes, inner = np.array([len(x) for x in lines], np.int64), np.array(marked, bool)
    if not sizes.any():
        return ""
    if (inner & (sizes > 0)).any():
        sizes = np.where(inner & (sizes > 0), np.maximum(sizes, SURGE), sizes // 4)
        sizes[~inner & (sizes < SURGE)] = 0
    summed = np.convolve(sizes, np.ones(WINDOW, np.int64))  # ends with the window that begins at the last line
    ahead = summed[WINDOW - 1 :]  # text in the window that begins at each line
    dense = np.flatnonzero(ahead >= min(SURGE, int(ahead.max())))
    empty = np.flatnonzero(ahead == 0)
    before, after = empty[empty < dense[0]], empty[empty > dense[-1]]
    surge, dive = int(before[-1]) + 1 if before.size else 0, int(after[0]) if after.size else len(lines)
    return " ".join(x for x, size in zip(lines[surge:dive], sizes[surge:dive], strict=True) if size)


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "html"):
        texts = [main_text(page) for page in texts_of(batch, "html")]
        yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points of the text) for every page.

    `text` holds the article's blocks in page order, joined by one space, with character
    references decoded and white space inside a block turned into one space. Menus,
    headers, footers, sidebars, notices, adverts, forms, scripts and comments are left out.
    An element without an end tag ends where HTML says so: with the next one of its kind, with
    the element around it, or else with the page.
    A null or empty page, or one without text, gives an empty text. Repeated rows and null
    ids are kept as they are; other columns are ignored. Pages are read whole, in time
    proportional to their length.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
