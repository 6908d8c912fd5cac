"""The main text of web pages.

The standard library's HTML parser reads the page as a stream of events. Every block
element begins a new line. Lines of the article hold much text for each tag, lines of
menus little, so the ratio of text to tags is smoothed over neighbouring lines with a
Gaussian kernel, and lines above a threshold mark the content. Every page part that holds
content lines belongs to the content region. Article and main elements support their
lines: these count as richer in text, so that text beside an article must be far denser to
be content too. Inside the region short paragraphs stay, while elements that are furniture
by their name, class or role go. The time is proportional to the page's length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.common import per_batch, texts

#: Elements without article text.
FURNITURE = frozenset("nav footer aside form script style noscript template head title button select option textarea iframe object svg canvas dialog menu".split())
#: Words in a class, id or role that mark such elements.
MARKS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsored sponsor promo promotion banner cookie cookies consent notice notices "
    "gdpr popup modal newsletter subscribe signup sidebar rail widget menu nav navbar navigation breadcrumb breadcrumbs footer share sharing social "
    "related recommended comment comments disqus discussion replies respond complementary contentinfo search".split()
)
#: Marks that also count on an article element and on headings of the page.
COMMENT_MARKS = frozenset("comment comments disqus discussion replies respond".split())
#: Elements that begin and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html "
    "legend li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements kept on the stack; the others are often left open.
PARTS = frozenset("html body main article section div header figure table ul ol dl blockquote details".split()) | FURNITURE
#: Elements that belong to the text of the part around them.
WITHIN_TEXT = frozenset("header figure table ul ol dl blockquote details".split())
ALWAYS_OPEN = frozenset(["html", "body", "main"])
STORIES = frozenset(["article", "main"])
#: How much richer in text a line counts inside an article or main element.
SUPPORT = 3.0


class Lines(HTMLParser):
    """Collects ``[text pieces, tags, part number]`` of every line outside the page's furniture."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int, bool]] = [("", 0, False)]  # name, part number, furniture
        self.open = Counter([""])  # names on the stack
        self.parents = [0]
        self.names = [""]
        self.in_story = [False]
        self.lines: list[list] = [[[], 0, 0]]

    def break_line(self) -> None:
        last = self.lines[-1]
        if last[0]:
            self.lines.append([[], 0, self.stack[-1][1]])
        else:
            last[2] = self.stack[-1][1]

    def text_parts(self) -> list[int]:
        """For every page part the one whose text it belongs to."""
        found: list[int] = []
        for part, (name, parent) in enumerate(zip(self.names, self.parents, strict=True)):
            found.append(found[parent] if name in WITHIN_TEXT else part)
        return found

    def close_part(self) -> str:
        """Leave the innermost open part."""
        name = self.stack.pop()[0]
        self.open[name] -= 1
        return name

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in PARTS:
            marks = {w for k, v in attrs if v and k in ("class", "id", "role") for w in re.split(r"[^a-z]+", v.lower())} if attrs else set()
            in_story = self.in_story[self.stack[-1][1]]
            gone = self.stack[-1][2] or tag in FURNITURE or tag == "header" and not in_story
            gone = gone or tag not in ALWAYS_OPEN and bool(marks & (COMMENT_MARKS if tag == "article" else MARKS))
            if tag == "body":  # an unclosed head ends here
                gone = in_story = False
                while self.stack[-1][0] not in ("", "html"):
                    self.close_part()
            self.parents.append(self.stack[-1][1])
            self.names.append(tag)
            self.in_story.append(in_story or tag in STORIES)
            self.open[tag] += 1
            self.stack.append((tag, len(self.parents) - 1, gone))
        if tag in BLOCKS:
            self.break_line()
        elif tag == "br":
            self.lines[-1][0].append(" ")
        self.lines[-1][1] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in FURNITURE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in PARTS and self.open[tag]:
            while self.close_part() != tag:
                pass
        if tag in BLOCKS:
            self.break_line()

    def handle_data(self, data: str) -> None:
        if not self.stack[-1][2]:
            self.lines[-1][0].append(data)


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """``values`` under a Gaussian kernel that weighs only lines that exist."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    over = lambda x: np.convolve(x, kernel)[reach : reach + len(x)]
    return over(values) / over(np.ones(len(values)))


def main_text(html: str, sigma: float = 1.5) -> str:
    """The article's blocks joined by empty lines; empty if there is none."""
    if re.match(r"</?[a-zA-Z!]", html[(cut := html.rfind("<")) :]) and ">" not in html[cut:]:
        html = html[:cut]  # the page broke off inside a tag
    parser = Lines()
    parser.feed(html)
    parser.close()
    lines = [(text, tags, part) for pieces, tags, part in parser.lines if (text := " ".join("".join(pieces).split()))]
    if not lines:
        return ""
    own_ratio = np.array([len(text) / max(1, tags) * (SUPPORT if parser.in_story[part] else 1) for text, tags, part in lines])
    ratio = smooth(own_ratio, sigma)
    least = min(ratio.std(), ratio.max())
    content = np.flatnonzero(ratio >= least)
    parents, text_part = parser.parents, parser.text_parts()
    held = [0] * len(parents)  # characters of content by page part
    for i in content:
        held[lines[i][2]] += len(lines[i][0])
    for part in range(len(parents) - 1, 0, -1):
        held[parents[part]] += held[part]
    stories = [p for p, name in enumerate(parser.names) if name in STORIES and held[p]]
    if stories:  # all articles beside each other, as on a page that splits its story
        top = max(stories, key=lambda p: (held[p], -p))
        region = {p for p in stories if parents[p] == parents[top]}
        first, last = 0, len(lines) - 1
    else:  # the smallest part around nearly all content, from its first to its last content line
        region = {max(p for p, n in enumerate(held) if n >= 0.9 * held[0])}
        first, last = content[0], content[-1]
    # Other parts need a content line of their own: a menu's last line is near the text, but not like it.
    holders = {text_part[lines[i][2]] for i in content if own_ratio[i] >= least}
    inside = [False] * len(parents)
    for p in range(len(inside)):
        inside[p] = p in region or p > 0 and inside[parents[p]]
    return "\n\n".join(text for i, (text, _, part) in enumerate(lines) if inside[part] and first <= i <= last or text_part[part] in holders)


def extract(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` with the page's main ``text`` and its length ``n_chars`` in code points.

    A null or empty page has an empty text. Rows stay separate, also repeated ones.
    """
    kinds = dict(pages.dtypes)
    names = [f"kept{i}" for i in range(len(keep))]

    def make():
        def run(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
            found = [main_text(raw.decode()) for raw in texts(batch, "html")]
            yield {**{n: batch.column(n) for n in names}, "text": found, "n_chars": [len(t) for t in found]}

        return run

    rows = pages.select(*(F.col(c).alias(n) for c, n in zip(keep, names, strict=True)), F.col(html_col).alias("html"))
    schema = ", ".join(f"{n} {kinds[c]}" for c, n in zip(keep, names, strict=True))
    return per_batch(rows, make, f"{schema}, text string, n_chars bigint").toDF(*keep, "text", "n_chars")
