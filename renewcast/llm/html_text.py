"""Main text of web pages by two passes of block rules.

The first pass decides blocks by link density, length and stop-word density, and by the
elements they stand in.  The second gives each block left undecided, such as a heading or
a one-word paragraph, the label of its nearest decided neighbour.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.llm.corpus import pages

# Frequent function words of English, German, French, Spanish, Italian and Portuguese.
STOP_WORDS = frozenset("""
the of and to in a is that it was for on are as with his they at be this from or had by not but
der die das und ist in den von zu mit sich des auf für ein eine nicht dem es auch als an
le la les de des du et un une est que qui dans en pour pas sur au avec ce il par plus
el los las y que en un una es por con para se su del al lo como más
il di che è e non per una sono con si da o os do da em um uma não com
""".split())

# Elements whose content is never text, and those that hold page furniture.
RAW = "script|style|template|noscript|textarea|title|svg|iframe|object|canvas|select|annotation"
FURNITURE = frozenset("nav footer aside button menu dialog head".split())
MAIN = frozenset("article main".split())
# Words in a class or id, or a role, that mark furniture: alone, or beside others of these and of BESIDE.
MARKED = frozenset("""
ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner popup modal overlay
nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar
header masthead footer sidebar aside complementary contentinfo search
cookie cookies consent gdpr notice disclaimer alert newsletter subscribe signup login form
comment comments commentlist reply replies respond disqus share sharing social related recommended teaser widget
""".split())
# Words that leave the meaning of a marked one as it is, as in "site-footer" or "comment-list".
BESIDE = frozenset("""
site page main global top bottom left right upper lower primary secondary sticky fixed mobile desktop inline
wrap wrapper container inner outer holder box bar block area region section zone panel column col row slot unit
list item items entry thread body text title button buttons link links icon icons media cards
reader user google email mail web bottom end start sign up in out us posts articles stories news js
""".split())
# Sections of readers' comments, unless the page names the other parts of a research paper as well.
DISCUSSION = frozenset("discussion discussions responses".split())
PAPER = re.compile(r"""(?:id|class)\s*=\s*["']?(?:introduction|methods?|results|conclusions?)\b""", re.IGNORECASE)
INLINE = frozenset("""
a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike
strong sub sup time tt u var wbr
math semantics mrow mi mn mo ms mtext mspace mstyle mfrac msqrt mroot msup msub msubsup mover munder munderover mpadded
""".split())
CONTENT = frozenset("article content entry post story".split())  # a header of these holds the title
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{RAW})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.IGNORECASE | re.DOTALL)
HREF = re.compile(r"(?:^|[\s\"'/])href\s*=", re.IGNORECASE)
NEXT_LINK = re.compile(r"<(/?)a(?=[\s/>])", re.IGNORECASE)
ATTRIBUTE = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none", re.IGNORECASE)
WORD = re.compile(r"[^\W\d_]+")
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")  # scripts without spaces between words


@dataclass
class Block:
    text: str
    link_chars: int
    furniture: bool
    main: int  # number of the article that holds the block; 0 outside
    mark: int  # number of the innermost marked element around the block; 0 outside


def is_furniture(tag: str, attributes: str, in_main: bool) -> bool:
    """Whether an element is hidden or always holds menus, asides or the like."""
    return (tag in FURNITURE or tag == "header" and not in_main
            or tag not in ("html", "body") and HIDDEN.search(attributes) is not None)


def is_marked(tag: str, attributes: str, paper: bool = False) -> bool:
    """Whether an element is a form, or named like adverts, notices, comments or the like.

    A name counts as a whole: "site-footer" marks a footer, "form-factor" no form.
    """
    if tag == "form":
        return True
    if not attributes or tag in ("html", "body"):
        return False
    names = [re.split(r"[_-]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
             for found in ATTRIBUTE.findall(attributes) for x in found for name in x.split()]
    with_content = any(not CONTENT.isdisjoint(words) for words in names)
    for words in names:
        marked = MARKED.intersection(words) or (DISCUSSION.intersection(words) if not paper else ())
        others = (w for w in words if w not in marked and w not in BESIDE and not w.isdigit())
        if marked and not any(others) and not (marked == {"header"} and with_content):
            return True
    return False


def blocks_of(page: str, max_links: float = 0.5) -> list[Block]:
    """The page's blocks in order, each the text between two block-level tags.

    A marked element makes its blocks furniture, unless no article stands outside of marked
    elements and it holds an article or most of the page's text that is not links.
    """
    blocks: list[Block] = []
    open_tags: list[tuple[str, bool, int, int]] = []  # tag, in furniture, article, marked element
    opened: Counter[str] = Counter()
    outside = ("", False, 0, 0)
    around = [0]  # for each marked element the one around it
    mark, with_article = 0, set()
    furniture, main, articles = False, 0, 0
    paper = PAPER.search(page) is not None
    in_link = closed_link = False
    parts: list[str] = []
    linked = at = 0

    def close_block() -> None:
        nonlocal linked, in_link
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, linked, furniture, main, mark))
        parts.clear()
        linked = 0
        in_link = in_link and closed_link  # a link without end tag ends with its block

    for token in TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at:token.start()])
            linked += (token.start() - at) * in_link
        at = token.end()
        if token["tag"] is None:
            continue
        tag = token["tag"].lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not token["end"] and HREF.search(token["rest"]) is not None
                if in_link:
                    following = NEXT_LINK.search(page, at)
                    closed_link = following is not None and following[1] == "/"
            elif tag == "br":
                parts.append("\n")
            if tag in VOID or not (
                    is_furniture(tag, token["rest"], main > 0) or is_marked(tag, token["rest"], paper)) and not opened[tag]:
                continue
        close_block()
        if token["end"]:
            if opened[tag]:
                while True:
                    last = open_tags.pop()[0]
                    opened[last] -= 1
                    if last == tag:
                        break
                _, furniture, main, mark = open_tags[-1] if open_tags else outside
        elif tag not in VOID:
            if tag in ("p", "li") and open_tags and open_tags[-1][0] == tag:  # their end tags are optional
                open_tags.pop()
                opened[tag] -= 1
                _, furniture, main, mark = open_tags[-1] if open_tags else outside
            if tag == "body":  # an unclosed head ends here
                furniture = False
            furniture = furniture or is_furniture(tag, token["rest"], main > 0)
            if is_marked(tag, token["rest"], paper):
                around.append(mark)
                mark = len(around) - 1
            if tag in MAIN and not furniture:
                if not main:
                    with_article.add(mark)
                articles += 1
                main = articles
            open_tags.append((tag, furniture, main, mark))
            opened[tag] += 1
    parts.append(page[at:])
    close_block()

    held = [0] * len(around)  # characters of text, not links, in each marked element; 0 is the page
    for b in blocks:
        if not b.furniture and b.link_chars <= max_links * len(b.text):
            held[b.mark] += len(b.text)
    holds_article = [m in with_article for m in range(len(around))]
    for m in range(len(around) - 1, 0, -1):  # elements inside come after those around them
        held[around[m]] += held[m]
        holds_article[around[m]] |= holds_article[m]
    decided = any(b.main and not b.mark and not b.furniture for b in blocks)
    content = [True] * len(around)
    for m in range(1, len(around)):
        content[m] = not decided and content[around[m]] and (holds_article[m] or 2 * held[m] > held[0])
    for b in blocks:
        b.furniture = b.furniture or not content[b.mark]
    return blocks


def first_pass(block: Block, has_main: bool, max_links: float, min_words: int, min_stop_words: float) -> bool | None:
    """True for main text, False for boilerplate, None if the block alone can't tell."""
    if block.furniture or has_main and not block.main or block.link_chars > max_links * len(block.text):
        return False
    words = WORD.findall(block.text.lower())
    if not min_stop_words:
        return True if len(words) + len(UNSPACED.findall(block.text)) // 2 >= min_words else None
    if len(words) >= min_words and sum(w in STOP_WORDS for w in words) >= min_stop_words * len(words):
        return True
    return None


def knows_language(blocks: list[Block], max_links: float, min_stop_words: float) -> bool:
    """Whether the text outside of furniture and links has at least a third of the stop words asked of a block."""
    words = [w for b in blocks if not b.furniture and b.link_chars <= max_links * len(b.text) for w in WORD.findall(b.text.lower())]
    return 3 * sum(w in STOP_WORDS for w in words) >= min_stop_words * len(words)


def main_text(page: str | None, max_links: float = 0.5, min_words: int = 10, min_stop_words: float = 0.1) -> str:
    """The main text of one page: its blocks in page order, joined by an empty line.

    An undecided block takes the label of the nearest decided block of the same article
    (of the page, if it has no article; the page's edges then count as boilerplate), and
    main text wins a tie.  Where nothing is decided, undecided blocks are kept.  On a page
    with hardly any known stop words, length and few links alone make a block main text, and
    furniture does not label its neighbours.
    """
    blocks = blocks_of(page or "", max_links)
    has_main = any(b.main and not b.furniture for b in blocks)
    known = knows_language(blocks, max_links, min_stop_words)
    if not known:
        min_stop_words = 0
    labels = [first_pass(b, has_main, max_links, min_words, min_stop_words) for b in blocks]
    before: list[tuple[int, bool] | None] = []
    after: list[tuple[int, bool] | None] = []
    for out, order in ((before, range(len(blocks))), (after, range(len(blocks) - 1, -1, -1))):
        seen: dict[int, tuple[int, bool]] = {}
        for i in order:
            if labels[i] is not None and (known or labels[i] or not blocks[i].furniture):
                seen[blocks[i].main] = (i, labels[i])
            out.append(seen.get(blocks[i].main))
    after.reverse()
    kept = []
    for i, block in enumerate(blocks):
        if labels[i] is False:
            continue
        near = [(abs(x[0] - i), not x[1]) for x in (after[i], before[i]) if x]
        if near and not block.main:
            near += [(i + 1, True), (len(blocks) - i, True)]
        if not min(near, default=(0, False))[1]:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract(df: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of the whole page in column ``page``; empty for NULL or empty pages."""

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(p.as_py()) for p in batch], pa.string())

    return df.withColumn(text, extracted(F.col(page)))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return extract(pages(spark, data_dir)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
