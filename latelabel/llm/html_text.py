"""Main text of web pages by composite text density.

Every block of a page gets a density: its characters per tag, lowered where
many of them are link text.  The block whose children have the greatest densities in
total leads to the article: the whole ``article`` or ``main`` around it is taken,
with its title, lede and short sections.  Pages without these elements give what
lies around the block up to where links outweigh text.  Blocks further off must
reach the least density on the path from the block up to the body.
Forms and blocks that name themselves as menus, adverts and the like take no
part, unless they hold the article.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^>"'])*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: An unquoted value at the end of a tag; a slash there is part of it.
_UNQUOTED_END = re.compile(r"""=\s*[^\s"']+\Z""")

#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe svg".split())
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Elements that never hold an article's text.
OUTSIDE = frozenset("aside button dialog fieldset footer head menu nav select".split())
#: Words in a class, id or role that say the same, if the block doesn't hold the article.
OUTSIDE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
#: A block with at least this share of a page's unlinked text may hold the article whatever its name.
MAJOR = 0.5
#: An open element of the key is closed by a start tag of its set.
CLOSED_BY = {
    "p": BLOCKS, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "tr": frozenset(["tr"]),
}


class Block:
    """A block element: its own text and child blocks in page order, and counts for the whole subtree."""

    __slots__ = ("tag", "parts", "outside", "doubtful", "named", "chars", "links", "tags", "link_tags")

    def __init__(self, tag: str, outside: bool = False, doubtful: bool = False, named: bool = False) -> None:
        self.tag, self.outside, self.doubtful, self.named, self.parts = tag, outside, doubtful, named, []
        self.chars = self.links = self.link_tags = 0
        self.tags = 1


def _opened(tag: str, attributes: str, parents: list[Block]) -> Block:
    """A new block; ``doubtful`` if its names mention a word for what is outside, ``named`` if one starts with it."""
    outside = tag in OUTSIDE or (tag == "header" and not any(b.tag in ("article", "main") for b in parents))
    names = " ".join(a or b or c for _, a, b, c in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
    mentioned = tag != "body" and not OUTSIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", names))
    named = mentioned and any(re.split(r"[^a-z]+", name)[0] in OUTSIDE_NAMES for name in names.split())
    return Block(tag, outside, mentioned or tag == "form", named)


def parse(html: str) -> Block:
    """The tree of blocks; tags that are left open or never opened are put up with."""
    root = Block("html")
    stack, in_link, at = [root], 0, 0

    def add(text: str) -> None:
        if text:
            stack[-1].parts.append(unescape(text))
            n = len("".join(stack[-1].parts[-1].split()))
            stack[-1].chars += n
            stack[-1].links += n if in_link else 0

    while match := _TAG.search(html, at):
        add(html[at : match.start()])
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if tag == "svg" and attributes.endswith("/") and not _UNQUOTED_END.search(attributes):
            continue
        if tag in RAW and not closing:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "a":
            in_link = 0 if closing else 1
            stack[-1].link_tags += not closing
        elif tag in ("br", "hr"):
            stack[-1].parts.append(" ")
        elif tag not in BLOCKS and not (tag in OUTSIDE and tag not in EMPTY):
            continue
        elif closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
                in_link = 0
        else:
            while len(stack) > 1 and tag in CLOSED_BY.get(stack[-1].tag, ()):
                stack.pop()
            in_link = 0
            block = _opened(tag, attributes, stack)
            stack[-1].parts.append(block)
            stack.append(block)
    add(html[at:])
    return root


def _children(block: Block) -> list[Block]:
    return [part for part in block.parts if isinstance(part, Block) and not part.outside]


def _in_order(root: Block) -> list[Block]:
    """All blocks that take part, parents first, without recursion."""
    found = [root]
    for block in found:
        found.extend(_children(block))
    return found


def _leave_out_doubtful(root: Block) -> None:
    """Put doubtful blocks outside unless they hold a main, an h1, an article or the greater part of the text.

    Within an article, a form or a block named as outside may have a heading of
    its own, so an h1 doesn't count there.
    Comments can be longer than what they are about, and each an ``article``.  So
    an article named as one doesn't count, nor does the length of a block named
    so where the page has an article elsewhere.
    """
    blocks = _in_order(root)
    if not any(block.doubtful for block in blocks):
        return
    plain = {id(block): block.chars - block.links for block in blocks}
    articles = {id(block): block.tag == "main" or block.tag == "article" and not block.named for block in blocks}
    holds, headed = dict(articles), {id(block): block.tag == "h1" for block in blocks}
    for block in reversed(blocks):
        for child in _children(block):
            plain[id(block)] += plain[id(child)]
            holds[id(block)] |= holds[id(child)]
            headed[id(block)] |= headed[id(child)]
    around = {id(root): 0}
    for block in blocks:
        for child in _children(block):
            around[id(child)] = around[id(block)] + articles[id(block)]
    total = sum(articles[id(block)] and plain[id(block)] > 0 for block in blocks)
    for block in blocks:
        within = around[id(block)] > 0 and (block.named or block.tag == "form")
        if block.doubtful and not holds[id(block)] and not (headed[id(block)] and not within):
            major = plain[id(block)] > 0 and plain[id(block)] >= MAJOR * plain[id(root)]
            block.outside = not major or block.named and total > around[id(block)]


def _density(block: Block, body: Block) -> float:
    if not block.chars:
        return 0.0
    plain, links, link_tags = max(block.chars - block.links, 1), max(block.links, 1), max(block.link_tags, 1)
    base = math.log(block.chars / plain * links + body.links / max(body.chars, 1) * block.chars + math.e)
    return block.chars / block.tags * max(math.log(max(block.chars / links * block.tags / link_tags, 1.0)), 0.0) / max(base, 1.0)


def _mostly_links(links: int, chars: int) -> bool:
    return 2 * links > chars


def _texts(block: Block, wanted: set[int] | None) -> list[str]:
    """Texts of the subtree in page order, a line per run of text between block borders."""
    lines, run, work = [], [], [block]
    while work:
        part = work.pop()
        if isinstance(part, str):
            run.append(part)
        elif part is None or not (part.outside or wanted is not None and id(part) not in wanted):
            lines.append("".join(run))
            run = []
            if part is not None:
                work.append(None)
                work.extend(reversed(part.parts))
        elif part.tag in BLOCKS:  # a button amid a sentence doesn't end its line
            lines.append("".join(run))
            run = []
    lines.append("".join(run))
    return [text for text in (" ".join(line.split()) for line in lines) if text]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    if not html:
        return ""
    root = parse(html)
    _leave_out_doubtful(root)
    blocks = _in_order(root)
    parent = {id(child): block for block in blocks for child in _children(block)}
    for block in reversed(blocks[1:]):
        above = parent[id(block)]
        above.chars += block.chars
        above.links += block.links
        above.tags += block.tags
        above.link_tags += block.link_tags
    density = {id(block): _density(block, root) for block in blocks}
    best = max(blocks, key=lambda block: sum(density[id(child)] for child in _children(block)))
    path = [best]
    while id(path[-1]) in parent:
        path.append(parent[id(path[-1])])
    threshold = min(density[id(block)] for block in path)
    articles = [i for i, block in enumerate(path) if block.tag == "article"]
    mains = [i for i, block in enumerate(path) if block.tag == "main"]
    whole = (articles or mains or [0])[-1]
    wanted = {id(block) for block in path} | {id(block) for block in _in_order(path[whole])}
    near = True
    for i in range(whole + 1, len(path)):
        below, above = path[i - 1], path[i]
        if articles or mains:
            near = bool(mains) and i <= mains[-1]
        else:
            near = near and not _mostly_links(above.links - below.links, above.chars - below.chars)
        for child in _children(above):
            if id(child) not in wanted and (density[id(child)] >= threshold or near and not _mostly_links(child.links, child.chars)):
                wanted.update(id(block) for block in _in_order(child))
    return "\n".join(_texts(root, wanted))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page, from its whole ``html``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    kinds = {name: pages.schema[name].dataType.simpleString() for name in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long"
    )
