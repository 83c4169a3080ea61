"""Main text of web pages, after removing what a site repeats on many of its pages."""

from __future__ import annotations

import re
import uuid
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exomelake.llm.common import map_columns
from exomelake.session import work_dir
from exomelake.sources.tables import read_table

TEXT = "page_id long, url string, text string, n_chars long"
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*)>|<[a-zA-Z/!?][^>]*(?:>|\Z)|[^<]+|<""", re.S
)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content isn't markup.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
#: Elements that take no room, and so don't part the words around them.
UNSEEN = frozenset("script style noscript template".split())
#: Elements that never hold main text.
ASIDE = frozenset("nav footer aside menu button select template svg head object audio video canvas".split()) | RAW
#: Elements of running text.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split()) | INLINE
#: Elements that end an open element of the same kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that some sites put around the whole page.
WRAPPERS = frozenset("form header dialog".split())
#: Classes, ids and roles that mark menus, adverts, notices and readers' comments; also joined, as in ``cookie-notice``.
LABELS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo "
    "cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices overlay pagination "
    "popup promo promoted related reply replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget widgets complementary".split()
)


def _is_label(attributes: str) -> bool:
    """Whether a class, id or role as a whole is a label, or labels joined by hyphens, underscores or numbers."""
    names = (name for m in NAMED.findall(attributes) for name in "".join(m).lower().split())
    return any(LABELS.issuperset(words) for name in names if (words := [w for w in re.split(r"[-_\d]+", name) if w]))


class Page:
    """The elements of a page and its text, in order.

    Each element has its parent, its tag, whether its tag or labels rule it out,
    whether it is (in) an article or main part, and a hash of its subtree on this host. Labels
    don't rule out what holds the article or, without one, most of the text.
    Unclosed and misplaced tags are read as browsers do in the common cases.
    """

    def __init__(self, html: str, host: str = ""):
        site = xxhash.xxh3_64_intdigest(host)
        self.parent, self.tag, self.out, self.article, self.hash = [-1], [""], [False], [False], [0]
        self.parts: list[tuple[int, str]] = []
        labelled = [False]
        stack, content, tags = [0], [[]], [""]
        # Depths of the open elements: by tag, and of those that a start tag and an inline end tag can't close past.
        opened: dict[str, list[int]] = {}
        start_walls, end_walls = [0], [0]

        def innermost(names: set[str]) -> int:
            return max((opened[n][-1] for n in names if opened.get(n)), default=0)

        def close(depth: int) -> None:
            while len(stack) > depth:
                element, inner, tag = stack.pop(), content.pop(), tags.pop()
                opened[tag].pop()
                for walls in (start_walls, end_walls):
                    if walls[-1] == len(stack):
                        walls.pop()
                if inner:
                    digest = xxhash.xxh3_64_intdigest(f"{tag}\x00{chr(1).join(inner)}", site) >> 1
                    # Words set in bold recur too; only blocks can be a template.
                    self.hash[element] = digest if tag not in INLINE else 0
                    content[-1].append(str(digest))

        at, size = 0, len(html)
        while at < size:
            found = TOKEN.match(html, at)
            at = found.end()
            name = found[2]
            if name is None:
                text = found[0]
                if text[0] != "<" or text == "<":
                    self.parts.append((stack[-1], text))
                    if not text.isspace():
                        content[-1].append(text.strip())
                continue
            name = name.lower()
            block = name not in INLINE and name not in UNSEEN
            if block:
                self.parts.append((stack[-1], " "))
            if found[1]:
                depth = innermost({name})
                if depth and (block or depth >= end_walls[-1]):
                    close(depth)
                continue
            if name in EMPTY:
                continue
            depth = innermost(CLOSES.get(name, {"p"} if block else set()))
            if depth and depth >= start_walls[-1]:
                close(depth)
            here, up = len(self.parent), stack[-1]
            main = name in ("article", "main")
            labelled.append((name in WRAPPERS and not (name == "header" and self.article[up])) or (name not in ("html", "body") and "=" in found[3] and _is_label(found[3])))
            self.parent.append(up)
            self.tag.append(name)
            self.out.append(self.out[up] or name in ASIDE)
            self.article.append(self.article[up] or main)
            self.hash.append(0)
            if name in RAW:
                end = re.compile(f"</{name}", re.I).search(html, at)
                at = end.start() if end else size
            if found[3].endswith("/") and name in ("svg", "path"):
                continue
            opened.setdefault(name, []).append(len(stack))
            if name not in INLINE and name != "p":
                start_walls.append(len(stack))
                if name != "li":
                    end_walls.append(len(stack))
            stack.append(here)
            content.append([])
            tags.append(name)
        close(1)
        if any(labelled):
            self._rule_out(labelled)

    def _rule_out(self, labelled: list[bool]) -> None:
        """Rules out labelled elements, but for those that hold the article or, without one, most of the text."""
        size = [0] * len(self.parent)
        for element, text in self.parts:
            if not self.out[element]:
                size[element] += len(text.strip())
        for i in range(len(size) - 1, 0, -1):
            size[self.parent[i]] += size[i]
        stays = set()
        for kind in ("article", "main"):
            within = [False] * len(size)
            for i in range(1, len(size)):
                within[i] = within[self.parent[i]] or self.tag[self.parent[i]] == kind
            found = [i for i, tag in enumerate(self.tag) if tag == kind and not self.out[i] and not within[i]]
            total = sum(size[i] for i in found)
            # Of several, such as teasers, only one that outweighs the others is the page's own.
            stays.update(j for i in found if 2 * size[i] > total for j in self._above(i))
        # An advert can be longer than a short article, so length only counts without one.
        stays = stays or {i for i, n in enumerate(size) if 2 * n > size[0]}
        for i in range(1, len(size)):
            self.out[i] = self.out[i] or self.out[self.parent[i]] or (labelled[i] and i not in stays)

    def repeated(self) -> set[int]:
        """Hashes of all subtrees with text that aren't ruled out anyway."""
        return {h for h, out in zip(self.hash, self.out, strict=True) if h and not out}

    def settled(self) -> bool:
        """Whether all text stands in one article's own paragraphs, so that no template can change it."""
        holder = list(range(len(self.tag)))
        for i in range(1, len(holder)):
            holder[i] = holder[self.parent[i]] if self.tag[i] in PROSE else i
        holders = {holder[element] for element, text in self.parts if not self.out[element] and not text.isspace()}
        return len(holders) == 1 and self.tag[holders.pop()] == "article"

    def _above(self, element: int) -> list[int]:
        """The element and all that it stands in."""
        found = []
        while element >= 0:
            found.append(element)
            element = self.parent[element]
        return found

    def _without(self, templates: set[int]) -> list[bool]:
        """Which elements go, since they are ruled out or among ``templates``.

        The element with the most running text of its own holds the main text and
        always stays. In an article, so do its paragraphs: writers quote and repeat
        themselves, and a text can have near copies on its site.
        """
        out = list(self.out)
        often = [h in templates for h in self.hash]
        if not any(often):
            return out
        size = len(out)
        again, within, copied, holder = [False] * size, [False] * size, [False] * size, [0] * size
        for i in range(1, size):
            up, article, prose = self.parent[i], self.tag[i] == "article", self.tag[i] in PROSE
            within[i] = within[up] or article
            # An article that recurs as a whole is a text with several addresses.
            copied[i] = copied[up] or (article and often[i])
            again[i] = not copied[i] and (again[up] or (often[i] and not (within[i] and prose)))
            holder[i] = holder[up] if prose else i
        own = [0] * size
        for element, text in self.parts:
            if not out[element] and not again[element]:
                own[holder[element]] += len(text.strip())
        main = max(range(size), key=own.__getitem__)
        stays = set(self._above(main))
        for i in range(1, size):
            prose = within[i] and holder[i] == main and self.tag[i] in PROSE
            out[i] = out[i] or out[self.parent[i]] or (often[i] and i not in stays and not prose)
        return out

    def text(self, templates: set[int]) -> str:
        """All of the page without what is ruled out or among ``templates``."""
        out = self._without(templates)
        return " ".join(unescape("".join(text for element, text in self.parts if not out[element])).split())


def _subtrees(page: pa.Array, host: pa.Array, html: pa.Array) -> dict:
    pages = [Page(body or "", site) for site, body in zip(host.to_pylist(), html.to_pylist(), strict=True)]
    return {"page": page, "subtrees": [sorted(p.repeated()) for p in pages], "settled": [p.settled() for p in pages]}


def _extract(page_id: pa.Array, url: pa.Array, host: pa.Array, html: pa.Array, templates: pa.Array) -> dict:
    rows = zip(host.to_pylist(), html.to_pylist(), templates.to_pylist(), strict=True)
    texts = [Page(body or "", site).text(set(gone or ())) for site, body, gone in rows]
    return {"page_id": page_id, "url": url, "text": texts, "n_chars": list(map(len, texts))}


def host_of(url: Column) -> Column:
    """The host of an address, in lower case; empty if it has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def with_page(pages: DataFrame) -> DataFrame:
    """Adds each row's ``host`` and ``page``, a hash of host and body that copies of a page share."""
    body = F.expr("substring(html, greatest(locate('<body', html), 1))")
    return pages.withColumn("host", host_of(F.col("url"))).withColumn("page", F.xxhash64("host", body))


def site_templates(pages: DataFrame, least: int = 5) -> DataFrame:
    """(page, templates): hashes of those subtrees of a page that recur on its site.

    A subtree recurs if it stands on ``least`` different pages of the host or
    more, however many pages the host has. Copies of a page count once. Each page
    gets only its own templates, so a site can have any number of them; pages
    whose text no template can change count, but get none. A
    subtree's hash tells the host as well, so it is the only key to count and join by.
    """
    spark = pages.sparkSession
    stored = f"{work_dir(spark, 'site_subtrees')}/{uuid.uuid4().hex}"
    found = map_columns(with_page(pages), ["page", "host", "html"], _subtrees, "page long, subtrees array<long>, settled boolean")
    found.groupBy("page").agg(F.first("subtrees").alias("subtrees"), F.first("settled").alias("settled")).write.parquet(stored)
    seen = spark.read.parquet(stored).select("page", "settled", F.explode("subtrees").alias("subtree"))
    often = seen.groupBy("subtree").count().where(F.col("count") >= least).select("subtree")
    return seen.where("not settled").join(often, "subtree").groupBy("page").agg(F.collect_list("subtree").alias("templates"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each row's ``html``: blocks in page order, joined by one space.

    Subtrees that recur on the site go, inside and outside of articles, and so do
    menus, forms, adverts, notices, comments and the like. A null or empty page
    gives an empty text. The templates are stored first, so that Spark knows their
    size: it sends them to all tasks if they are small, and joins by page if not.
    """
    spark = pages.sparkSession
    stored = f"{work_dir(spark, 'site_templates')}/{uuid.uuid4().hex}"
    site_templates(pages).write.parquet(stored)
    joined = with_page(pages.select("page_id", "url", "html")).join(spark.read.parquet(stored), "page", "left")
    return map_columns(joined, ["page_id", "url", "host", "html", "templates"], _extract, TEXT)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
