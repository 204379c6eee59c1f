"""Main text of web pages, by agreement among the pages of a host.

Each page names the container that holds its running text, as a path of tags
and classes. The pages of a host vote, and of the paths with enough votes each page takes the one that more of them name,
if it holds about all of the page's running text. A page that they do not fit keeps its own choice.
Pages of one site share a few templates, so short or odd pages gain from the others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwash.llm.frames import slices
from cardwash.session import stage

# Comments; elements whose content is no markup; declarations; tags with their attributes. What is not closed reaches to the end.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<[/a-zA-Z][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo br big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = set("article main section div td body".split())
# Elements that a start tag ends when they are still open: the tag, then what it ends.
ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
# Parts of a page that are no article, by element and by words in class, id or role.
ASIDE_TAGS = set("nav header footer aside form button select dialog menu head title".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header masthead menu nav navbar navigation newsletter notice notices notification pagination popup promo promoted "
    "related reply replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget "
    "complementary contentinfo search".split()
)
# Words that tell how an element is, not what: a post that is "share-enabled" or "has-sidebar" is still a post.
STATE_WORDS = set("enabled disabled has with without no not is on off open closed free allowed hidden".split())
#: Share of a host's votes that a path needs, and the share of a page's running text that it must hold.
MIN_VOTES, MIN_TEXT = 0.05, 0.9


def is_aside(names: list[str]) -> bool:
    """Whether a class, id or role among ``names`` stands for a part that is no article."""
    for name in " ".join(names).split():
        words = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()))
        if words & ASIDE_WORDS and not words & STATE_WORDS:
            return True
    return False


class Page:
    """Text blocks of a page in order, each with the element it stands in."""

    def __init__(self, html: str):
        self.parent, self.path, self.aside, self.tag = [-1], [0], [False], [""]
        self.paths: dict[tuple[int, str], int] = {}  # numbers of paths, by the path above and the last step
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters inside links
        self._stack, self._text, self._linked, self._in_link = [0], [], 0, 0
        at = 0
        for m in MARKUP.finditer(html):
            self._add(html[at : m.start()])
            at = m.end()
            if m[3]:
                (self._end if m[2] else self._start)(m[3].lower(), m[4])
        self._add(html[at:])
        self._flush()

    def _add(self, text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            self._text.append(text)
            self._linked += len(text) if self._in_link else 0

    def _flush(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            if text:
                self.blocks.append((self._stack[-1], text, self._linked))
            self._text, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            self._in_link += tag == "a"
            if tag == "br":
                self._add(" ")
            return
        self._flush()
        if self.tag[self._stack[-1]] == "p":
            self._stack.pop()
        if tag in ENDS and self.tag[self._stack[-1]] in ENDS[tag].split():
            self._stack.pop()
        if tag in VOID:
            return
        names = {k.lower(): v.strip("\"'") for k, v in NAMES.findall(attributes)} if "=" in attributes else {}
        above = self._stack[-1]
        classes = sorted({c for c in re.sub(r"[\d>]+", "", names.get("class", "")).split() if c})
        self.parent.append(above)
        self.tag.append(tag)
        self.path.append(self.paths.setdefault((self.path[above], ".".join([tag, *classes])), len(self.paths) + 1))
        self.aside.append(self.aside[above] or tag in ASIDE_TAGS or tag != "body" and bool(names) and is_aside(list(names.values())))
        self._stack.append(len(self.tag) - 1)

    def _end(self, tag: str, _: str) -> None:
        if tag in INLINE:
            self._in_link -= tag == "a" and self._in_link > 0
            return
        self._flush()
        self._in_link = 0
        for depth in range(len(self._stack) - 1, 0, -1):
            if self.tag[self._stack[depth]] == tag:
                del self._stack[depth:]
                break

    def best_container(self) -> str:
        """Path of the container of the running text.

        A block counts fully for the nearest container around it, half for the next, and so on; links count against it. From
        the best one it goes on to the containers around it, short of the body, as long as they add running text.
        """
        scores: Counter[int] = Counter()
        held: Counter[int] = Counter()  # running text anywhere in an element
        for element, text, linked in self.blocks:
            whole = gain = len(text) - 2 * linked
            while element > 0 and not self.aside[element] and (whole > 0 or abs(gain) >= 1):
                held[element] += max(0, whole)
                if self.tag[element] in CONTAINERS and abs(gain) >= 1:
                    scores[element] += gain
                    gain /= 2
                element = self.parent[element]
        top, score = max(scores.items(), key=lambda x: (x[1], -x[0]), default=(0, 0))
        if score <= 0:
            return ""
        above = self.parent[top]
        while above > 0 and self.tag[above] not in ("body", "html"):
            if self.tag[above] in CONTAINERS and held[above] > held[top]:
                top = above
            above = self.parent[above]
        steps, names = [], {number: step for step, number in self.paths.items()}
        number = self.path[top]
        while number:
            number, step = names[number]
            steps.append(step)
        return ">".join(reversed(steps))

    def blocks_in(self, path: str) -> list[tuple[str, int]]:
        """Blocks inside the elements with this path, without those aside from the article, and their characters in links."""
        number = 0
        for step in path.split(">") if path else ():
            number = self.paths.get((number, step), -1)
        inside = [path == ""]  # a page without containers is one itself
        for parent, own in zip(self.parent[1:], self.path[1:]):
            inside.append(inside[parent] or own == number)
        return [(text, linked) for element, text, linked in self.blocks if inside[element] and not self.aside[element]]


def main_text(html: str, host_paths: list[str]) -> str:
    """Text of the first of the paths, or else of the page's own choice, that holds about as much running text as any."""
    page = Page(html)
    found = [page.blocks_in(path) for path in [*host_paths, page.best_container()]]
    running = [sum(max(0, len(text) - 2 * linked) for text, linked in blocks) for blocks in found]
    blocks = next(b for b, n in zip(found, running) if n >= MIN_TEXT * max(running) and (b or not max(running)))
    return "\n".join(text for text, _ in blocks or found[-1])


def host_paths(pages: DataFrame) -> DataFrame:
    """``(host, paths)``: the container paths that a twentieth of a host's pages or more name, most votes first."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            votes = Counter((host, Page(html).best_container()) for host, html in zip(*(c.to_pylist() for c in batch.columns)))
            hosts, paths = zip(*votes)
            yield pa.RecordBatch.from_pydict({"host": hosts, "path": paths, "votes": list(votes.values())})

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, votes long").where("path != ''")
    counted = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    share = F.col("votes") / F.sum("votes").over(Window.partitionBy("host"))
    enough = counted.withColumn("share", share).where(F.col("share") >= MIN_VOTES)
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("share")).alias("rank"), "path")))  # twenty at most
    return enough.groupBy("host").agg(F.transform(ordered, lambda x: x["path"]).alias("paths"))


def extract_main_text(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """``(id_column, url, text)``: the article of every page, one row per input row.

    Blocks are joined by a line feed, and white space within one is a single space. A NULL or
    empty page, and one with nothing but menus and the like, has the empty text. Pages without a URL
    count as one host. The paths are stored first, so that Spark knows their size when it
    joins them: a small table is sent to all tasks, a large one is shuffled.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    named = pages.select(F.col(id_column), "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    paths = stage(host_paths(named), "host-paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            texts = [main_text(html, paths or []) for html, paths in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], [id_column, "url", "text"])

    kind = pages.schema[id_column].dataType.simpleString()
    joined = named.join(paths, "host", "left").select(F.col(id_column), "url", "html", "paths")
    return joined.mapInArrow(extract, f"`{id_column}` {kind}, url string, text string")
