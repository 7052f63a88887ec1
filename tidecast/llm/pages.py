"""Main text of web pages, by markup and by differencing with neighbouring pages.

Pages next to each other in URL order on one host share their template. The text lines of every
page are aligned with its neighbours' by longest common subsequence, and shared lines are deleted.
Markup then checks the outcome: menus, forms and adverts go by tag, role or class name even if no
neighbour has them, and an article element that holds most of the text keeps the lines in it that
neighbours repeat.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.corpus import read_table, stored

# Comments, declarations, and tags with quoted or bare attributes.
_MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?>[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*+)>", re.S)
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"\shidden\b|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

# Elements whose content is text of another kind up to their own end tag.
RAW = frozenset("script style textarea title noscript template iframe xmp noembed noframes".split())
# Elements that never hold main text.
DROPPED = frozenset("""nav header footer aside form menu dialog head select button svg canvas audio video object
    fieldset datalist""".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start a new line of text.
BLOCK = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split())
# Words in class and role, and whole ids, that name something other than main text.
NOISE = frozenset("""ad ads adv advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs
    comment comments commentlist complementary contentinfo cookie cookies consent disqus footer form gdpr header
    login masthead menu menubar modal nav navbar navigation newsletter notice notices pagination popup promo promos
    promoted related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget widgets""".split())
# Last words of class names that say only that something is a box or a list.
BOXES = frozenset("area bar block box button buttons container form item items link links list section slot unit wrapper".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCK_PAGES = 32  # neighbouring pages that one group compares
UNWANTED, OPEN, ARTICLE = range(3)  # what markup says of a line


def _names_noise(name: str, in_article: bool) -> bool:
    """Whether a class name stands for something other than main text.

    Inside an article the last word decides: "user-comments" and "comment-list" are comments,
    but "related-work" is work.
    """
    words = [word.lower() for word in _WORD.findall(name)]
    if not in_article:
        return any(word in NOISE for word in words)
    while len(words) > 1 and words[-1] in BOXES:
        words.pop()
    return bool(words) and words[-1] in NOISE


def _is_noise(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether the element holds no main text.

    Ids are often made from titles ("related-work"), so they count only as a whole, and not at
    all inside an article.
    """
    if tag in DROPPED:
        return True
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    if _HIDDEN.search(attributes):
        return True
    for name, *values in _NAMES.findall(attributes):
        value = "".join(values)
        if name.lower() == "id":
            if not in_article and value.strip().lower() in NOISE:
                return True
        elif any(_names_noise(word, in_article) for word in value.split()):
            return True
    return False


def marked_lines(page: str | None) -> tuple[list[str], np.ndarray]:
    """All visible text blocks in page order, white space collapsed, and what markup says of each.

    If article (or main) elements hold at least half of the text outside unwanted elements, their
    blocks are ``ARTICLE``; with less they are teasers and ``OPEN`` like the others. An end tag
    closes the nearest open element of its name; end tags without a start are ignored.
    """
    page = page or ""
    lines: list[str] = []
    marks: list[int] = []
    parts: list[str] = []
    unwanted: list[str] = []
    opened: list[str] = []
    noise_depth = article_depth = None
    position = 0

    def close_line(parts: list[str], mark: int) -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append(text)
            marks.append(mark)
        parts.clear()

    def close_current() -> None:
        if noise_depth is not None:
            close_line(unwanted, UNWANTED)
        else:
            close_line(parts, OPEN if article_depth is None else ARTICLE)

    while True:
        found = _MARKUP.search(page, position)
        (parts if noise_depth is None else unwanted).append(page[position:found.start() if found else len(page)])
        if not found:
            break
        position, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            (parts if noise_depth is None else unwanted).append(" ")
        elif tag in BLOCK:
            close_current()
        if found[1]:
            if tag in opened:
                while opened.pop() != tag:
                    pass
                if noise_depth is not None and len(opened) < noise_depth:
                    close_current()
                    noise_depth = None
                if article_depth is not None and len(opened) < article_depth:
                    article_depth = None
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, position)
            position = end.end() if end else len(page)
        elif tag not in VOID and not found[3].endswith("/"):
            opened.append(tag)
            if noise_depth is None and _is_noise(tag, found[3], article_depth is not None):
                noise_depth = len(opened)
            elif noise_depth is None and article_depth is None and tag in ("article", "main"):
                article_depth = len(opened)
    close_line(unwanted, UNWANTED)
    close_line(parts, OPEN if article_depth is None else ARTICLE)
    found_marks = np.array(marks, np.uint8)
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    if sizes[found_marks == ARTICLE].sum() < sizes[found_marks == OPEN].sum():
        found_marks[found_marks == ARTICLE] = OPEN
    return lines, found_marks


def text_lines(page: str | None) -> tuple[list[str], bool]:
    """The lines that markup alone takes for main text, and whether an article element held them."""
    lines, marks = marked_lines(page)
    in_article = bool((marks == ARTICLE).any())
    return [line for line, mark in zip(lines, marks, strict=True) if mark == (ARTICLE if in_article else OPEN)], in_article


def common_lines(left: list, right: list) -> np.ndarray:
    """Marks the lines of ``left`` on a longest common subsequence with ``right``.

    A row of the alignment table is one whole number with a bit per line of ``right``: 0 where the
    subsequence grows. Only every so many rows are kept and those between computed again on the
    way back, so memory grows with the square root of the table.
    """
    marked = np.zeros(len(left), bool)
    codes = {line: k for k, line in enumerate(dict.fromkeys(left))}
    a = np.array([codes[line] for line in left], np.int64)
    b = np.array([codes[line] for line in right if line in codes], np.int64)
    rows = np.flatnonzero(np.isin(a, b))
    a, ones = a[rows], (1 << len(b)) - 1

    def following(row: int, code: int) -> int:
        equal = row & int.from_bytes(np.packbits(b == code, bitorder="little").tobytes(), "little")
        return (row + equal | row - equal) & ones

    step, row, kept = int(len(a) ** 0.5) + 1, ones, []
    for i, code in enumerate(a):
        if i % step == 0:
            kept.append(row)
        row = following(row, code)
    j = len(b)
    for part in range(len(kept) - 1, -1, -1):
        start = part * step
        table = [kept[part]]
        for code in a[start:start + step]:
            table.append(following(table[-1], code))
        i = len(table) - 1
        while i and j:
            if table[i] >> (j - 1) & 1:
                j -= 1
            elif a[start + i - 1] == b[j - 1]:
                marked[rows[start + i - 1]] = True
                i, j = i - 1, j - 1
            else:
                i -= 1
    return marked


def _line_codes(lines: list[str]) -> np.ndarray:
    """A stable 64-bit number per line, so that comparing pages moves no text."""
    return np.frombuffer(b"".join(hashlib.blake2b(x.encode("utf-8", "replace"), digest_size=8).digest() for x in lines), np.int64)


def _content(codes: np.ndarray, marks: np.ndarray) -> int:
    """A number that pages share whose lines are equal but for unwanted ones, such as changing adverts."""
    wanted = marks != UNWANTED
    digest = hashlib.blake2b(codes[wanted].tobytes() + marks[wanted].tobytes(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def _kept_lines(pages: DataFrame) -> DataFrame:
    """Which lines of each distinct page (``host``, ``content``, ``path``, ``codes``, ``marks``) are main text.

    Pages are numbered in URL order over the whole cluster and compared in small groups that
    overlap by one page at each end, so a large host spreads over many tasks and results don't
    depend on how rows are spread. ``kept`` has a value per line outside unwanted elements.
    """
    ordered = stored(pages.repartitionByRange("host", "path", "content").sortWithinPartitions("host", "path", "content")
                     .withColumn("place", F.monotonically_increasing_id()), "page_order")
    # The upper bits number the task that sorted the page, the lower 33 its place there.
    task = F.shiftright("place", 33)
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy(task.alias("task")).count().select(
        "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1)
    placed = ordered.withColumn("task", task).join(F.broadcast(starts), "task").withColumn("place", place)
    groups = F.array_distinct(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda x: F.floor((F.col("place") + x) / BLOCK_PAGES)))

    def compare(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("place")
        codes = [np.frombuffer(x, np.int64).tolist() for x in part["codes"]]
        hosts, places, out = part["host"].tolist(), part["place"].tolist(), []
        for k, (host, content, marks) in enumerate(zip(hosts, part["content"], part["marks"], strict=True)):
            if places[k] // BLOCK_PAGES != key[0]:
                continue
            marks = np.frombuffer(marks, np.uint8)
            in_article = marks == ARTICLE
            others = [x for x in (k - 1, k + 1) if 0 <= x < len(codes) and hosts[x] == host]
            shared = np.zeros(len(marks), bool)
            for other in others:
                shared |= common_lines(codes[k], codes[other])
            # Without a neighbour nothing tells a page's own lines beside its article from the template.
            own = ~shared if others or not in_article.any() else in_article
            kept = (own | in_article)[marks != UNWANTED]
            out.append((host, content, kept.tolist(), int((shared & ~in_article).sum())))
        return pd.DataFrame(out, columns=["host", "content", "kept", "n_shared_lines"])

    return placed.select("host", "content", "codes", "marks", "place", F.explode(groups).alias("group")).groupBy("group").applyInPandas(
        compare, "host string, content long, kept array<boolean>, n_shared_lines int")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: kept blocks joined by newlines.

    Every page is compared with the nearest pages before and after it by URL path on its host, and
    lines that they share go, except those in an article element that holds most of the text. Menus,
    adverts and the like go in any case. Pages whose other lines are equal count as one, so a copy
    is never taken for a template. The only page of a host keeps its article, or all lines if it
    has none.

    Returns the id, the URL, ``text`` (empty if nothing is left) and ``n_shared_lines``, the number
    of lines deleted because a neighbour has them. A NULL page counts as empty, pages without a URL
    form a host of their own, and repeated rows are copies of each other. Pages may be of any
    length. An empty table gives an empty result; other columns are ignored.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
        F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1).alias("path"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(_line_codes(lines), marks) for lines, marks in map(marked_lines, batch.pop("html"))]
            yield batch.assign(content=[_content(*x) for x in found], codes=[codes.tobytes() for codes, _ in found],
                               marks=[marks.tobytes() for _, marks in found])[[marks.any() for _, marks in found]]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(map(marked_lines, batch.pop("html")))
            yield batch.assign(content=[_content(_line_codes(lines), marks) for lines, marks in found],
                               lines=[[x for x, mark in zip(*page, strict=True) if mark != UNWANTED] for page in found])

    distinct = rows.select("host", "path", "html").mapInPandas(
        encode, "host string, path string, content long, codes binary, marks binary").groupBy("host", "content").agg(
        F.min(F.struct("path", "codes", "marks")).alias("first")).select("host", "content", "first.*")
    id_type = pages.schema[id_col].dataType.simpleString()
    texts = rows.select("id", "url", "host", "html").mapInPandas(
        read, f"id {id_type}, url string, host string, content long, lines array<string>")
    kept = F.zip_with("lines", "kept", lambda line, stays: F.when(stays, line))
    return texts.join(_kept_lines(distinct), ["host", "content"], "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), F.coalesce(F.array_join(kept, "\n"), F.lit("")).alias("text"),
        F.coalesce("n_shared_lines", F.lit(0)).alias("n_shared_lines"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = extract_main_text(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"), "n_shared_lines")
