"""Main text of web pages, from the place in the markup on which the pages of a host agree.

Every page scores its containers by the text they hold; each host's pages vote
on the path of tags and classes that leads there, with numbers in class names
made alike. All text at the winning path is read; text elsewhere is read as
well, unless most of the host's articles have it, as they have the site's name.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from rentlens.session import materialize
from rentlens.sources.tables import read_table

#: Comments, elements whose content is no text, tags, declarations, and a tag cut off at the end.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[!?][^>]*>|</?[a-z!?][^>]*\Z", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Elements that hold other elements and may be the place of the main text.
CONTAINERS = frozenset("html body main article section div td table tr ul ol dl form nav aside footer header figure blockquote dialog center".split())
#: Elements that stay within a line of text; all others end the block before them.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Elements, and words in class, id or role, that are not part of the main text.
OUTSIDE = frozenset("nav aside footer form dialog button".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr menu nav navbar navigation newsletter notice notices popup promo related reply replies "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe widget widgets".split())
#: Words that only say which one or what part; a name of these and words above means the same as the words above.
NEUTRAL_WORDS = frozenset(
    "area bar block bottom box buttons container footer form global icons inner item items left link links list main mobile outer panel "
    "post posts primary right secondary section site thread title top wrap wrapper".split())
#: What readers wrote may well be longer than the main text.
READERS_WORDS = frozenset("comment comments disqus reply replies respond".split())
#: Elements that are never outside, whatever their names say.
ALWAYS_READ = frozenset("html body main article".split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    Blocks of text are joined by line ends, with single spaces inside. All text
    outside menus, notices and the like is read, also where an article is split
    over several containers, but for what stands outside the main container on
    more than half of a host's articles: that is the site's own. Where a page
    lacks its host's agreed path, its own best container is read. Pages without
    text (or null html) have an empty text; pages without a host, or with null
    url, vote together.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    votes = materialize(pages.select(host.alias("host"), _vote("html").alias("vote")).select("host", "vote.*").filter("path <> ''"))
    agreed = (votes.groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
              .groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("agreed_path")))
    articles = votes.groupBy("host").agg(F.countDistinct("article").alias("articles"))
    common = (votes.select("host", "article", F.explode("elsewhere").alias("block")).groupBy("host", "block").agg(F.countDistinct("article").alias("held"))
              .join(articles, "host").filter("held > 1 AND 2 * held > articles").groupBy("host").agg(F.collect_list("block").alias("site_blocks")))
    # One short row per host: written, so that its size is known when pages are joined with it.
    hosts = materialize(agreed.join(common, "host", "left"))
    rows = pages.select("page_id", "url", "html", host.alias("host")).join(hosts, "host", "left")
    return rows.select("page_id", "url", _text_at("html", "agreed_path", "site_blocks").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """(path of the container, text) of every block outside menus, notices and the like, in page order.

    An element that looks like one of these but holds most of the page's text,
    links left aside, is a frame around the page and is read. Where all text
    is in elements that only their names mark, these are read too.
    """
    found, text, path, marks = [], [], [], []
    kinds: list[str] = []
    linked, prose = False, 0

    def end_block() -> None:
        nonlocal prose
        joined = " ".join("".join(text).split())
        if joined:
            found.append((tuple(path), joined, [mark for mark in marks if mark is not None], prose))
        text.clear()
        prose = 0

    at = 0
    for markup in _MARKUP.finditer(html):
        if at < markup.start():
            text.append(unescape(html[at:markup.start()]))
            prose += 0 if linked else len(text[-1].strip())
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            linked = not markup["end"] and "href" in markup["attributes"].lower()
        if not tag or tag in INLINE:
            continue
        end_block()
        if tag not in CONTAINERS and tag not in OUTSIDE or markup["attributes"].endswith("/"):
            continue
        if not markup["end"]:
            kind = _outside_kind(tag, markup["attributes"], path)
            path.append(_step(tag, markup["attributes"]))
            marks.append(len(kinds) if kind else None)
            kinds += [kind] if kind else []
        else:
            opened = [i for i, step in enumerate(path) if step.split(".")[0] == tag]
            if opened:
                del path[opened[-1]:], marks[opened[-1]:]
    text.append(unescape(html[at:]))
    prose += 0 if linked else len(text[-1].strip())
    end_block()

    held = [0] * len(kinds)
    for *_, inside, chars in found:
        for mark in inside:
            held[mark] += chars
    half = sum(chars for *_, chars in found) / 2
    frames = {mark for mark, kind in enumerate(kinds) if held[mark] > half and kind != "readers"}
    read = [(place, joined) for place, joined, inside, _ in found if frames.issuperset(inside)]
    return read or [(place, joined) for place, joined, inside, _ in found if all(mark in frames or kinds[mark] != "tag" for mark in inside)]


def best_path(found: list[tuple[tuple[str, ...], str]]) -> tuple[str, ...]:
    """The container with most text: what it holds itself, and half of what its children hold."""
    scores: dict[tuple[str, ...], float] = {}
    for path, text in found:
        scores[path] = scores.get(path, 0) + len(text)
        if path:
            scores[path[:-1]] = scores.get(path[:-1], 0) + len(text) / 2
    return max(scores, key=lambda path: (scores[path], -len(path), path), default=())


def text_at(html: str | None, agreed: str | None, site_blocks: Collection[int] = ()) -> str:
    """The page's text at the agreed path, and elsewhere what isn't one of ``site_blocks``, by their hashes."""
    found = blocks(html or "")
    path = tuple((agreed or "").split("/"))
    if not any(place[:len(path)] == path for place, _ in found):
        path = best_path(found)
    return "\n".join(text for place, text in found if place[:len(path)] == path or _hash(text) not in site_blocks)


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


def _names(attributes: str) -> list[str]:
    return [name for groups in _NAMES.findall(attributes) for name in "".join(groups).lower().split()]


def _outside_kind(tag: str, attributes: str, path: list[str]) -> str:
    """What marks an element as outside the main text: "tag", "name", or "readers" for their comments; empty if nothing does."""
    if tag in ALWAYS_READ:
        return ""
    for name in _names(attributes):
        words = set(re.split(r"[-_]+", name)) - {""}
        if words & OUTSIDE_WORDS and words <= OUTSIDE_WORDS | NEUTRAL_WORDS:
            return "readers" if words & READERS_WORDS else "name"
    in_article = any(step.split(".")[0] in ("article", "main") for step in path)
    return "tag" if tag in OUTSIDE or tag == "header" and not in_article else ""


def _step(tag: str, attributes: str) -> str:
    """A tag with its class and id names, numbers in them made alike."""
    return ".".join([tag, *sorted(re.sub(r"\d+", "0", name).replace("/", "").replace(".", "") for name in _names(attributes))])


_VOTE = T.StructType([T.StructField("path", T.StringType()), T.StructField("article", T.LongType()), T.StructField("elsewhere", T.ArrayType(T.LongType()))])


@F.pandas_udf(_VOTE)
def _vote(pages: pd.Series) -> pd.DataFrame:
    """A page's best container, a hash of the text there, and hashes of the blocks elsewhere."""
    votes = []
    for html in pages:
        found = blocks(html or "")
        path = best_path(found)
        inside = "\n".join(text for place, text in found if place[:len(path)] == path)
        votes.append(("/".join(path), _hash(inside), list({_hash(text) for place, text in found if place[:len(path)] != path})))
    return pd.DataFrame(votes, columns=_VOTE.names)


@F.pandas_udf(T.StringType())
def _text_at(pages: pd.Series, paths: pd.Series, site_blocks: pd.Series) -> pd.Series:
    known = [() if blocks is None else set(blocks) for blocks in site_blocks]
    return pd.Series([text_at(*row) for row in zip(pages, paths, known)], dtype="object")
