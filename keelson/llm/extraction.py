"""Main text of web pages, by a recurrent labeller trained on page layouts.

Raw pages carry no labels.  The labeller learns from layouts made up around the
text of sampled pages: articles in the containers that sites commonly use,
between and around menus, adverts, notices, forms, side columns and comments,
whose places and names are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.block_labeller import BlockLabeller, Encoded
from keelson.llm.page_blocks import Block, page_blocks
from keelson.llm.tables import read_table

#: Pages whose text fills the layouts, lowest hash of page_id first.
SAMPLED_PAGES = 300
LAYOUTS = 1500

#: Containers of articles and of everything else, as tag and class words.
ARTICLE = ["article", "article.post", "main", "main.content", "div.content", "div.post.body", "div.entry.content",
           "div.article.body", "section.story", "div.main.text", "div.post", "div.article", "td.content", "div.page.body"]
OTHER = {
    "menu": ["nav", "nav.menu", "ul.nav", "div.menu", "div.navbar", "div.breadcrumb", "ul.menu", "div.nav.links"],
    "header": ["header", "header.site", "div.header", "div.masthead", "div.top.bar", "div.banner", "div.site.header"],
    "footer": ["footer", "div.footer", "footer.site", "div.copyright", "div.bottom", "div.legal"],
    "side": ["aside", "aside.sidebar", "div.sidebar", "div.widget", "div.related", "div.popular", "div.recommended",
             "section.related", "div.tags", "div.share", "div.social", "div.rail", "div.author.bio"],
    "advert": ["div.ad", "div.ads", "div.advert", "div.sponsored", "div.promo", "div.advertisement", "aside.ad", "section.promo"],
    "notice": ["div.cookie", "div.notice", "div.consent", "div.gdpr", "div.popup", "div.modal", "div.newsletter",
               "div.subscribe", "div.alert", "div.cookie.banner", "section.notice", "p.notice"],
    "form": ["form", "form.search", "form.login", "form.signup", "div.search", "form.contact"],
    "comments": ["div.comments", "section.comments", "div.comment", "ul.comment.list", "ol.comments", "div.discussion",
                 "div.responses", "div.replies", "section.discussion", "div.disqus"],
}
WRAPPERS = ["div", "div.wrapper", "div.container", "div.row", "div.col", "div.inner", "section", "div.page", "div.main"]


def _words(name: str) -> tuple[str, ...]:
    tag, *classes = name.split(".")
    return (tag, *("." + c for c in classes))


def _leaf(kind: str, rng: np.random.Generator) -> str:
    if kind in ("menu", "side", "footer", "header") and rng.random() < 0.6:
        return "li"
    if kind == "comments" and rng.random() < 0.3:
        return "li"
    return "p" if rng.random() < 0.6 else ""


def made_up_page(texts: list[str], rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """Blocks of one layout and their labels (1: article)."""
    pick = lambda options: options[int(rng.integers(len(options)))]
    outer = ("html", "body") + tuple(w for _ in range(int(rng.integers(0, 3))) for w in _words(pick(WRAPPERS)))
    blocks: list[Block] = []
    labels: list[int] = []

    def other(kind: str, base: tuple[str, ...]) -> None:
        path = base + _words(pick(OTHER[kind]))
        if rng.random() < 0.3:
            path += _words(pick(WRAPPERS))
        if rng.random() < 0.15:
            path += ("h3",)
        links = kind in ("menu", "side") or kind in ("header", "footer") and rng.random() < 0.5
        count = 1 if kind in ("advert", "notice") and rng.random() < 0.7 else int(rng.integers(1, 8))
        for _ in range(count):
            text = pick(texts)
            if links or rng.random() < 0.3:
                text = " ".join(text.split()[:int(rng.integers(1, 6))])
            leaf = _leaf(kind, rng)
            blocks.append(Block(path + ((leaf,) if leaf else ()), text, float(links)))
            labels.append(0)

    for kind in ("notice", "header", "menu", "advert", "form", "side"):
        if rng.random() < 0.5:
            other(kind, outer)
    article = outer + _words(pick(ARTICLE))
    if rng.random() < 0.2:
        article += _words(pick(ARTICLE))
    within = ("advert", "side", "notice", "form", "menu")
    if rng.random() < 0.8:
        head = article + (("header",) if rng.random() < 0.15 else ()) + (pick(["h1", "h1", "h2"]),)
        blocks.append(Block(head, pick(texts)[:int(rng.integers(10, 80))], 0.0))
        labels.append(1)
    for _ in range(int(rng.choice([1, 2, 3, 5, 8, 13, 21]))):
        leaf = pick(["p"] * 12 + ["", "li", "blockquote", "h2", "h3", "pre", "td", "div"])
        text = pick(texts)
        if leaf in ("h2", "h3") or rng.random() < 0.15:
            text = " ".join(text.split()[:int(rng.integers(1, 9))])
        path = article + {"li": ("ul", "li"), "td": ("table", "tr", "td"), "": ()}.get(leaf, (leaf,))
        blocks.append(Block(path, text, float(rng.random() < 0.04)))
        labels.append(1)
        if rng.random() < 0.05:
            other(pick(within), article)
    if rng.random() < 0.2:
        other("comments", article)
    for kind in ("side", "comments", "advert", "form", "notice", "menu", "footer"):
        if rng.random() < 0.5:
            other(kind, outer)
    return blocks, np.array(labels, dtype=np.float64)


def train_labeller(pages: list[str], layouts: int = LAYOUTS, seed: int = 9) -> BlockLabeller:
    """A labeller for layouts filled with the blocks of pages; without any text they hold one word."""
    texts = [b.text[:400] for page in pages for b in page_blocks(page)] or ["text"]
    rng = np.random.default_rng(seed)
    made = [made_up_page(texts, rng) for _ in range(layouts)]
    labeller = BlockLabeller()
    labeller.fit([Encoded(blocks) for blocks, _ in made], [labels for _, labels in made])
    return labeller


def extract_texts(pages: list[str], labeller: BlockLabeller, paths: dict | None = None) -> list[str]:
    """The article's blocks of each page, joined by single spaces; empty if none."""
    blocks = [page_blocks(page) for page in pages]
    order = [i for i in sorted(range(len(pages)), key=lambda i: len(blocks[i])) if blocks[i]]
    texts = [""] * len(pages)
    at = 0
    while at < len(order):
        # Pages of like length run together; the table of a batch stays small.
        size = max(1, min(256, 20_000 // len(blocks[order[min(at + 255, len(order) - 1)]])))
        batch = order[at:at + size]
        for i, p in zip(batch, labeller.predict([Encoded(blocks[i], paths) for i in batch])):
            texts[i] = " ".join(b.text for b, keep in zip(blocks[i], p >= 0.5) if keep)
        at += size
    return texts


def extract_pages(pages: DataFrame, sampled: int = SAMPLED_PAGES, layouts: int = LAYOUTS) -> DataFrame:
    """page_id, url, text and n_chars for every row of pages.

    A null or empty page gives an empty text, and so does one without an
    article.  Repeated rows are extracted each; an empty table gives no rows.
    """
    picked = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sampled)
    sample = (pages.where("html is not null").join(F.broadcast(picked.distinct()), "page_id")
              .select("html").limit(sampled).collect())
    model = pages.sparkSession.sparkContext.broadcast(train_labeller([r["html"] for r in sample], layouts).w)

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series(extract_texts(html.tolist(), BlockLabeller(model.value)), dtype=object)

    return (pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract_pages(read_table(spark, folder, "pages"))
