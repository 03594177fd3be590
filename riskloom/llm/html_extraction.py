"""Extract articles from web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

A token is an element path or a text block, and its occurrence vector holds its count on each page of
a host. Tokens emitted by the same part of a template share a vector, so they form an equivalence class.
The template consists of the frequent classes that are ordered and nested. The remaining page content
fills the template's slots, and the slot with the most prose is the article.

Vectors are compared by an additive hash, which Spark aggregates as an ordinary sum. This uses all of
a host's pages without collecting them in a single task.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import Batches, Columns, map_batches, slice_batches
from riskloom.llm.documents import sanitize_text
from riskloom.llm.markup import Page
from riskloom.llm.salting import join_salted
from riskloom.llm.slots import (
    PageLayout,
    TokenOccurrence,
    Template,
    TemplateToken,
    extract_main_text,
)
from riskloom.llm.url_filter import url_host
from riskloom.sources.scratch import materialize, working_tables


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.1
) -> DataFrame:
    """Infer each ``host``'s ``template``: its valid equivalence classes, each a token list in page order.

    A class is frequent if it occurs on at least ``min_pages`` pages and ``min_share`` of the host's
    pages, so a template has at most ``1 / min_share`` times the tokens of an average page. A text block
    is part of the template only if its slot is in the same class. A passage quoted by many articles is
    therefore treated as content.
    """

    def extract_occurrences(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "html"):
            per_page = [
                PageLayout(Page(source)).sightings()
                for source in batch["html"].to_pylist()
            ]
            page_keys = batch.select(["host", "page"]).take(
                np.repeat(range(len(batch)), list(map(len, per_page)))
            )
            yield *page_keys.columns, *np.array(
                [occurrence for page in per_page for occurrence in page], np.int64
            ).T

    host_pages = pages.select(
        url_host(F.col("url")).alias("host"), sanitize_text("html")
    )
    host_pages = host_pages.filter("host != '' AND html != ''").withColumn(
        "page", F.xxhash64("html")
    )
    schema = "host string, page long, " + ", ".join(
        f"{name} long" for name in TokenOccurrence._fields
    )
    occurrences = map_batches(host_pages, extract_occurrences, schema)
    tokens = occurrences.groupBy("host", "token").agg(
        F.sum(F.xxhash64("page", "count").cast("decimal(20, 0)")).alias("vector"),
        F.count("*").alias("support"),
        *(F.min(name).alias(name) for name in ("slot", "parent")),
        *(F.sum(name).alias(name) for name in ("place", "count", "prose")),
    )

    with working_tables(pages.sparkSession) as store:
        candidates = store(tokens.filter(F.col("support") >= min_pages))
        page_counts = candidates.filter("token = parent").selectExpr(
            "host", "support AS pages"
        )
        frequent_tokens = candidates.join(page_counts, "host").filter(
            F.col("support") >= min_share * F.col("pages")
        )
        return materialize(_nest_classes(frequent_tokens))


def _nest_classes(tokens: DataFrame) -> DataFrame:
    slot_window = Window.partitionBy("host", "slot", "vector")
    is_slot = F.col("token") == F.col("slot")
    template_prose = F.sum(F.when(is_slot, 0).otherwise(F.col("prose"))).over(
        slot_window
    )
    nested_tokens = tokens.withColumns(
        {
            "nests": F.bool_or(is_slot).over(slot_window),
            "variable": F.when(
                is_slot, (F.col("prose") - template_prose) / F.col("count")
            ).otherwise(0.0),
            "constant": F.when(is_slot, template_prose / F.col("count")).otherwise(0.0),
            "repeats": F.col("count") > F.col("support"),
        }
    ).filter("nests")
    # Class members occur on the same pages, so sorting by summed position gives their page order.
    members = F.sort_array(F.collect_list(F.struct("place", *TemplateToken._fields)))
    classes = nested_tokens.groupBy("host", "vector").agg(members.alias("members"))
    return classes.groupBy("host").agg(
        F.sort_array(F.collect_list("members")).alias("template")
    )


def _sort_parents_first(classes: list[list[dict]]) -> Template:
    """Topologically sort a stored template so that each class comes after its parent."""
    children_by_parent: dict[int | None, list] = {}
    for raw_members in classes:
        members = [
            TemplateToken(*(member[name] for name in TemplateToken._fields))
            for member in raw_members
        ]
        first = members[0]
        children_by_parent.setdefault(
            None if first.parent == first.token else first.parent, []
        ).append(members)
    ordered = children_by_parent.pop(None, [])
    for members in ordered:
        for member in members:
            ordered.extend(children_by_parent.pop(member.token, []))
    return ordered


def extract_articles(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its ``html``, one block per line.

    Character references are decoded and whitespace within a block is collapsed to one space. Template
    text is removed, as are slots that the markup labels as menus, ads, comments and similar boilerplate.
    By default, ``templates`` are inferred from ``pages``.

    Null or empty HTML, or a page without an article, gives an empty text. A page without a URL or on a
    host with too few pages has no template, so the slot is chosen from its own text, with ties going to
    the first slot. If all of a host's pages duplicate one article, that article is kept. Every row is
    extracted in full, including duplicates. Ids are only passed through, other columns are ignored, and
    empty input gives an empty result.
    """
    templates = infer_templates(pages) if templates is None else templates

    def extract_texts(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "html"):
            hosts, sources = batch["host"].to_pylist(), batch["html"].to_pylist()
            raw_by_host = dict(zip(hosts, batch["template"]))
            host_templates = {
                host: _sort_parents_first(classes.as_py() or [])
                for host, classes in raw_by_host.items()
            }
            texts = [
                extract_main_text(Page(source), host_templates[host])
                for host, source in zip(hosts, sources)
            ]
            yield batch["page_id"], batch["url"], texts

    host = url_host(F.make_valid_utf8("url")).alias("host")
    host_pages = pages.select(
        F.col("page_id").cast("long"), "url", host, sanitize_text("html")
    )
    with_templates = join_salted(host_pages, templates, "host", ["page_id", "url"])
    return map_batches(
        with_templates, extract_texts, "page_id long, url string, text string"
    )
