"""Main text extraction from web pages by removing boilerplate shared across a host's pages.

The first pass hashes each block's subtree, and Spark counts the hashes per host. The second pass
removes the recurring subtrees. Ads and comments vary between pages, and small hosts have too few
pages to detect templates, so elements that the markup identifies as boilerplate are also removed.
Parsing twice is cheaper than persisting or shuffling the parsed pages.

A host's common templates are joined to its pages as a single array. Rare templates, which are
unbounded on a large host, are matched to page hashes with a salted join, so each page receives
only the ones it contains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
    xxhash64,
)

from counterweight.llm.arrays import (
    slice_by_bytes,
    batched_arrow_udf,
    make_struct_array,
)
from counterweight.llm.frames import LookupTable, sanitize_text
from counterweight.llm.html_tree import PROSE_TAGS, Element, ParsedPage, fingerprint
from counterweight.workspace import stage

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
# Templates on a smaller fraction of a host's pages are joined instead of collected into its array,
# with the same result. This caps the array at the host's mean subtrees per page / this fraction.
LISTED_TEMPLATE_FRACTION = 0.01


@dataclass(frozen=True)
class TemplateRules:
    """Per-host page thresholds for template detection. Pages with the same article count once."""

    # Independent of host size, to catch section-specific menus and rotating ads.
    min_pages: int = 3
    # Stricter thresholds apply to possible prose quoted by several articles: paragraph-like tags,
    # anything marked up as part of an article, and elements holding most of a page's text.
    min_prose_pages: int = 6
    min_prose_share: float = 0.7


def extract_main_text(
    pages: DataFrame,
    rules: TemplateRules = TemplateRules(),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return ``id_col``, ``url_col``, ``text``, ``n_chars`` and ``n_templates`` removed per row.

    The text consists of the article's blocks in document order, with character references decoded
    and whitespace collapsed to single spaces. It is empty for null, empty or boilerplate-only
    pages. Malformed HTML is parsed on a best-effort basis, with no length or depth limit. A page
    whose URL is null or lacks a host has no templates. Duplicate rows and null ids are allowed,
    empty input produces empty output, and other columns are ignored.
    """
    keyed_pages = pages.select(
        col(id_col).alias("id"),
        col(url_col).alias("url"),
        _extract_host(url_col).alias("host"),
        sanitize_text(html_col).alias("html"),
    ).withColumn("page", xxhash64("host", "html"))
    extract_udf = arrow_udf(_extract_text_batches, "text string, n_templates long")
    extracted = extract_udf("html", "common", "rare", "site_wide")
    return (
        _with_templates(keyed_pages, rules)
        .select("id", "url", extracted.alias("found"))
        .select(
            col("id").alias(id_col),
            col("url").alias(url_col),
            "found.text",
            length("found.text").cast("long").alias("n_chars"),
            "found.n_templates",
        )
    )


def find_host_templates(outlines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each recurring ``subtree`` per ``host``, with the ``share`` of pages containing it.

    Templates flagged ``is_site_wide`` are also removed from prose.
    """
    articles = stage(
        outlines.groupBy("host", "article").agg(F.min("subtrees").alias("subtrees")),
        "article-outlines",
    )
    host_sizes = articles.groupBy("host").agg(count("*").alias("n_pages"))
    n, n_pages = col("n"), col("n_pages")
    subtree_counts = (
        articles.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(count("*").alias("n"))
        .filter(n >= rules.min_pages)
    )
    is_site_wide = (n >= rules.min_prose_pages) & (n / n_pages >= rules.min_prose_share)
    return (
        LookupTable(host_sizes.filter(n_pages >= rules.min_pages), ["host"])
        .onto(subtree_counts, ["subtree"])
        .select(
            "host",
            "subtree",
            (n / n_pages).alias("share"),
            is_site_wide.alias("is_site_wide"),
        )
    )


def _with_templates(pages: DataFrame, rules: TemplateRules) -> DataFrame:
    """Add the host's ``common`` and ``site_wide`` templates and the page's ``rare`` templates."""
    outline = batched_arrow_udf(_outline, "article long, subtrees array<long>")("html")
    outlines = stage(
        pages.filter("host IS NOT NULL")
        .select("host", "page", outline.alias("outline"))
        .select("host", "page", "outline.*"),
        "page-outlines",
    )
    templates = stage(find_host_templates(outlines, rules), "templates")
    is_common = col("is_site_wide") | (col("share") >= LISTED_TEMPLATE_FRACTION)
    host_templates = (
        templates.filter(is_common)
        .groupBy("host")
        .agg(
            collect_list("subtree").alias("common"),
            collect_list(when(col("is_site_wide"), col("subtree"))).alias("site_wide"),
        )
    )
    subtrees = outlines.select("host", "page", explode("subtrees").alias("subtree"))
    page_templates = (
        LookupTable(
            templates.filter(~is_common).select("host", "subtree"), ["host", "subtree"]
        )
        .onto(subtrees, ["page"], "left_semi")
        .groupBy("page")
        .agg(collect_set("subtree").alias("rare"))
    )
    pages = LookupTable(page_templates, ["page"]).onto(pages, ["id", "url"], "left")
    return LookupTable(host_templates, ["host"]).onto(pages, ["id", "url"], "left")


def _extract_host(url_col: str) -> Column:
    return nullif(regexp_extract(lower(url_col), HOST_PATTERN, 1), lit(""))


def _outline(markups: pa.Array) -> pa.Array:
    articles, subtrees = [], []
    for page in map(ParsedPage, markups.to_pylist()):
        articles.append(fingerprint(page.article()))
        subtrees.append(sorted({block.fingerprint for block in page.blocks}))
    return make_struct_array(
        article=pa.array(articles), subtrees=pa.array(subtrees, pa.list_(pa.int64()))
    )


def _extract_text_batches(
    batches: Iterator[tuple[pa.Array, ...]],
) -> Iterator[pa.Array]:
    for columns in batches:
        for row_slice in slice_by_bytes(columns[0]):
            texts, counts = zip(
                *map(_extract_main_text, *(column[row_slice] for column in columns))
            )
            yield make_struct_array(text=pa.array(texts), n_templates=pa.array(counts))


def _as_set(hashes: pa.ListScalar) -> set[int]:
    return set(hashes.values.to_numpy().tolist()) if hashes.is_valid else set()


def _extract_main_text(
    markup: pa.StringScalar, *templates: pa.ListScalar
) -> tuple[str, int]:
    page, removed = ParsedPage(markup.as_py()), set()
    common, rare, site_wide = map(_as_set, templates)

    def is_template(element: Element) -> bool:
        if element.fingerprint in common or element.fingerprint in rare:
            is_prose = (
                element.in_article
                or element.tag in PROSE_TAGS
                or page.is_dominant(element)
            )
            if not is_prose or element.fingerprint in site_wide:
                removed.add(element)
        return element in removed

    return page.article(is_template), len(removed)
