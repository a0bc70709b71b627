"""Extract the main text of web pages by voting on content paths per host.

Pages from the same host share templates, so voting corrects per-page errors: scored in isolation, a
page with a short article and a long discussion would yield the discussion.

1. Score each page's containers and split one vote among the paths of the top candidates.
2. Aggregate the votes by host and path, and keep each host's highest-support paths.
3. Parse each page again and extract the text under the first of those paths that it contains.

Votes are partially aggregated before every shuffle, so skew (such as one host with a third of all
pages) does not cause straggler tasks.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    first,
    inline,
    lower,
    regexp_extract,
    row_number,
    sort_array,
    struct,
)

from rxtrends.llm.html_outline import parse_outline
from rxtrends.llm.texts import map_shards, sanitize_text
from rxtrends.session import broadcast_if_small

PATHS_PER_HOST = 8
MIN_SUPPORT = 0.5

_CANDIDATES_PER_PAGE = 3
# Smooth each path's support with this many zero votes, so a single page cannot form a consensus.
_PRIOR_VOTE_COUNT = 2
_VOTES_TYPE = "array<struct<path_id: bigint, text_hash: bigint, share: double>>"
_VOTES_ARROW_TYPE = pa.list_(
    pa.struct(
        [("path_id", pa.int64()), ("text_hash", pa.int64()), ("share", pa.float64())]
    )
)
_MAIN_TEXT_ARROW_TYPE = pa.struct([("text", pa.string()), ("path", pa.string())])


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without ``www.``, or ``""`` if it has no host."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]{1,253})"
    return regexp_extract(lower(sanitize_text(url)), pattern, 1)


def _compute_path_votes(html: str) -> list[tuple[int, int, float]]:
    outline = parse_outline(html)
    candidates = outline.best_containers(_CANDIDATES_PER_PAGE)
    total_score = sum(candidate.score for candidate in candidates)
    return [
        (
            c.path_id,
            xxhash.xxh64_intdigest(outline.text_of(c).encode()) >> 1,
            c.score / total_score,
        )
        for c in candidates
    ]


def _extract_page_text(html: str, path_ids: list[int] | None) -> tuple[str, str | None]:
    outline = parse_outline(html)
    fallback_path_ids = [container.path_id for container in outline.best_containers(1)]
    for path_id in (path_ids or []) + fallback_path_ids:
        if matches := [
            c for c in outline.containers if c.path_id == path_id and c.may_win
        ]:
            return (
                " ".join(filter(None, map(outline.text_of, matches))),
                matches[0].path,
            )
    return "", None


def select_content_paths(
    pages: DataFrame,
    paths_per_host: int = PATHS_PER_HOST,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Return ``(host, path_ids)`` with each host's content paths in descending order of support.

    A path's support is its mean vote share over the pages where it is a candidate, so rare
    templates still get a content path. Duplicate texts vote once, with their share divided by the
    duplicate count, so a notice repeated on every page is not selected regardless of its length. A
    path needs at least ``min_support`` times the support of its host's top path. Ties are broken by
    the smaller path id. Pages without a host are excluded.
    """

    def compute_votes(htmls: pa.Array) -> pa.Array:
        return pa.array(map(_compute_path_votes, htmls.to_pylist()), _VOTES_ARROW_TYPE)

    # Cast to decimal so the sum does not depend on aggregation order.
    share = (F.max("share") / count("*")).cast("decimal(13, 12)")
    support = F.sum("share").cast("double") / (F.sum("pages") + _PRIOR_VOTE_COUNT)
    rank_window = Window.partitionBy("host").orderBy(desc("support"), "path_id")
    ranked_paths = sort_array(collect_list(struct("place", "path_id")))
    return (
        pages.select(extract_host("url").alias("host"), "html")
        .where(col("host") != "")
        .select("host", inline(map_shards("html", compute_votes, _VOTES_TYPE)))
        .groupBy("host", "path_id", "text_hash")
        .agg(share.alias("share"), count("*").alias("pages"))
        .groupBy("host", "path_id")
        .agg(support.alias("support"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= paths_per_host)
        .withColumn("best", first("support").over(rank_window))
        .where(col("support") >= min_support * col("best"))
        .groupBy("host")
        .agg(ranked_paths["path_id"].alias("path_ids"))
    )


def extract_main_text(
    pages: DataFrame, content_paths: DataFrame | None = None
) -> DataFrame:
    """Add or replace the main ``text`` and its ``path`` for every row of ``pages(url, html)``.

    The text consists of the container's blocks in document order, with character references
    decoded, whitespace collapsed, and menus, adverts, forms, comments and other boilerplate
    removed. A page with no host, or none of its host's paths, falls back to its own top-scoring
    container. Null, empty and boilerplate-only pages yield ``""``. Duplicate rows are preserved.

    ``content_paths`` defaults to :func:`select_content_paths` applied to ``pages``. It is broadcast
    if its row count is small enough; otherwise Spark shuffles the pages and splits skewed hosts.
    """

    @arrow_udf("struct<text: string, path: string>")
    def extract_text_udf(htmls: pa.Array, path_ids: pa.Array) -> pa.Array:
        pairs = zip(htmls, path_ids.to_pylist(), strict=True)
        return pa.array(
            (_extract_page_text(html.as_py(), ids) for html, ids in pairs),
            _MAIN_TEXT_ARROW_TYPE,
        )

    content_paths = broadcast_if_small(
        select_content_paths(pages) if content_paths is None else content_paths
    )
    keyed_df = (
        pages.drop("text", "path")
        .select(extract_host("url"), struct("*"))
        .toDF("host", "page")
    )
    extracted = extract_text_udf(sanitize_text("page.html"), "path_ids").alias("found")
    return (
        keyed_df.join(content_paths, "host", "left")
        .select("page", extracted)
        .select("page.*", "found.*")
    )
