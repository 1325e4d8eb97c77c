"""Removal of boilerplate lines repeated across a site's pages, in pure Spark SQL."""

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurecast.functions.sql import quoted
from featurecast.llm.batches import sanitize_text
from featurecast.operators.lookup import lookup_join
from featurecast.runtime.scratch import materialize

# Inline HTML tags, which do not introduce a line break.
INLINE_TAGS = "a|abbr|b|cite|code|em|font|i|mark|q|s|small|span|strong|sub|sup|time|u"

# HTML 4 and XML named entities, mapped to their code points.
ENTITIES = {**name2codepoint, "apos": ord("'")}
ENTITY = r"^&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[0-9a-zA-Z]{2,8});"

LINE_HASH = r"xxhash64(btrim(line, ' \t\r'))"


def extract_host(url: str) -> Column:
    """Extract the lowercase host from a URL column, without user or port. Empty if not found."""
    return F.lower(
        F.regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/?#:\s]*)", 1)
    )


def html_to_text(html: str) -> Column:
    """Extract the text from an HTML column, one line per block. See also ``decode_entities``."""
    hidden = r"script\b.*?(?:</script>|\z)|style\b.*?(?:</style>|\z)|!--.*?(?:-->|\z)"
    blocks = F.regexp_replace(
        html, rf"(?is)<(?:{hidden}|/?(?:{INLINE_TAGS})\b[^<>]*+>)", ""
    )
    return F.btrim(
        F.regexp_replace(blocks, r"<[^<>]*+>\s*+(?:<[^<>]*+>\s*+)*+", "\n"), F.lit("\n")
    )


def decode_entities(text: str) -> Column:
    """Decode named ``ENTITIES`` and numeric character references in a text column, in one pass.

    Unknown names and invalid code points are left unchanged.
    """
    map_entries = ", ".join(f"'{name}', {point}" for name, point in ENTITIES.items())
    point = f"""CASE WHEN name ILIKE '#x%' THEN int(conv(substring(name, 3), 16, 10))
        WHEN name LIKE '#%' THEN int(substring(name, 2))
        ELSE try_element_at(map({map_entries}), name) END"""
    character = "decode(unhex(lpad(hex(point), 8, '0')), 'UTF-32')"
    decoded = f"""if(point BETWEEN 1 AND {0xD7FF} OR point BETWEEN {0xE000} AND {0x10FFFF},
        {character} || substring(part, length(name) + 3), part)"""
    name = f"regexp_extract(part, '{ENTITY}', 1)"
    part = f"transform(array({name}), name -> transform(array({point}), point -> {decoded})[0])[0]"
    return F.expr(
        f"array_join(transform(split({quoted(text)}, '(?=&)'), part -> {part}), '')"
    )


def drop_boilerplate(
    pages: DataFrame,
    host: str = "host",
    ratio: float = 0.05,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove boilerplate lines from ``text``, keeping all columns. See ``split_boilerplate``."""
    split = split_boilerplate(pages, host, ratio, copies_count_once)
    return split.select(
        F.col("page").withField("text", split.text).alias("page")
    ).select("page.*")


def split_boilerplate(
    pages: DataFrame,
    host: str = "host",
    ratio: float = 0.05,
    copies_count_once: bool = False,
) -> DataFrame:
    """Return each row as a ``page`` struct with cleaned ``text``, ``n_lines`` and ``n_dropped``.

    A line is boilerplate if it appears on at least two of a host's pages and the fraction of pages
    containing it is strictly greater than ``ratio``, however few pages the host has. Lines are
    trimmed before comparison and counted once per page. Blank lines are always kept. Pages with a
    null or empty host are treated as one site.

    No rows are dropped: a null text stays null, and a page with only boilerplate becomes empty.
    Duplicate rows count as separate pages. With ``copies_count_once``, a host's pages that have the
    same lines count as one, so a heavily duplicated article is not mistaken for a template. Other
    columns are nested in ``page`` to avoid name collisions. An empty input returns no rows.
    """
    page_lines = pages.select(
        F.struct("*").alias("page"),
        sanitize_text(host).alias("site"),
        F.col("doc_id").alias("spread"),
        F.split(F.col("text").cast("string"), "\n").alias("lines"),
    )
    line_sets = page_lines.selectExpr(
        "site", f"array_distinct(transform(lines, line -> {LINE_HASH})) AS hashes"
    )
    line_sets = materialize(line_sets.distinct() if copies_count_once else line_sets)
    templates = materialize(_site_templates(line_sets, ratio))
    is_boilerplate = f"exists(array({LINE_HASH}), h -> array_contains(shelves[pmod(h, size(shelves))], h))"
    content_lines = f"filter(lines, line -> shelves IS NULL OR NOT {is_boilerplate})"
    return (
        lookup_join(page_lines, templates, "site", "spread")
        .selectExpr("page", "array_size(lines) AS n_lines", f"{content_lines} AS kept")
        .selectExpr(
            "page",
            r"array_join(kept, '\n') AS text",
            "bigint(coalesce(n_lines, 0)) AS n_lines",
            "bigint(coalesce(n_lines - array_size(kept), 0)) AS n_dropped",
        )
    )


def _site_templates(line_sets: DataFrame, ratio: float) -> DataFrame:
    """Collect each site's boilerplate line hashes into hash buckets (``shelves``) for fast lookup.

    Regardless of page count, a site has at most ``1 / ratio`` times as many boilerplate lines as
    its average page has lines. Counts are grouped by site and line, so no single task receives all
    of a large site.
    """
    page_counts = line_sets.groupBy("site").agg(F.count("*").alias("site_pages"))
    repeated_lines = (
        line_sets.selectExpr("site", "explode(hashes) AS line")
        .filter("line != xxhash64('')")
        .groupBy("site", "line")
        .agg(F.count("*").alias("n_pages"))
        .filter("n_pages > 1")
    )
    buckets = "transform(sequence(0, n - 1), shelf -> filter(hashes, h -> pmod(h, n) = shelf))"
    return (
        lookup_join(repeated_lines, page_counts, "site", "line")
        .filter(F.col("n_pages") / F.col("site_pages") > ratio)
        .groupBy("site")
        .agg(
            F.collect_list("line").alias("hashes"),
            F.ceil(F.sqrt(F.count("*"))).alias("n"),
        )
        .selectExpr("site", f"{buckets} AS shelves")
    )
