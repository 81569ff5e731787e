"""Boilerplate lines of web sites, told by how many of a host's pages hold them.

A menu entry or a notice is on most pages of its host, whatever its text. Lines on
more than a given share of the host's pages are dropped there; the same line stays
on hosts where it is rare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.tables import BROADCAST_ROWS, stored, without


def page_host(url: str) -> Column:
    """The host of a URL column without ``www.`` or ``m.``, in lower case."""
    return F.regexp_replace(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), r"^(?:www|m)\.", "")


def page_text(html: str) -> Column:
    """Visible text of an HTML column, one line for each block element."""
    text = F.regexp_replace(F.col(html), r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>|<!--.*?-->", " ")
    text = F.regexp_replace(text, r"(?i)</?(?:p|div|li|ul|ol|h[1-6]|br|tr|td|table|nav|article|title|head|body|footer|header|section)\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for name, sign in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(name), F.lit(sign))
    return text


def drop_site_lines(df: DataFrame, page: str, host: str, text: str, max_share: float = 0.3, min_pages: int = 3) -> DataFrame:
    """``df`` with the boilerplate lines taken out of ``text``, and ``n_lines`` and ``n_dropped``.

    A line is boilerplate on a host when it is on at least ``min_pages`` of its pages
    and on more than ``max_share`` of them. Lines are compared without white space at
    their ends; blank lines go. A NULL text stays NULL; pages without a host form one
    host. Rows that repeat a page's key and host count as one page, and lose the same lines.
    """
    df = without(df, *[c for c in ("n_lines", "n_dropped") if c != text])
    site = F.coalesce(F.col(host).cast("string"), F.lit(""))
    lines = F.filter(F.transform(F.split(F.col(text), "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\f\r"))), lambda x: x != "")
    hashes = F.transform(lines, lambda x: F.xxhash64(x))
    # Only line hashes are stored and shuffled; the texts are read again at the end.
    split = stored(df.select(site.alias("host"), F.col(page).alias("page"), hashes.alias("hashes")), "page-lines")

    held = split.select("host", "page", F.explode("hashes").alias("line")).distinct()
    pages = split.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    common = held.groupBy("host", "line").agg(F.count("*").alias("with_line")).where(f"with_line >= {min_pages}")
    common = stored(common.join(pages, "host").where(f"with_line > {max_share} * pages").select("host", "line"), "site-boilerplate")
    # A host has at most its mean number of lines a page, divided by max_share.
    drop = common.groupBy(F.col("host").alias("_site")).agg(F.collect_list("line").alias("_drop"))
    drop = F.broadcast(drop) if common.count() <= BROADCAST_ROWS else drop

    marked = df.select(F.struct("*").alias("row"), site.alias("_host"), lines.alias("lines")).join(drop, F.col("_host") == F.col("_site"), "left")
    kept = F.when(F.col("_drop").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda x: ~F.array_contains("_drop", F.xxhash64(x))))
    cleaned = marked.select("row", "lines", kept.alias("kept"))
    columns = [F.array_join("kept", "\n").alias(c) if c == text else F.col(f"row.`{c}`") for c in df.columns]
    n_lines = F.coalesce(F.array_size("lines"), F.lit(0))
    return cleaned.select(*columns, n_lines.alias("n_lines"), (n_lines - F.coalesce(F.array_size("kept"), F.lit(0))).alias("n_dropped"))
