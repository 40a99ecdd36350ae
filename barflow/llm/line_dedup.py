"""Remove boilerplate lines that repeat across a site's pages, using only built-in DataFrame functions.

Aggregations and joins operate on line hashes. The texts are shuffled once, by document rather than by
host, so large hosts and frequent lines do not cause partition skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_min,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    log,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from barflow.cluster import materialize
from barflow.functions.nested import let
from barflow.llm.rows import row_key, unique_column_name
from barflow.operators.skew import balanced_join

BOILERPLATE_RATIO = 0.01
MIN_PAGES = 3

_SPACES = " \t\r"


def remove_boilerplate_lines(
    documents: DataFrame,
    host: str | Column,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    count_as: str = "n_removed_lines",
    page: Column | None = None,
) -> DataFrame:
    """Remove from each `text` the lines that appear on more than `ratio` of its host's pages, and count them.

    A line must also appear on at least `min_pages` pages, since any line exceeds the ratio on a tiny site. Exact
    duplicates count as one page, so a heavily duplicated article is not mistaken for boilerplate. If `page` is
    given (e.g. `weighted_line_minhash`), rows with the same value count as one page. Lines are split on line feeds
    and compared after trimming spaces, tabs and carriage returns.

    All rows and other columns are preserved, except that an existing `count_as` column is overwritten. Blank lines
    are kept, a null text stays null, and a blank text is not counted as a page. A text that is entirely boilerplate
    becomes empty. Rows with a null host are treated as one site. Empty input gives empty output.
    """
    host = col(host) if isinstance(host, str) else host
    key = row_key(host, "text")
    lines = materialize(
        _hash_lines(documents, key, host, xxhash64("text") if page is None else page)
    )
    boilerplate = materialize(_find_boilerplate_lines(lines, ratio, min_pages))

    key_col = unique_column_name(documents, "row_key")
    removed_col = unique_column_name(documents, "removed")
    matched_lines = balanced_join(
        lines.select("key", "number", "line"), boilerplate, ["line"], "left_semi"
    )
    removed_per_document = matched_lines.groupBy(col("key").alias(key_col)).agg(
        collect_set("number").alias(removed_col)
    )
    joined = documents.join(removed_per_document, key == col(key_col), "left")

    def rebuild_text(all_lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(all_lines) - 1), removed_col
        )
        return array_join(transform(retained_indices, lambda i: all_lines[i]), "\n")

    text = when(col(removed_col).isNull(), col("text")).otherwise(
        let(split("text", "\n"), rebuild_text)
    )
    n_removed = coalesce(array_size(removed_col), lit(0)).cast("long")
    return joined.withColumns({"text": text, count_as: n_removed}).drop(
        key_col, removed_col
    )


def weighted_line_minhash(text: str | Column) -> Column:
    """Compute a weighted MinHash of a text's lines, with each line weighted by its length.

    Two texts collide with probability equal to the length-weighted Jaccard similarity of their lines. Revisions
    of an article therefore almost always collide, while pages that share only a menu or a footer rarely do.
    """

    def compute_weighted_hash(line: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(line), 11) + 1) / float(2**53)
        return try_divide(-log(uniform), length(btrim(line, lit(_SPACES))))

    return xxhash64(array_min(transform(split(text, "\n"), compute_weighted_hash)))


def _hash_lines(
    documents: DataFrame, key: Column, host: Column, page: Column
) -> DataFrame:
    """Return one row per non-blank line. The hash includes the host, so identical lines on different sites differ."""
    pages = documents.select(
        key.alias("key"), xxhash64(host).alias("site"), page.alias("page"), "text"
    )
    lines = pages.select(
        "key", "site", "page", posexplode(split("text", "\n")).alias("number", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(_SPACES))).filter(
        col("line") != ""
    )
    return trimmed.withColumn("line", xxhash64("site", "line"))


def _find_boilerplate_lines(
    lines: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    site_sizes = lines.groupBy("site").agg(count_distinct("page").alias("site_pages"))
    line_counts = lines.groupBy("site", "line").agg(
        count_distinct("page").alias("line_pages")
    )
    repeated_lines = materialize(line_counts.filter(col("line_pages") >= min_pages))
    line_stats = balanced_join(repeated_lines, site_sizes, ["site"])
    return line_stats.filter(col("line_pages") / col("site_pages") > ratio).select(
        "line"
    )
