"""Extract the main text of web pages with site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree by element path. At each node, entropy measures how much
the pages vary in presentation (the sequence of child nodes) and in content (the text). Low-entropy
subtrees are the site's template and are removed from every page. Repeated headings and tables are kept
only inside the article, the subtree that contains most of the varying text.

Entropy cannot distinguish an article from other per-page content, such as reader comments or rotating
adverts, and gives no signal for a site with only one or two pages. Elements whose markup identifies them
as non-article content are therefore filtered out first.

Spark counts features per node and propagates importance up the tree with joins, so a host of any size
is distributed across all tasks, and every node is scored however few of the host's pages contain it.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    inline,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_intdigest

from barflow.cluster import materialize
from barflow.llm.page_tree import PARAGRAPH_TAGS, Block, Element, parse_page
from barflow.llm.rows import unique_column_name
from barflow.operators.skew import balanced_join

MIN_IMPORTANCE = 0.3
ATTENUATION = 0.9
# A subtree with at least this fraction of its pages' varying text counts as content, regardless of importance.
CONTENT_SHARE = 0.2
MAX_LINKED_SHARE = 0.7

# Tags, and keywords in class names, ids and roles, that mark an element as non-article content.
NOISE_TAGS = frozenset("nav aside footer form menu dialog search".split())
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice "
    "popup modal newsletter subscribe signup login nav navbar navigation menu breadcrumb breadcrumbs pagination "
    "sidebar widget related recommended share sharing social comment comments reply replies respond discussion "
    "footer copyright masthead contentinfo complementary".split()
)
# Respectively: generic layout words, prefixes of state or topic names, and keywords that mark the article.
LAYOUT_NAMES = frozenset(
    "area articles bar block body bottom box button buttons container content form group icons inner item items "
    "left links list main media outer panel posts primary right secondary section slot stories thread top unit "
    "wrap wrapper".split()
)
QUALIFYING_NAMES = frozenset("has with without no is tag category".split())
ARTICLE_NAMES = frozenset("article post entry story".split())
WRAPPER_TAGS = frozenset("div section form article main center table tr td".split())
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_NAME_WORDS = re.compile("[A-Z]?[a-z]{2,}|[A-Z][a-z]|[A-Z]{2,}(?![a-z])")
_DIGITS = re.compile("[0-9]+")
_ROOT = 0
_NODE = ["host", "node"]
_FEATURES = pa.list_(
    pa.struct(
        {
            "node": pa.int64(),
            "parent": pa.int64(),
            "is_style": pa.bool_(),
            "feature": pa.int64(),
            "n_chars": pa.int64(),
        }
    )
)


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Add a `text` column with the main text of each page's full `html`, as blocks separated by blank lines.

    All rows and other columns are preserved. An existing `text` column is replaced. Null or empty HTML
    yields empty text. Pages with identical text are counted once, so duplicate articles are not mistaken
    for template. A page whose `url` is null or has no host is filtered by its markup alone. Empty input
    returns an empty DataFrame.
    """
    key_col = unique_column_name(pages, "address")
    noisy_col = unique_column_name(pages, "noisy")
    templates = materialize(find_template_nodes(pages, min_importance)).toDF(
        key_col, noisy_col
    )

    @arrow_udf("string")
    def main_text_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for htmls, noisy_nodes in batches:
            texts = (
                _render_main_text(html.as_py() or "", set(nodes.as_py() or ()))
                for html, nodes in zip(htmls, noisy_nodes)
            )
            yield pa.array(texts, pa.string(), size=len(htmls))

    joined = pages.join(templates, _page_key() == col(key_col), "left")
    return joined.withColumn("text", main_text_udf("html", noisy_col)).drop(
        key_col, noisy_col
    )


def find_template_nodes(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Return the key (`address`) of each page with a template, and the `nodes` of its low-importance subtrees."""
    page_features = materialize(_extract_page_features(pages))
    features = page_features.select("host", "address", "page", inline("features"))
    nodes = _aggregate_subtrees(materialize(_aggregate_nodes(features)))
    low_importance = nodes.where(col("weighted") < min_importance * col("size")).select(
        *_NODE, "varying"
    )
    candidates = materialize(
        balanced_join(
            features.where("is_style").select(*_NODE, "address", "page"),
            low_importance,
            _NODE,
        )
    )

    # Compare a subtree only with the pages that contain it, so a small section's score is independent of site size.
    page_cols = ["host", "page"]
    blocks = features.where(~col("is_style")).join(
        candidates.select(*page_cols).distinct(), page_cols, "left_semi"
    )
    blocks = materialize(
        blocks.groupBy(*page_cols, "node", "feature").agg(
            F.max("n_chars").alias("n_chars")
        )
    )
    page_sizes = (
        balanced_join(blocks, nodes.select(*_NODE, "content"), _NODE)
        .groupBy(*page_cols)
        .agg(F.sum(col("content") * col("n_chars")).alias("around"))
    )
    subtrees = (
        candidates.drop("address")
        .distinct()
        .join(page_sizes, page_cols)
        .groupBy(*_NODE)
    )
    noisy_nodes = subtrees.agg(
        (F.max("varying") < CONTENT_SHARE * F.sum("around")).alias("is_noisy")
    ).where("is_noisy")
    return (
        balanced_join(candidates, noisy_nodes, _NODE)
        .groupBy("address")
        .agg(collect_set("node").alias("nodes"))
    )


def _page_key() -> Column:
    """Hash the host and HTML into a join key, which identical pages on the same host share."""
    return xxhash64(_extract_host("url"), "html")


def _extract_host(url: str) -> Column:
    return nullif(
        lower(
            regexp_extract(
                url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
            )
        ),
        lit(""),
    )


def _extract_page_features(pages: DataFrame) -> DataFrame:
    """Return one row per page that has a host, with a hash of its text and the features of its nodes."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                chunk = batch[start : start + 500]
                text_hashes, features = zip(
                    *(_parse_features(html or "") for html in chunk["html"].to_pylist())
                )
                yield pa.record_batch(
                    {
                        "host": chunk["host"],
                        "address": chunk["address"],
                        "page": pa.array(text_hashes),
                        "features": pa.array(features, _FEATURES),
                    }
                )

    schema = f"host string, address long, page long, features {from_arrow_type(_FEATURES).simpleString()}"
    keyed_pages = pages.select(
        _extract_host("url").alias("host"), _page_key().alias("address"), "html"
    )
    return keyed_pages.where(col("host").isNotNull()).mapInArrow(parse_batches, schema)


def _aggregate_nodes(features: DataFrame) -> DataFrame:
    """Return one row per host and node, with its presentation and content importance."""
    node_cols = ["host", "node", "parent"]
    n = col("n")
    counts = features.groupBy(*node_cols, "is_style", "feature").agg(
        count_distinct("page").alias("n"), F.max("n_chars").alias("n_chars")
    )

    def compute_importance(condition: Column, weight: Column) -> Column:
        """Return one minus the mean feature entropy across pages, with add-one smoothing for very small sites."""
        mean_entropy = try_divide(
            F.sum(when(condition, weight * log(n))), F.sum(when(condition, weight))
        )
        return 1 - mean_entropy / log(n_pages + 1)

    is_style = col("is_style")
    n_pages = F.sum(when(is_style, n))
    return counts.groupBy(*node_cols).agg(
        count_if(is_style).alias("n_styles"),
        compute_importance(is_style, n).alias("presentation"),
        coalesce(compute_importance(~is_style, n * col("n_chars")), lit(0.0)).alias(
            "content"
        ),
        F.sum(n * col("n_chars")).alias("n_chars"),
    )


def _aggregate_subtrees(nodes: DataFrame) -> DataFrame:
    """Compute each node's subtree totals: `size`, `varying` text, and `weighted` (importance times size).

    All three are linear in the children's totals, which allows pointer jumping: each iteration propagates a
    node's sums to an `ancestor` twice as far up as the last, so a tree of depth d takes about log2(d) iterations.
    On each jump, `weighted` is scaled by `kept` and increased by `added` per character of `size`.
    """
    parents = nodes.select(
        "host", col("parent").alias("node"), lit(True).alias("is_inner")
    ).distinct()
    # The more styles a node has, the more its presentation is weighted relative to its descendants.
    scale = when(col("is_inner"), F.pow(lit(ATTENUATION), "n_styles")).otherwise(1.0)
    offset = (1 - scale) * col("presentation")
    varying = col("content") * col("n_chars")
    node_stats = materialize(
        nodes.join(parents, _NODE, "left").select(
            *_NODE,
            "content",
            col("parent").alias("ancestor"),
            scale.alias("kept"),
            offset.alias("added"),
            col("n_chars").alias("size"),
            varying.alias("varying"),
            (offset * col("n_chars") + scale * varying).alias("weighted"),
        )
    )

    def join_ancestors(tree: DataFrame) -> DataFrame:
        ancestors = tree.select(
            "host",
            col("node").alias("ancestor"),
            struct("ancestor", "kept", "added").alias("up"),
        )
        matched = balanced_join(
            tree.where(col("ancestor").isNotNull()), ancestors, ["host", "ancestor"]
        )
        return matched.unionByName(
            tree.where(col("ancestor").isNull()), allowMissingColumns=True
        )

    scale = col("kept")
    offset = col("added")
    sum_cols = ("size", "varying", "weighted")
    jump_updates = {
        "ancestor": col("up.ancestor"),
        "kept": col("up.kept") * scale,
        "added": col("up.added") + col("up.kept") * offset,
    }
    initial_coefficients = {"kept": col("up.kept"), "added": col("up.added")}
    tree = materialize(
        join_ancestors(node_stats).withColumns(initial_coefficients).drop("up")
    )
    while not (active := tree.where(col("ancestor").isNotNull())).isEmpty():
        contributions = active.withColumn(
            "weighted", offset * col("size") + scale * col("weighted")
        )
        descendant_sums = contributions.groupBy(
            "host", col("ancestor").alias("node")
        ).agg(struct(*(F.sum(name).alias(name) for name in sum_cols)).alias("below"))
        totals = {
            name: col(name) + coalesce(col("below")[name], lit(0)) for name in sum_cols
        }
        joined = join_ancestors(tree).join(descendant_sums, _NODE, "left")
        tree = materialize(
            joined.withColumns(jump_updates | totals).drop("up", "below")
        )
    return tree


def _parse_features(html: str) -> tuple[int, list[tuple]]:
    """Return a hash of the page's text, and the presentation and content features of its nodes."""
    blocks, nodes = _read(html)
    styles, parents = defaultdict(set), {}
    for element, node in nodes.items():
        styles[node].update(
            nodes[child] for child in element.children if child in nodes
        )
        parents[node] = nodes.get(element.parent)
    features = [
        (node, parents[node], True, _hash_text(repr(sorted(style))), 0)
        for node, style in styles.items()
    ]
    for block in blocks:
        node = nodes[block.element]
        features.append(
            (node, parents[node], False, _hash_text(block.text), len(block.text))
        )
    return _hash_text("\n".join(block.text for block in blocks)), features


def _render_main_text(html: str, noisy_nodes: set[int]) -> str:
    blocks, nodes = _read(html)
    removed = set()
    for element, node in nodes.items():
        if node in noisy_nodes or element.parent in removed:
            removed.add(element)
    article_span = (
        _find_article_span(blocks, list(nodes), removed) if removed else range(0)
    )
    return "\n\n".join(
        block.text
        for i, block in enumerate(blocks)
        if i in article_span or block.element not in removed
    )


def _find_article_span(
    blocks: list[Block], elements: list[Element], removed: set[Element]
) -> range:
    """Return the index range from the first to the last article block that is non-template or inside a table.

    The article is the smallest subtree with most of the non-template text and a heading. If only the root
    qualifies, the heading is not required.
    """
    sizes, has_heading = Counter(), set()
    for block in blocks:
        sizes[block.element] += len(block.text) * (block.element not in removed)
    for element in reversed(elements[1:]):
        sizes[element.parent] += sizes[element]
        if element in has_heading or (element.tag in HEADINGS and sizes[element]):
            has_heading.add(element.parent)
    candidates = [
        element
        for element in reversed(elements[1:])
        if 2 * sizes[element] > sizes[elements[0]]
    ]
    if not candidates:
        return range(0)

    in_article = {
        next(
            (element for element in candidates if element in has_heading), candidates[0]
        )
    }
    in_table = set()
    for element in elements:
        if element.parent in in_article:
            in_article.add(element)
            if element.tag == "table" or element.parent in in_table:
                in_table.add(element)
    content_elements = (in_article - removed) | in_table
    indices = [i for i, block in enumerate(blocks) if block.element in content_elements]
    return range(indices[0], indices[-1] + 1)


def _read(html: str) -> tuple[list[Block], dict[Element, int]]:
    """Parse a page and return the blocks that pass the markup filters, and the node id of each remaining element."""
    elements, blocks = parse_page(html)
    wrappers = _find_article_wrappers(elements, blocks)
    nodes = {elements[0]: _ROOT}
    in_article = set()
    sibling_counts = Counter()
    for element in elements[1:]:
        if element.parent not in nodes or element.hidden:
            continue
        keywords = _extract_name_keywords(element.names) | {element.tag}
        is_title = "header" in keywords and _has_article_name(
            f"{element.names} {element.parent.names}"
        )
        if (
            element.parent in in_article
            or element.tag in ("article", "main")
            or is_title
        ):
            in_article.add(element)
        is_site_header = "header" in keywords and element not in in_article
        if (
            element.tag in NOISE_TAGS or keywords & NOISE_NAMES or is_site_header
        ) and element not in wrappers:
            continue
        # Sibling paragraphs share one node because their count varies. Other siblings are identified by position.
        label = f"{element.tag} {_DIGITS.sub('', element.names)}"
        sibling_counts[element.parent, label] += element.tag not in PARAGRAPH_TAGS
        nodes[element] = _hash_text(
            f"{nodes[element.parent]} {label} {sibling_counts[element.parent, label]}"
        )

    def is_menu(block: Block) -> bool:
        is_prose = block.element in in_article and (
            block.element.tag == "p" or block.element.tag in HEADINGS
        )
        return not is_prose and block.n_linked > MAX_LINKED_SHARE * len(block.text)

    content_blocks = [
        block for block in blocks if block.element in nodes and not is_menu(block)
    ]
    article_blocks = [block for block in content_blocks if block.element in in_article]
    is_mostly_article = 2 * sum(len(block.text) for block in article_blocks) > sum(
        len(block.text) for block in content_blocks
    )
    return article_blocks if is_mostly_article else content_blocks, nodes


def _find_article_wrappers(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Find the elements that wrap the article, which are never treated as noise regardless of their names."""
    sizes, has_title, has_article = Counter(), set(), set()
    for block in blocks:
        sizes[block.element] += len(block.text)
    title = min(
        (element for element in elements if element.tag in HEADINGS),
        key=attrgetter("tag"),
        default=None,
    )
    for element in reversed(elements[1:]):
        sizes[element.parent] += sizes[element]
        if element.tag == "h1" or element is title or element in has_title:
            has_title.add(element.parent)
        if (
            element.tag == "main"
            or (element.tag == "article" and element in has_title)
            or element in has_article
        ):
            has_article |= {element, element.parent}
    # Some frameworks wrap the whole page in a form.
    candidates = has_title | {element for element in elements if element.tag == "form"}
    has_most_text = {
        element for element in candidates if 2 * sizes[element] > sizes[elements[0]]
    }
    return {
        element
        for element in has_article | has_most_text
        if element.tag in WRAPPER_TAGS
    }


def _extract_name_keywords(names: str) -> set[str]:
    """Return the last non-layout word of each name: `comment-list` gives "comment", `related-work` gives "work"."""
    keywords = set()
    for name in names.split():
        words = [word.lower() for word in _NAME_WORDS.findall(name)]
        if words and words[0] not in QUALIFYING_NAMES:
            keywords.update([word for word in words if word not in LAYOUT_NAMES][-1:])
    return keywords


def _has_article_name(names: str) -> bool:
    return any(word.lower() in ARTICLE_NAMES for word in _NAME_WORDS.findall(names))


def _hash_text(text: str) -> int:
    return xxh64_intdigest(text.encode(errors="replace")) >> 1
