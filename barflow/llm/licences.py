"""Detect the licence of each file in a set of repositories, from its own notices or the nearest ancestor licence file.

Candidate passages are compared with licence templates by the cosine similarity of their sparse TF-IDF vectors,
computed as a join on terms. Passages are deduplicated first, so each is scored once however many files contain it.
"""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    exists,
    explode,
    explode_outer,
    flatten,
    get,
    inline,
    least,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from barflow.cluster import materialize
from barflow.functions.nested import let
from barflow.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from barflow.operators.skew import balanced_join

MIN_SIMILARITY = 0.6
UNRECOGNISED = "NOASSERTION"

_LICENCE_FILE_PATTERN = (
    r"(?i)(^|/)(un)?(licen[cs]e|copying|copyright)([-_][\w.-]*|\.(txt|md|rst|lesser))?$"
)
# Prefilter: any licence notice contains at least one of these keywords.
_LICENCE_KEYWORD_PATTERN = r"(?i)licen[cs]|rights reserved|permission|redistribut|public domain|creative commons"
_COMMENT_MARKER_PATTERN = (
    r"(?m)^[ \t]*+(?:/[/*]++|\*++/?|#++|--++|;++|%++|<!--)[ \t\r]*+"
)
_BLANK_LINE_PATTERN = r"\n[ \t\r]*+\n"
_COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+(?:/[/*]|[*#;%]|--)[^\n]*+\n?+)++"
_DECLARATION_PATTERN = r"(?i)\blicen[cs]ed\s++under\b|\b(?:released|distributed)\s++under\s++(?:\S++\s++){0,8}?licen[cs]e"
_SPDX_TAG_PATTERN = r"SPDX-License-Identifier:[ \t]*+([(\w][\w.+() -]*[\w+)])"
_SPDX_OPERATOR_PATTERN = r"(?i)[()]|\s(?:AND|OR|WITH)\s|\s"
_SPDX_SUFFIX_PATTERN = r"-only\b|-or-later\b|\+"
_VERSION_PATTERN = (
    r"(?i)(?:\bv(?:ersion|\.)?\s*+|(?<![\d.])(?=\d\.\d))(\d(?:\.\d++)?+)(?!\.?\d)"
)
_SENTENCE_END_PATTERN = r"\n|(?<=[.!?]) (?=[A-Z])"


def scan_licences(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the `licence`, `similarity` and source path (`found_in`) for each file (`repo`, `path`, `text`).

    The full text is searched by sentence, paragraph and comment block; licence files are also matched as a whole.
    The match that covers the most text is selected, with ties broken by licence identifier. A file without a match
    inherits from the nearest ancestor directory in its repository that has a licence file. An unmatched licence file
    propagates `NOASSERTION`. `origin` is `own`, `inherited` or `none`; for `none`, the licence columns are null.

    A file that declares its own terms never inherits. It gets `NOASSERTION` if they match no template or specify a
    different version from the template's. A compound SPDX expression of known licences is returned verbatim.

    Returns one row per input row, so empty input gives empty output. A null or empty text has no licence of its
    own. A file with a null path or repository neither inherits nor propagates a licence. Rows with the same path
    are evaluated independently.
    """
    path, text = col("path"), col("text")
    is_licence_file = coalesce(path.rlike(_LICENCE_FILE_PATTERN), lit(False))
    passages = when(
        text.rlike(_LICENCE_KEYWORD_PATTERN), _extract_passages(text, is_licence_file)
    ).alias("passages")
    key = struct("repo", "path", xxhash64("text").alias("hash")).alias("key")
    extracted = files.select(key, is_licence_file.alias("is_licence_file"), passages)
    scanned = materialize(
        extracted.withColumn(
            "stated",
            _match_declared_licence(array_join("passages", "\n"), list(templates)),
        )
    )

    file_passages = scanned.select("key", explode("passages").alias("passage"))
    passage_matches = _match_templates(
        file_passages.select("passage").distinct(), templates, min_similarity
    )
    file_matches = balanced_join(
        file_passages.select("key", xxhash64("passage").alias("passage")),
        passage_matches,
        ["passage"],
    )
    best_matches = materialize(
        file_matches.groupBy("key").agg(F.min("match").alias("own"))
    )

    repo, path = col("key.repo"), col("key.path")
    directory = when(
        repo.isNotNull(), regexp_extract(path, r"(?s)^(?:\.?/)*+(.*/)?", 1)
    )
    # An SPDX tag that no template covers outranks any match; a bare declaration only outranks "all rights reserved".
    derived_columns = {
        "own": least("own", "stated"),
        "repo": repo,
        "directory": directory,
    }
    annotated_files = materialize(
        scanned.join(best_matches, "key", "left")
        .withColumns(derived_columns)
        .drop("passages", "stated")
    )
    joined = balanced_join(
        annotated_files,
        _resolve_directory_licences(annotated_files),
        ["repo", "directory"],
        "left",
    )

    has_own_licence = col("own").isNotNull() | col("is_licence_file")
    resolved_licence = when(has_own_licence, _build_licence_struct()).otherwise(
        col("inherited")
    )
    origin = (
        when(has_own_licence, "own")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return joined.select(
        "repo",
        path,
        *(
            resolved_licence[name].alias(name)
            for name in ("licence", "similarity", "found_in")
        ),
        origin.alias("origin"),
    )


def _extract_passages(text: Column, is_licence_file: Column) -> Column:
    comments = regexp_extract_all(text, lit(_COMMENT_BLOCK_PATTERN), 0)
    paragraphs = flatten(
        transform(
            array_append(comments, text),
            lambda part: split(
                regexp_replace(part, _COMMENT_MARKER_PATTERN, ""), _BLANK_LINE_PATTERN
            ),
        )
    )
    full_text = when(is_licence_file, array(text)).otherwise(array())
    passages = concat(
        split(text, _SENTENCE_END_PATTERN), paragraphs, comments, full_text
    )
    return array_distinct(
        F.filter(passages, lambda passage: passage.rlike(_LICENCE_KEYWORD_PATTERN))
    )


def _match_declared_licence(text: Column, known_licences: list[str]) -> Column:
    """Return a match struct for the text's SPDX tag or bare licence declaration, or null if it has neither."""
    tag = regexp_extract(text, _SPDX_TAG_PATTERN, 1)
    spdx_ids = array_remove(
        split(regexp_replace(tag, _SPDX_SUFFIX_PATTERN, ""), _SPDX_OPERATOR_PATTERN), ""
    )
    return (
        when(
            exists(spdx_ids, lambda spdx_id: ~spdx_id.isin(known_licences)),
            _build_match(lit(UNRECOGNISED), lit(-math.inf)),
        )
        .when(size(spdx_ids) > 1, _build_match(tag, lit(-math.inf)))
        .when(size(spdx_ids) == 1, _build_match(get(spdx_ids, 0), lit(0.0)))
        .when(
            text.rlike(_DECLARATION_PATTERN), _build_match(lit(UNRECOGNISED), lit(0.0))
        )
    )


def _build_match(
    licence: Column, cost: Column, similarity: Column | None = None
) -> Column:
    """Build a match struct whose ascending sort order puts the best match first."""
    return struct(
        (licence == ALL_RIGHTS_RESERVED).alias("is_last_resort"),
        cost.alias("unexplained"),
        licence.alias("licence"),
        lit(similarity).cast("double").alias("similarity"),
    )


def _extract_terms(column_name: str) -> Column:
    """Extract unigrams and bigrams of words and version numbers. Years are dropped, as they identify no licence."""
    normalised = regexp_replace(
        regexp_replace(lower(column_name), "licenc", "licens"), r"\b(19|20)\d\d\b", ""
    )

    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    return let(
        regexp_extract_all(normalised, lit(r"\d++(?:\.\d++)?|\p{L}++"), 0),
        append_bigrams,
    )


def _match_templates(
    passages: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Return the hash and best `match` of each passage that reaches `min_similarity` with a template."""
    template_rows = [
        (name, text)
        for name, texts in templates.items()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ]
    template_texts = passages.sparkSession.createDataFrame(
        pa.table(list(zip(*template_rows)), ["licence", "wording"])
    ).coalesce(1)
    tf = (1 + log(count("*"))).alias("tf")

    # Document frequency is counted per licence. A term that appears in no template gets the maximum IDF.
    def idf(n_licences: Column) -> Column:
        return 1 + log((1 + len(templates)) / (1 + n_licences))

    template_terms = template_texts.select(
        "licence",
        xxhash64("wording").alias("wording"),
        explode(_extract_terms("wording")).alias("term"),
    )
    template_terms = materialize(
        template_terms.groupBy("licence", "wording", "term").agg(tf)
    )
    term_idfs = template_terms.groupBy("term").agg(
        idf(count_distinct("licence")).alias("idf")
    )
    template_weights = template_terms.join(term_idfs, "term").withColumn(
        "weight", col("tf") * col("idf")
    )
    template_norms = template_weights.groupBy("licence", "wording").agg(
        sqrt(F.sum(F.pow("weight", 2))).alias("norm")
    )
    posting = struct("licence", "wording", "weight", "norm")
    postings = (
        template_weights.join(template_norms, ["licence", "wording"])
        .groupBy("term", "idf")
        .agg(collect_list(posting).alias("postings"))
    )

    # Hash in a separate projection, or Spark would rehash the whole passage for each exploded term.
    hashed = passages.select(
        xxhash64("passage").alias("passage"), _extract_terms("passage").alias("terms")
    )
    passage_terms = hashed.select("passage", explode_outer("terms").alias("term"))
    # Safe to broadcast: the postings are built from a single in-memory mapping of templates.
    vectors = (
        passage_terms.groupBy("passage", "term")
        .agg(tf)
        .join(broadcast(materialize(postings)), "term", "left")
    )
    vectors = vectors.select(
        "passage",
        "postings",
        (col("tf") * coalesce("idf", idf(lit(0)))).alias("own_weight"),
    )
    passage_norms = vectors.groupBy("passage").agg(
        sqrt(F.sum(F.pow("own_weight", 2))).alias("length")
    )
    dot_products = vectors.select("passage", "own_weight", inline("postings")).groupBy(
        "passage", "licence", "wording", "norm"
    )
    dot_products = dot_products.agg(
        F.sum(col("own_weight") * col("weight")).alias("product")
    ).join(passage_norms, "passage")

    similarity = F.round(col("product") / col("length") / col("norm"), 9)
    versions = array_distinct(
        regexp_extract_all("passage", lit(_VERSION_PATTERN)).cast("array<double>")
    )
    passage_versions = passages.select(
        xxhash64("passage").alias("passage"), versions.alias("versions")
    )
    template_version = regexp_extract("licence", r"-(\d+\.\d+)$", 1).try_cast("double")
    has_version_conflict = (
        (size("versions") > 0) & ~array_contains("versions", template_version)
    ).eqNullSafe(True)
    closest = F.min(
        struct(
            has_version_conflict.alias("conflicts"),
            (-similarity).alias("distance"),
            "licence",
            "norm",
        )
    )
    candidates = dot_products.filter(similarity >= min_similarity).join(
        passage_versions, "passage"
    )
    best_matches = (
        candidates.groupBy("passage")
        .agg(closest.alias("closest"))
        .select("passage", "closest.*")
    )
    licence = when(col("conflicts"), UNRECOGNISED).otherwise(col("licence"))
    match = _build_match(
        licence, F.round(col("distance") * col("norm"), 9), -col("distance")
    )
    return materialize(best_matches.select("passage", match.alias("match")))


def _build_licence_struct() -> Column:
    licence = coalesce("own.licence", lit(UNRECOGNISED))
    return struct(
        licence.alias("licence"), "own.similarity", col("key.path").alias("found_in")
    )


def _resolve_directory_licences(files: DataFrame) -> DataFrame:
    """Map each directory that contains files to the licence of the nearest licence file at or above it."""
    licence_files = files.filter("is_licence_file").groupBy(
        "repo", col("directory").alias("ancestor")
    )
    sort_key = struct(
        col("own").isNull(), "own", _build_licence_struct().alias("statement")
    )
    declared_licences = licence_files.agg(
        F.min(sort_key)["statement"].alias("statement")
    )

    def get_ancestor_path(depth: Column) -> Column:
        prefix = call_function("substring_index", col("directory"), lit("/"), depth)
        return when(depth > 0, concat(prefix, lit("/"))).otherwise("")

    ancestors = transform(
        sequence(lit(0), regexp_count("directory", lit("/"))), get_ancestor_path
    )
    directories = files.select("repo", "directory").distinct()
    directory_ancestors = materialize(
        directories.select(
            "repo", "directory", posexplode(ancestors).alias("depth", "ancestor")
        )
    )
    ancestor_licences = balanced_join(
        directory_ancestors, declared_licences, ["repo", "ancestor"]
    )
    return ancestor_licences.groupBy("repo", "directory").agg(
        max_by("statement", "depth").alias("inherited")
    )
