"""Licence detection for the files of a directory tree.

Passages are compared with known templates by the cosine similarity of their TF-IDF vectors over unigrams and
bigrams. The vectors are sparse, so the dot products are computed as a join on terms. A line is filtered out before
the join only if an upper bound on its similarity is below the threshold. A file without its own notice inherits
from the licence file in its nearest ancestor directory, found by a join on paths.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    log,
    log1p,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha1,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from pricemill.llm.corpus import bind_once, array_indices, text_or_empty, extract_words
from pricemill.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    VARIANTS,
    load_full_license_texts,
)
from pricemill.operators.joins import join_lookup
from pricemill.session import materialize, create_local_df

HEADER = "header"
LICENSE_FILE = "license_file"
INHERITED = "inherited"

# A reworded notice may have no line similar to a template, so headers are also built around lines with these keywords.
_LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "warranty",
    "public domain",
    "cc by",
)

_SIMILARITY_DIGITS = 9

# Long legal texts share so much wording that different licences can have a cosine similarity above 0.6.
_MIN_FULL_TEXT_SIMILARITY = 0.8

# A licence file name may include a licence family (prefix or suffix) and a version. Source extensions do not match.
_LICENSE_FAMILY_PATTERN = r"(mit|bsd|apache|[al]?gpl|mpl|isc|cc0|lesser|lib)[-_v\d]*"
_LICENSE_FILE_PATTERN = (
    rf"(?i)(^|/)({_LICENSE_FAMILY_PATTERN}[-_])?(licen[sc]e|copying|unlicense)\d?([-_][^/.]*)?"
    rf"(\.{_LICENSE_FAMILY_PATTERN})?((?<=\d)\.\d+)?(\.(txt|md|markdown|rst))?$"
)

# A header includes this many context lines around each candidate, to span the non-candidate lines of a long notice.
_HEADER_MARGIN = 3


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.5,
    full_texts: Sequence[tuple[str, str]] | None = None,
) -> DataFrame:
    """Return ``doc_id, path, license, origin, similarity, declared_in`` for each row of ``doc_id, path, text``.

    The entire text is searched for notices with a cosine similarity of at least ``threshold`` to one of
    ``templates``. A named licence ranks above "all rights reserved", then the higher similarity wins, then the name
    that sorts last. The same ranking applies to multiple licence files in one directory. ``origin`` is ``header``,
    ``license_file`` or ``inherited``, and ``declared_in`` is the path of the file containing the notice; all four
    result columns are null for an unlicensed file. A licence file that matches no template still overrides those
    in parent directories, so the files under it inherit a null licence.

    A licence file is also compared as a whole with ``full_texts``, which defaults to the bundled texts. A similarity
    of 0.8 or more takes precedence over notices inside the file, because long licences mention other licences.

    A single word shared with a template, such as the German "mit", counts as a match only for a whole licence file.

    Paths are separated by ``/``. A null or empty text has no notice, and a file with a null path inherits
    nothing. The output has one row per input row, including duplicates and null ids. Empty input gives empty
    output, and other columns are ignored.
    """
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    index = materialize(_build_template_index(files.sparkSession, templates))
    is_candidate = _build_line_filter(index, _unknown_term_idf(templates), threshold)
    scanned = materialize(
        files.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            "path",
            regexp_extract("path", r"(?s)^(.*/)?", 0).alias("directory"),
            is_license_file.alias("is_license_file"),
            when(is_license_file, col("text")).alias("text"),
            _extract_candidate_passages(
                text_or_empty(), is_license_file, is_candidate
            ).alias("passages"),
        )
    )
    passages = (
        scanned.select("row", sha1("text").alias("whole"), "passages")
        .select("row", "whole", explode("passages").alias("text"))
        .withColumn("passage", sha1("text"))
    )
    matches = _match_templates(
        passages.select("passage", "text").distinct(),
        index,
        _unknown_term_idf(templates),
        threshold,
    )
    passage_match = when(col("passage") == col("whole"), col("own")).otherwise(
        col("phrase")
    )
    notices = join_lookup(
        passages.drop("text"), matches, ["passage"], "inner"
    ).withColumn("own", passage_match)
    full_text_matches = _match_full_texts(
        scanned,
        load_full_license_texts() if full_texts is None else full_texts,
        threshold,
    )
    ranked = notices.select("row", lit(0).alias("rank"), "own").union(
        full_text_matches.select("row", lit(1), "own")
    )
    best_notices = materialize(
        ranked.groupBy("row").agg(F.max(struct("rank", "own"))["own"].alias("own"))
    )
    file_notices = scanned.drop("text", "passages").join(best_notices, "row", "left")

    declares_license = col("own").isNotNull() | col("is_license_file")
    notice = when(declares_license, col("own")).otherwise(col("governing.own"))
    origin = when(col("is_license_file"), LICENSE_FILE).when(declares_license, HEADER)
    return join_lookup(
        file_notices, _find_nearest_license_files(file_notices), ["directory"]
    ).select(
        "doc_id",
        "path",
        notice["license"].alias("license"),
        origin.when(col("governing").isNotNull(), INHERITED).alias("origin"),
        notice["similarity"].alias("similarity"),
        when(declares_license, col("path"))
        .otherwise(col("governing.path"))
        .alias("declared_in"),
    )


def _build_line_filter(
    index: DataFrame, unknown_idf: Column, threshold: float
) -> Callable[[Column], Column]:
    """Build a predicate for candidate lines: those that may reach ``threshold`` or be a fragment of a longer notice.

    The upper bound on cosine similarity gives each term its maximum weight in any template and counts each unknown
    term once. A line is a fragment if it has a licence keyword, or if it has a prefilter word and at least half of
    its bigrams occur in the templates.
    """
    rows = index.withColumn("weight", array_max("postings.weight")).collect()
    # Vocabulary lookup is a linear scan, so put short terms, which are the most frequent, first.
    rows.sort(key=lambda row: (len(row.term), row.idf, row.term))
    prefilter_words = _select_prefilter_words(rows, threshold)
    # A NumPy array becomes a single literal, so it is not rebuilt for each term.
    vocabulary = lit(np.array([row.term for row in rows], str))
    idfs, weights = (
        lit(np.array([row[name] for row in rows], float)) for name in ("idf", "weight")
    )

    def may_match_template(terms: Column) -> Column:
        def get_term_weights(term: Column) -> Column:
            tf = 1 + log(size(terms) - size(array_remove(terms, term)))
            term_index = array_position(vocabulary, term).cast("int") - 1
            return array(tf * idfs[term_index], weights[term_index])

        def check_known_terms(known_terms: Column) -> Column:
            unknown_squared_norm = (
                (size(array_distinct(terms)) - size(known_terms))
                * unknown_idf
                * unknown_idf
            )
            may_reach_threshold = aggregate(
                transform(known_terms, get_term_weights),
                array(lit(0.0), unknown_squared_norm),
                lambda acc, x: array(acc[0] + x[0] * x[1], acc[1] + x[0] * x[0]),
                lambda acc: acc[0]
                >= (threshold - 10**-_SIMILARITY_DIGITS) * sqrt(acc[1]),
            )
            n_bigrams = (size(terms) - 1) / 2
            is_fragment = (
                2 * size(F.filter(known_terms, lambda term: term.contains(" ")))
                >= n_bigrams
            )
            return (size(known_terms) > 0) & (is_fragment | may_reach_threshold)

        return bind_once(array_intersect(vocabulary, terms), check_known_terms)

    def passes_filter(singles: Column) -> Column:
        return exists(singles, lambda word: word.isin(prefilter_words)) & bind_once(
            _with_bigrams(singles), may_match_template
        )

    return lambda line: _has_license_keyword(line) | bind_once(
        extract_words(line), passes_filter
    )


def _select_prefilter_words(index: Sequence[Row], threshold: float) -> list[str]:
    """Select words such that every passage that reaches ``threshold`` contains at least one of them.

    Cosine similarity is bounded by the norm of the template's unit vector restricted to the shared terms. Words are
    therefore skipped greedily, in ``index`` order, as long as the terms made up of skipped words have a norm below
    the threshold in every template.
    """
    prefilter_words, skipped_words = [], set()
    for word in (row.term for row in index if " " not in row.term):
        trial_skipped = skipped_words | {word}
        squared_norms = Counter()
        for term, _, postings, _ in index:
            if trial_skipped.issuperset(term.split(" ")):
                squared_norms.update(
                    {template: weight**2 for template, _, weight in postings}
                )
        if math.sqrt(max(squared_norms.values())) < threshold - 10**-_SIMILARITY_DIGITS:
            skipped_words = trial_skipped
        else:
            prefilter_words.append(word)
    return prefilter_words


def _has_license_keyword(text: Column) -> Column:
    return bind_once(
        lower(text),
        lambda lowered: exists(
            lit(list(_LICENSE_KEYWORDS)), lambda keyword: lowered.contains(keyword)
        ),
    )


def _extract_candidate_passages(
    text: Column, is_license_file: Column, is_candidate: Callable[[Column], Column]
) -> Column:
    """Extract possible notices: each candidate line, their concatenation, their headers, and a licence file's full text."""

    def extract_from_lines(lines: Column) -> Column:
        def build_headers(context_indices: Column) -> Column:
            def append_separator(line_index: Column, position: Column) -> Column:
                return concat(
                    get(lines, line_index),
                    when(
                        get(context_indices, position + 1) > line_index + 1, "\n"
                    ).otherwise(" "),
                )

            return split(
                array_join(transform(context_indices, append_separator), ""), "\n"
            )

        def build_passages(candidate_indices: Column) -> Column:
            context_ranges = transform(
                candidate_indices,
                lambda i: sequence(i - _HEADER_MARGIN, i + _HEADER_MARGIN),
            )
            candidate_lines = transform(candidate_indices, lambda i: lines[i])
            file_passages = array(
                array_join(candidate_lines, "\n"), when(is_license_file, text)
            )
            return concat(
                candidate_lines,
                bind_once(array_distinct(flatten(context_ranges)), build_headers),
                file_passages,
            )

        return bind_once(
            F.filter(array_indices(lines), lambda i: is_candidate(lines[i])),
            build_passages,
        )

    return array_distinct(
        F.filter(
            bind_once(split(text, "\n"), extract_from_lines),
            lambda passage: passage != "",
        )
    )


def _with_bigrams(singles: Column) -> Column:
    next_words = F.slice(singles, 2, size(singles))
    return concat(
        singles,
        transform(next_words, lambda word, index: concat_ws(" ", singles[index], word)),
    )


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Return the unigrams and bigrams of each text, with their sublinear term frequency as ``tf``."""
    occurrences = texts.select(
        *keys,
        explode(bind_once(extract_words(col("text")), _with_bigrams)).alias("term"),
    )
    return occurrences.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index: each term's ``idf`` across licences and its L2-normalized template weights as ``postings``."""
    template_rows = [(template_id, *pair) for template_id, pair in enumerate(templates)]
    templates_df = create_local_df(
        spark, template_rows, "template int, license string, text string"
    )
    frequencies = _compute_term_frequencies(
        templates_df.coalesce(1), "template", "license"
    )
    licenses_with_term = size(collect_set("license").over(Window.partitionBy("term")))
    weight = col("tf") * col("idf")
    return (
        frequencies.withColumn("idf", _idf(licenses_with_term, templates))
        .withColumn(
            "weight",
            weight / sqrt(F.sum(weight * weight).over(Window.partitionBy("template"))),
        )
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "license", "weight")).alias("postings"))
    )


def _idf(licenses_with_term: Column, templates: Sequence[tuple[str, str]]) -> Column:
    return log1p(len(dict(templates)) / licenses_with_term)


def _unknown_term_idf(templates: Sequence[tuple[str, str]]) -> Column:
    """Return the IDF for out-of-vocabulary terms, such as a copyright holder's name.

    These terms do not discriminate between licences, so they are weighted as if half of the licences contained them.
    """
    return _idf(lit(max(1, len(dict(templates)) / 2)), templates)


def _match_templates(
    passages: DataFrame, index: DataFrame, unknown_idf: Column, threshold: float
) -> DataFrame:
    """Return the best template match for each distinct passage as ``own``, a struct that sorts better matches last.

    ``phrase`` is the best match among the templates that the passage equals or shares more than one word with.
    The index is safe to broadcast because it is only as large as the templates, which the caller holds in memory.
    """
    tfidf = col("tf") * coalesce("idf", unknown_idf)
    normalized_tfidf = try_divide(
        tfidf, sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("passage")))
    )
    notice = struct(
        (col("license") != ALL_RIGHTS_RESERVED).alias("is_named"),
        "similarity",
        "license",
    )
    n_shared_terms = count("*").alias("shared")
    is_phrase = (col("shared") > 1) | (col("similarity") == 1)
    return (
        _compute_term_frequencies(passages.repartition("passage"), "passage")
        .join(broadcast(index), "term", "left")
        .withColumn("amount", normalized_tfidf)
        .select("passage", "amount", inline("postings"))
        .groupBy("passage", "template", "license")
        .agg(
            F.round(F.sum(col("amount") * col("weight")), _SIMILARITY_DIGITS).alias(
                "similarity"
            ),
            n_shared_terms,
        )
        .filter(col("similarity") >= threshold)
        .groupBy("passage")
        .agg(F.max(notice).alias("own"), F.max(when(is_phrase, notice)).alias("phrase"))
    )


def _match_full_texts(
    scanned: DataFrame, full_texts: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Return ``row, own`` for licence files that match a full text. A separate index keeps the notice weights unchanged."""
    license_files = scanned.filter("is_license_file").select(
        "row", "text", sha1("text").alias("passage")
    )
    index = _build_template_index(scanned.sparkSession, full_texts)
    min_similarity = max(threshold, _MIN_FULL_TEXT_SIMILARITY)
    matches = _match_templates(
        license_files.select("passage", "text").distinct(),
        index,
        _unknown_term_idf(full_texts),
        min_similarity,
    )

    def resolve_variant(normalized_text: Column) -> Column:
        resolved_license = matched_license = col("own.license")
        for base, variant, title in VARIANTS:
            has_title = normalized_text.contains(
                array_join(extract_words(lit(title)), " ")
            )
            resolved_license = when(
                (matched_license == base) & has_title, variant
            ).otherwise(resolved_license)
        return resolved_license

    resolved_match = col("own").withField(
        "license",
        bind_once(array_join(extract_words(col("text")), " "), resolve_variant),
    )
    return join_lookup(license_files, matches, ["passage"], "inner").select(
        "row", resolved_match.alias("own")
    )


def _find_nearest_license_files(file_notices: DataFrame) -> DataFrame:
    """Find the licence file in each directory or its nearest ancestor. Directories end in ``/``; the root is ``""``."""
    license_files = (
        file_notices.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.max(struct("own", "path")).alias("governing"))
    )

    def build_path_prefixes(segments: Column) -> Column:
        depths = sequence(lit(0), size(segments))
        return transform(
            depths, lambda depth: array_join(F.slice(segments, 1, depth), "")
        )

    ancestors = bind_once(
        regexp_extract_all("directory", lit("[^/]*/"), 0), build_path_prefixes
    )
    directory_ancestors = (
        file_notices.select("directory")
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    nearest = max_by("governing", length("ancestor")).alias("governing")
    return (
        join_lookup(directory_ancestors, license_files, ["ancestor"], "inner")
        .groupBy("directory")
        .agg(nearest)
    )
