"""License detection for the files of a directory tree, in pure Spark SQL.

A *passage* is any line or paragraph that contains a license keyword, or the full text of a license
file. Passages are matched to templates by the cosine similarity of their unigram and bigram TF-IDF
vectors. A file that declares no license inherits one from the nearest enclosing directory that
contains a license file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmeter.llm.frames import (
    let,
    extract_matches,
    materialize_to_storage,
    sanitized_text,
)
from cellmeter.llm.license_templates import TEMPLATES
from cellmeter.operators.skew import skew_aware_join

UNRECOGNIZED = "NOASSERTION"

_LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights|permission|public domain|released under|\bcc[ -]?(by|0)"
_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.[0-9]+)*)?(\.(txt|md|rst|lesser))?$"
# Matches a line that is blank or contains only comment markers.
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#*/;%-]*+\n"
_TERM_PATTERN = r"\p{L}+|[0-9]+(\.[0-9]+)?"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.7,
) -> DataFrame:
    """Return the ``license`` and its provenance for every (``doc_id``, ``path``, ``text``) row.

    ``stated_in`` is the path of the declaring file, ``cosine`` is the similarity to the template,
    and ``inherited`` is true if another file declares the license. All are null if none is found.

    If a file has several notices, or a directory several license files, the one matching the most
    template text is used, with ties broken by name. A license file that matches no template yields
    ``NOASSERTION``, so its directory never wrongly inherits the parent's license. A null text
    declares nothing, a null path inherits nothing, and duplicate rows are preserved.
    """
    text = sanitized_text()
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    segments = F.concat(F.split(text, "\n"), F.split(text, _PARAGRAPH_BREAK_PATTERN))
    keyword_segments = F.when(
        text.rlike(_LICENSE_KEYWORD_PATTERN),
        F.filter(segments, lambda segment: segment.rlike(_LICENSE_KEYWORD_PATTERN)),
    )
    full_text = F.when(is_license_file, F.array(text))
    passages = F.array_distinct(
        F.flatten(F.array_compact(F.array(keyword_segments, full_text)))
    )
    file_passages = materialize_to_storage(
        files.select("doc_id", "path", passages.alias("passages"))
    )

    scored_files = materialize_to_storage(
        _score_files(file_passages, templates, min_cosine)
    )
    unrecognized = _build_finding(
        F.lit(0.0), F.lit(UNRECOGNIZED), F.lit(None).cast("double")
    )
    direct_finding = F.coalesce("finding", F.when(is_license_file, unrecognized))
    file_findings = scored_files.select(
        "doc_id",
        "path",
        F.array_join(_split_directories(F.col("path")), "").alias("directory"),
        direct_finding.withField("stated_in", F.col("path")).alias("own"),
    )
    declarations = (
        file_findings.filter(is_license_file)
        .groupBy("directory")
        .agg(F.min("own").alias("above"))
    )
    nearest_declarations = materialize_to_storage(
        _find_nearest_declarations(
            file_findings.select("directory"), materialize_to_storage(declarations)
        )
    )
    resolved_finding = F.coalesce("own", "above")
    return skew_aware_join(
        file_findings, nearest_declarations, "directory", "left"
    ).select(
        "doc_id",
        "path",
        *(
            resolved_finding[name].alias(name)
            for name in ("license", "cosine", "stated_in")
        ),
        F.when(resolved_finding.isNotNull(), F.col("own").isNull()).alias("inherited"),
    )


def match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Match each (``passage`` id, ``text``) to its best template, if it reaches ``min_cosine``.

    A term's weight is ``(1 + ln count) * ln(1 + licenses / licenses containing the term)``.
    Out-of-vocabulary terms, such as an owner's name, are weighted as if every license contained
    them. ``evidence`` is the length of the template vector's projection onto the passage vector.
    """
    n_licenses = len({license_id for license_id, _ in templates})
    tfidf = (1 + F.log("count")) * F.log1p(
        n_licenses / F.coalesce("users", F.lit(n_licenses))
    )
    passage_norm = F.sqrt(F.sum(F.col("weight") ** 2))

    # Safe to broadcast: both tables are no larger than the templates, which are already in memory.
    term_counts = materialize_to_storage(
        _count_terms(_create_template_df(passages.sparkSession, templates))
    )
    doc_frequencies = F.broadcast(
        term_counts.groupBy("term").agg(F.count_distinct("license").alias("users"))
    )
    template_norm = F.sqrt(F.sum(tfidf**2).over(Window.partitionBy("template")))
    postings = term_counts.join(doc_frequencies, "term").select(
        "term",
        "template",
        "license",
        tfidf.alias("its_weight"),
        template_norm.alias("its_length"),
    )

    in_vocabulary = F.col("users").isNotNull()
    passage_vectors = (
        _count_terms(passages.select("passage", "text"))
        .join(doc_frequencies, "term", "left")
        .withColumn("weight", tfidf)
        .groupBy("passage")
        .agg(
            passage_norm.alias("length"),
            F.sqrt(F.sum(F.when(in_vocabulary, F.col("weight") ** 2))).alias(
                "known_length"
            ),
            F.collect_list(F.when(in_vocabulary, F.struct("term", "weight"))).alias(
                "terms"
            ),
        )
        # Prune early: the in-vocabulary norm over the full norm is an upper bound on the cosine.
        .filter(F.col("known_length") >= min_cosine * F.col("length"))
    )
    evidence = F.sum(F.col("weight") * F.col("its_weight") / F.col("length"))
    # Round so that floating-point summation order cannot affect tie-breaking.
    cosine = F.round(evidence / F.col("its_length"), 9).alias("cosine")
    best_match = F.min(F.struct(-F.col("cosine"), "license", "cosine", "evidence"))
    return (
        passage_vectors.select("passage", "length", F.inline("terms"))
        .join(F.broadcast(postings), "term")
        .groupBy("passage", "template", "license", "its_length")
        .agg(cosine, F.round(evidence, 9).alias("evidence"))
        .filter(F.col("cosine") >= min_cosine)
        .groupBy("passage")
        .agg(best_match.alias("closest"))
        .select("passage", "closest.license", "closest.cosine", "closest.evidence")
    )


def _score_files(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Add each file's best ``finding``. A notice shared by several files is scored only once."""
    has_passages = F.size("passages") > 0
    files_with_passages = files.filter(has_passages).withColumn(
        "notice", F.xxhash64("passages")
    )
    passages = files_with_passages.select("notice", F.explode("passages").alias("text"))
    passages = passages.withColumn("passage", F.xxhash64("text"))
    matches = materialize_to_storage(
        match_templates(passages.dropDuplicates(["passage"]), templates, min_cosine)
    )
    best_finding = F.min(
        _build_finding(F.col("evidence"), F.col("license"), F.col("cosine"))
    ).alias("finding")
    findings = materialize_to_storage(
        passages.drop("text")
        .join(matches, "passage")
        .groupBy("notice")
        .agg(best_finding)
    )
    scored_files = skew_aware_join(
        files_with_passages.drop("passages"), findings, "notice", "left"
    ).drop("notice")
    files_without_passages = files.filter(~has_passages).drop("passages")
    return scored_files.unionByName(files_without_passages, allowMissingColumns=True)


def _find_nearest_declarations(
    directories: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Return each directory's license declaration, falling back to its nearest ancestor's."""

    def build_path_prefixes(segments: Column) -> Column:
        depths = F.sequence(F.lit(0), F.size(segments))
        return F.transform(
            depths, lambda depth: F.array_join(F.slice(segments, 1, depth), "")
        )

    ancestors = F.posexplode(
        let(_split_directories(F.col("below")), build_path_prefixes)
    )
    return (
        directories.distinct()
        .toDF("below")
        .select("below", ancestors.alias("depth", "directory"))
        .join(declarations, "directory")
        .groupBy(F.col("below").alias("directory"))
        .agg(F.max_by("above", "depth").alias("above"))
    )


def _build_finding(evidence: Column, license_id: Column, cosine: Column) -> Column:
    """Build a finding struct, ordered so that ``min`` selects the strongest evidence."""
    return F.struct(
        (-evidence).alias("doubt"), license_id.alias("license"), cosine.alias("cosine")
    )


def _split_directories(path: Column) -> Column:
    """Return a path's directories with trailing slashes, ignoring repeated slashes and ``./``."""
    return F.array_remove(extract_matches(path, "(?<![^/])[^/]++/"), "./")


def _create_template_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    licenses, texts = (F.lit(list(column)) for column in zip(*templates, strict=True))
    index = F.col("id").cast("int")
    df = spark.range(len(templates), numPartitions=1).select(
        "id", licenses[index], texts[index]
    )
    return df.toDF("template", "license", "text")


def _count_terms(df: DataFrame) -> DataFrame:
    """Count the hashed unigrams and bigrams in ``text``, grouped by all other columns."""

    def hash_ngrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        bigrams = F.transform(next_words, lambda word, i: F.xxhash64(words[i], word))
        return F.concat(F.transform(words, lambda word: F.xxhash64(word)), bigrams)

    term = F.explode(
        let(extract_matches(F.lower("text"), _TERM_PATTERN), hash_ngrams)
    ).alias("term")
    group_cols = df.drop("text").columns
    return df.select(*group_cols, term).groupBy(*group_cols, "term").count()
