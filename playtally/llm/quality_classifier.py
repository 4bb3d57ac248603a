"""Document quality scoring that combines a text classifier with site-level priors.

The corpus, its hosts and their paths form a hierarchy of beta priors. A host's rate of good
documents is shrunk towards the corpus rate, and a path's towards its host's, with more shrinkage
for smaller groups. Prior strengths are estimated from the variance between sites (empirical
Bayes). The path's posterior is then used as the prior for the text's log-likelihood ratio.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_divide,
    try_parse_url,
    when,
)

from playtally.functions.columns import ColumnLike, column
from playtally.llm.batches import map_texts
from playtally.llm.expressions import sanitize_text
from playtally.llm.quality_model import QualityModel
from playtally.llm.selection import exclude_ids
from playtally.operators.skew import lookup
from playtally.sources.workspace import materialize

# Bounds on prior strength, expressed as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 10_000.0

# Clamp priors away from 0 and 1 so that strong text evidence can always outweigh the site.
MIN_PRIOR = 0.001


def extract_site_columns(url: ColumnLike) -> dict[str, Column]:
    """Parse a URL into the `host` and `path` (first directory) arguments of `classify_quality`."""
    host, path = (try_parse_url(column(url), lit(part)) for part in ("HOST", "PATH"))
    return {
        "host": regexp_replace(lower(host), r"^www\.", ""),
        "path": regexp_extract(path, "^/([^/]*)/", 1),
    }


def classify_quality(
    docs: DataFrame,
    model: QualityModel,
    host: ColumnLike = "source",
    path: ColumnLike = "lang",
    min_score: float = 0.5,
) -> DataFrame:
    """Score each row (`doc_id`, `text`). By default, `source` is the host and `lang` is the path.

    Returns `doc_id`, the probability of good quality given the text alone (`text_score`), the other
    documents of the host and path (`host_prior`, `path_prior`) and all of them combined (`score`),
    and `kept`, which is true if `score` is at least `min_score`. Null or whitespace-only texts
    score 0 and are excluded from site statistics. A null host falls back to the corpus prior, and a
    null path is treated as the host's root. Duplicate rows are each counted and scored. Empty input
    gives an empty result.
    """
    passthrough_columns = [
        "doc_id",
        column(host).cast("string").alias("host"),
        coalesce(column(path).cast("string"), lit("")).alias("path"),
        sanitize_text().rlike(r"\S").alias("has_text"),
    ]
    scored_docs = map_texts(
        docs,
        lambda texts: [model.evidence(texts)],
        "evidence double",
        passthrough_columns,
    )
    scored_docs = materialize(scored_docs, "evidence").withColumn(
        "text_score", _quality_probability(col("evidence") + model.base_log_odds)
    )
    site_counts = materialize(_aggregate_site_counts(scored_docs), "sites")
    corpus_rate, host_strength, path_strength = _fit_priors(site_counts)

    def compute_posterior(level: str, prior: Column, strength: float) -> Column:
        """Compute a leave-one-out posterior to avoid double-counting the document's evidence."""
        good_count = col(f"{level}_good") - col("text_score")
        doc_count = col(f"{level}_docs") - col("has_text").cast("int")
        return coalesce(_shrink_to_prior(good_count, doc_count, prior, strength), prior)

    prior = least(greatest("path_prior", lit(MIN_PRIOR)), lit(1 - MIN_PRIOR))
    return (
        scored_docs.join(site_counts, ["host", "path"], "left")
        .withColumn(
            "host_prior", compute_posterior("host", lit(corpus_rate), host_strength)
        )
        .withColumn(
            "path_prior", compute_posterior("path", col("host_prior"), path_strength)
        )
        .withColumn(
            "score", _quality_probability(col("evidence") + log(prior / (1 - prior)))
        )
        .withColumn("kept", col("score") >= min_score)
        .select("doc_id", "text_score", "host_prior", "path_prior", "score", "kept")
    )


def filter_by_quality(docs: DataFrame, model: QualityModel, **options) -> DataFrame:
    """Drop documents whose id is rejected by `classify_quality`, preserving all columns."""
    return exclude_ids(
        docs, classify_quality(docs, model, **options).filter(~col("kept"))
    )


def _aggregate_site_counts(scored_docs: DataFrame) -> DataFrame:
    """Return the total and expected good document counts for each path and its host."""
    path_counts = (
        scored_docs.filter("has_text")
        .groupBy("host", "path")
        .agg(count("*").alias("path_docs"), F.sum("text_score").alias("path_good"))
    )
    path_counts = materialize(path_counts, "paths")
    host_counts = path_counts.groupBy("host").agg(
        F.sum("path_docs").alias("host_docs"), F.sum("path_good").alias("host_good")
    )
    return lookup(path_counts, host_counts, ["host"], "left")


def _fit_priors(site_counts: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus rate of good documents and the host and path prior strengths."""
    good_count, doc_count = site_counts.agg(
        F.sum("path_good"), F.sum("path_docs")
    ).first()
    corpus_rate = ((good_count or 0) + 1) / ((doc_count or 0) + 2)
    sites_with_host = site_counts.filter(col("host").isNotNull())
    host_strength = _estimate_prior_strength(
        sites_with_host.dropDuplicates(["host"]), "host", lit(corpus_rate)
    )
    host_rate = _shrink_to_prior(
        col("host_good"), col("host_docs"), lit(corpus_rate), host_strength
    )
    return (
        corpus_rate,
        host_strength,
        _estimate_prior_strength(sites_with_host, "path", host_rate),
    )


def _estimate_prior_strength(
    groups: DataFrame, level: str, expected_rate: Column
) -> float:
    """Fit a beta-binomial by the method of moments. More overdispersion gives a weaker prior."""
    doc_count = col(f"{level}_docs")
    variance = expected_rate * (1 - expected_rate)
    excess_variance = (
        col(f"{level}_good") - doc_count * expected_rate
    ) ** 2 / doc_count - variance
    correlation = groups.agg(
        try_divide(F.sum(excess_variance), F.sum((doc_count - 1) * variance))
    ).first()[0]
    if not correlation or correlation < 0:
        return MAX_STRENGTH
    return min(max(1 / correlation - 1, MIN_STRENGTH), MAX_STRENGTH)


def _shrink_to_prior(
    good_count: Column, doc_count: Column, prior: Column, strength: float
) -> Column:
    return (good_count + strength * prior) / (doc_count + strength)


def _quality_probability(log_odds: Column) -> Column:
    return when(col("has_text"), 1 / (1 + exp(-log_odds))).otherwise(0.0)
