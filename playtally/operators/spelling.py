"""Find strings at edit distance 1 without pairwise comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    length,
    lit,
    md5,
    sequence,
    substr,
    unhex,
)

from playtally.operators.skew import lookup
from playtally.sources.workspace import materialize


def find_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges connecting all distinct texts (`id`, `text`) that differ by one code point.

    Each text yields one deletion variant per position. Texts with the same variant at the same
    position differ by a substitution, and are linked to their minimum ID instead of pairwise. A
    variant that equals a full text indicates an insertion. Variants are hashed to 128-bit digests,
    so shuffle size is linear in text length rather than quadratic.
    """
    text, position = col("text"), col("position")
    variant = concat(substr(text, lit(1), position - 1), substr(text, position + 1))
    variants = materialize(
        texts.withColumn("position", explode(sequence(lit(1), length(text)))).select(
            col("id").alias("source"), "position", _digest(variant)
        ),
        "variants",
    )
    groups = (
        variants.groupBy("position", "digest")
        .agg(F.min("source").alias("target"), count("*").alias("texts"))
        .filter("texts > 1")
    )
    substitutions = lookup(variants, groups, ["position", "digest"]).filter(
        "source != target"
    )
    insertions = variants.join(
        texts.select(col("id").alias("target"), _digest(text)), "digest"
    )
    return substitutions.select("source", "target").union(
        insertions.select("source", "target")
    )


def _digest(text: Column) -> Column:
    return unhex(md5(text.cast("binary"))).alias("digest")
