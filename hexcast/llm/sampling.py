"""Bounded, deterministic sampling of training data for the taggers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from hexcast.llm.frames import text_or_empty

MAX_LABELS = 256
_HASH_RANGE = 1 << 52


def sample_excerpts(
    docs: DataFrame,
    label: Column,
    *,
    max_documents: int,
    excerpt_chars: int,
    id_col: str,
    text_col: str,
    max_labels: int = MAX_LABELS,
) -> list[tuple[str, str]]:
    """Return up to `max_documents` (label, excerpt) pairs, each excerpt at most `excerpt_chars` characters long.

    The sample is stratified equally across the `max_labels` most frequent labels, with ties broken by name. Rows with
    any other label or a null label are excluded. Rows and excerpt offsets are selected by hash, so the sample does not
    depend on partitioning.
    """
    labeled_df = docs.select(
        label.cast("string"), id_col, text_or_empty(text_col)
    ).toDF("label", "id", "text")
    label_counts_df = (
        labeled_df.filter(col("label").isNotNull()).groupBy("label").count()
    )
    top_labels = label_counts_df.orderBy(desc("count"), "label").take(max_labels)
    if not top_labels:
        return []

    docs_per_label = max_documents / len(top_labels)
    fractions = create_map(
        *(
            lit(value)
            for name, count in top_labels
            for value in (name, docs_per_label / count)
        )
    )
    id_hash = pmod(xxhash64("id"), lit(_HASH_RANGE))
    excerpt_start = 1 + pmod(
        id_hash, greatest(length("text") - excerpt_chars + 1, lit(1))
    ).cast("int")
    sample_df = (
        labeled_df.filter(id_hash / _HASH_RANGE < fractions[col("label")])
        .select(
            id_hash.alias("draw"),
            "label",
            substring("text", excerpt_start, excerpt_chars).alias("excerpt"),
        )
        .orderBy("draw", "label", "excerpt")
    )
    return [(row.label, row.excerpt) for row in sample_df.take(max_documents)]
