"""Near-duplicate document clustering with b-bit MinHash.

Documents that share a band key form an LSH *bucket*. Signatures select the candidate pairs, and every link is verified
on the full shingle sets. Only connectivity matters, so pairs within a known component are never enumerated:

1. Deduplicate identical shingle sets, keeping one representative.
2. Compare each bucket member with the bucket's most central member, which links a near-duplicate cluster in linear time.
3. In buckets that still span several components, prune documents with too many unique shingles to reach the threshold.
   This eliminates buckets caused by a shared passage, also in linear time.
4. Compare the remaining documents across components in tiles, first by signature and then by full shingle set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    first,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from hexcast.llm.components import connected_components
from hexcast.llm.frames import (
    join_skewed_aggregate,
    unused_column_name,
    text_or_empty,
    checkpoint_to_scratch,
)
from hexcast.llm.minhash import MinHash
from hexcast.llm.tiles import verify_links, filter_candidates, assign_tiles

# Composite row key: the id, plus a text hash to distinguish rows with duplicate ids.
_ROW_KEY = ["doc", "text_hash"]


def near_duplicate_groups(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    tile_rows: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per input row, with the integer id, `n_shingles`, `component_id` (the minimum id in its connected
    component) and `kept` (whether the row has that id). Buckets are compared in tiles of about `tile_rows` by
    `tile_rows`, so no bucket has to fit in a single task and none is truncated.

    Null texts and texts without words are never linked. Neither are rows with a null id, which are kept and have a
    null component. Rows that share an id are each clustered by their own text, and duplicate rows get identical
    results. Other columns are ignored.
    """
    sketches, sets = _cluster_documents(
        docs, threshold, minhash, tile_rows, id_col, text_col
    )
    min_ids = join_skewed_aggregate(
        sets, _select_representatives(sets), "component"
    ).select("fingerprint", col("leader.doc").alias("least"))
    linkable = join_skewed_aggregate(
        sketches.filter("linkable"), min_ids, "fingerprint"
    ).select("doc", "n_shingles", "least")
    unlinkable = sketches.filter("NOT linkable").select(
        "doc", "n_shingles", col("doc").alias("least")
    )
    is_representative = col("doc").eqNullSafe(col("least"))
    return (
        linkable.union(unlinkable)
        .withColumn("kept", is_representative)
        .toDF(id_col, "n_shingles", "component_id", "kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    tile_rows: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each `near_duplicate_groups` cluster, preserving the columns of `docs`.

    Ties on the id are broken by text hash. Rows with the same non-null id and the same text are deduplicated. All rows
    with a null id are kept.
    """
    sketches, sets = _cluster_documents(
        docs, threshold, minhash, tile_rows, id_col, text_col
    )
    keys_to_keep = (
        _select_representatives(sets)
        .select("leader.*")
        .union(sketches.filter("NOT linkable").select(*_ROW_KEY))
    )
    keyed_docs = docs.select(*_row_key(id_col, text_col), struct("*").alias("row"))
    deduplicated = keyed_docs.join(keys_to_keep, _ROW_KEY, "left_semi").dropDuplicates(
        _ROW_KEY
    )
    return deduplicated.select("row.*").union(docs.filter(col(id_col).isNull()))


def _row_key(id_col: str, text_col: str) -> list[Column]:
    return [
        col(id_col).cast("long").alias("doc"),
        xxhash64(col(text_col).cast("string")).alias("text_hash"),
    ]


def _cluster_documents(
    docs: DataFrame,
    threshold: float,
    minhash: MinHash,
    tile_rows: int,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row sketches, and the distinct shingle sets with their `component` and minimum row key (`holder`).

    Sets are linked by a surrogate `id`, so duplicate ids and rows in `docs` never cause join fan-out.
    """
    texts = docs.select(
        *_row_key(id_col, text_col), text_or_empty(text_col).alias("text")
    )
    sketches = texts.select(
        *_ROW_KEY, minhash.sketch(col("text")).alias("sketch")
    ).select(*_ROW_KEY, "sketch.*")
    sketches = checkpoint_to_scratch(
        sketches.withColumn(
            "linkable", col("doc").isNotNull() & (col("n_shingles") > 0)
        )
    )
    sketch_aggs = (
        first(name).alias(name) for name in ("n_shingles", "signature", "bands")
    )
    sets = (
        sketches.filter("linkable")
        .groupBy("fingerprint")
        .agg(F.min(struct(*_ROW_KEY)).alias("holder"), *sketch_aggs)
    )
    sets = checkpoint_to_scratch(sets.withColumn("id", monotonically_increasing_id()))
    components = _SimilarityLinker(sets, texts, minhash, threshold, tile_rows).groups()
    return sketches, _with_component(
        sets.select("id", "fingerprint", "holder"), components
    )


def _select_representatives(sets: DataFrame) -> DataFrame:
    return sets.groupBy("component").agg(F.min("holder").alias("leader"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span several components, adding the bucket's `size` and `largest` component."""
    component_counts = members.groupBy("bucket", "component").count()
    bucket_stats = component_counts.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        F.max(struct("count", "component")).alias("largest"),
    )
    return join_skewed_aggregate(
        members, bucket_stats.filter(col("size") > col("largest.count")), "bucket"
    )


class _SimilarityLinker:
    """Links distinct shingle sets that meet the similarity threshold."""

    def __init__(
        self,
        sets: DataFrame,
        texts: DataFrame,
        minhash: MinHash,
        threshold: float,
        tile_rows: int,
    ):
        self._minhash = minhash
        self._threshold = threshold
        self._tile_rows = tile_rows
        memberships = sets.select(explode("bands").alias("bucket"), "id")
        shared_buckets = memberships.groupBy("bucket").count().filter("count > 1")
        self._members = checkpoint_to_scratch(
            join_skewed_aggregate(memberships, shared_buckets, "bucket")
        )
        # The document with the most band collisions is the most likely original in its cluster.
        centrality = self._members.groupBy("id").agg(F.sum("count").alias("typicality"))
        candidates = sets.select(
            "holder.*", "id", "n_shingles", "signature", "bands"
        ).join(centrality, "id")
        self._suspects = checkpoint_to_scratch(
            texts.join(candidates, _ROW_KEY).dropDuplicates(_ROW_KEY).drop(*_ROW_KEY)
        )

    def groups(self) -> DataFrame:
        """Return the `component` of each `id` that is connected to a smaller id."""
        components = connected_components(self._links_to_typical())
        unresolved = _filter_multi_component_buckets(
            _with_component(self._members.drop("count"), components)
        )
        links = checkpoint_to_scratch(
            self._links_across(
                checkpoint_to_scratch(unresolved.select("bucket", "id", "component"))
            )
        )
        return (
            connected_components(components.union(links))
            if links.count()
            else components
        )

    def _of(self, side: str, column: str) -> DataFrame:
        """Select the candidates' id and `column`, aliased for joining to one `side` of a pair."""
        return self._suspects.select(
            col("id").alias(side), col(column).alias(f"{side}_{column}")
        )

    def _links_to_typical(self) -> DataFrame:
        minhash = self._minhash
        threshold = self._threshold
        scored = self._members.join(self._suspects.select("id", "typicality"), "id")
        centres = scored.groupBy("bucket").agg(
            F.max(struct("typicality", "id"))["id"].alias("partner")
        )
        pairs = (
            join_skewed_aggregate(self._members, centres, "bucket")
            .filter("id != partner")
            .select("id", "partner")
            .distinct()
        )
        estimate = minhash.estimate(col("id_signature"), col("partner_signature"))
        candidates = (
            pairs.join(self._of("partner", "signature"), "partner")
            .join(self._of("id", "signature"), "id")
            .filter(estimate >= minhash.lowest_estimate(threshold))
        )
        text_pairs = candidates.join(self._of("id", "text"), "id").join(
            self._of("partner", "text"), "partner"
        )
        is_linked = minhash.similarity(col("id_text"), col("partner_text")) >= threshold
        return text_pairs.filter(is_linked).select("id", "partner")

    def _links_across(self, members: DataFrame) -> DataFrame:
        member_docs = self._suspects.join(
            members.select("id", "component").distinct(), "id"
        )
        eligible_docs = checkpoint_to_scratch(
            member_docs.join(self._hopeless(member_docs), "id", "left_anti")
        )
        remaining = _filter_multi_component_buckets(
            members.join(eligible_docs.select("id"), "id", "left_semi")
        )
        tiled = assign_tiles(
            remaining.join(eligible_docs.drop("text", "component"), "id"),
            self._tile_rows,
        )
        candidates = filter_candidates(tiled, self._minhash, self._threshold)
        return verify_links(
            candidates.join(eligible_docs, "id"), self._minhash, self._threshold
        )

    def _hopeless(self, docs: DataFrame) -> DataFrame:
        """Return the ids that share too few shingles with all other `docs` combined to reach the threshold with any."""
        shingles = docs.withColumn(
            "shingle", explode_outer(self._minhash.shingles(col("text")))
        )
        shingle_stats = shingles.groupBy("shingle").agg(
            F.min("id").alias("id"),
            F.max("id").alias("last_id"),
            F.max("n_shingles").alias("n_shingles"),
        )
        unique_counts = (
            shingle_stats.filter("id = last_id").groupBy("id", "n_shingles").count()
        )
        return unique_counts.filter(
            (col("n_shingles") - col("count")) / col("n_shingles") < self._threshold
        ).select("id")
