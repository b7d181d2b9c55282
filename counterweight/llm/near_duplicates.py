"""Near-duplicate document clustering using MinHash LSH with exact verification.

1. Documents with the same shingle set collapse into one *node*, so exact duplicates add no work.
2. Signatures are compared between nodes that share an LSH bucket. The connected components of the
   matching pairs are the *candidate clusters*.
3. Full shingle sets are compared within each candidate cluster. The connected components of the
   verified pairs are the final clusters.

Only texts in candidate clusters are shingled again, and no step materializes a table of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from counterweight.llm.frames import LookupTable, with_row_key, row_key, sanitize_text
from counterweight.llm.linking import find_similarity_components
from counterweight.llm.minhash import SHINGLE_DTYPE, MinHash
from counterweight.workspace import stage


def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    A text that is null or has no words has no shingles, matches nothing and is kept. Rows with
    duplicate ids are evaluated independently by text, and null ids sort last. If different texts
    share a cluster's smallest id, their hashes break the tie; rows with the same id and text get
    the same result. Empty input produces empty output, and other columns are ignored.
    """
    return _compute_dedup_decisions(docs, minhash, id_col, text_col).select(
        col("key.id").alias(id_col),
        "n_shingles",
        col("keeper.id").alias("component_id"),
        (col("key") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per :func:`group_near_duplicates` cluster, with all columns unchanged.

    Rows that share the retained id and text are deduplicated. Rows with no words are all kept.
    """
    duplicate_keys = LookupTable(
        _compute_dedup_decisions(docs, minhash, id_col, text_col)
        .filter("has_company")
        .groupBy("key", (col("key") == col("keeper")).alias("kept"))
        .count()
        .filter("NOT kept OR count > 1"),
        ["key"],
    )
    keyed_docs = with_row_key(docs, id_col, text_col)
    deduped = duplicate_keys.onto(keyed_docs, how="left_anti")
    retained_keys = LookupTable(duplicate_keys.frame.filter("kept"), ["key"])
    if retained_keys.size:
        deduped = deduped.union(
            retained_keys.onto(keyed_docs, how="left_semi").dropDuplicates(["key"])
        )
    return deduped.select("row.*")


def _compute_dedup_decisions(
    docs: DataFrame, minhash: MinHash, id_col: str, text_col: str
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``keeper`` and ``has_company`` for each input row.

    ``keeper`` is the key of the cluster's canonical row; ``has_company`` flags multi-row clusters.
    """
    texts = docs.select(
        row_key(id_col, text_col).alias("key"), col(text_col).alias("text")
    )
    sketched = texts.select(
        "key", minhash.sketch(sanitize_text("text")).alias("sketch")
    )
    sketches = stage(sketched.select("key", "sketch.*"), "sketches")
    # Materialize the nodes so that their generated ids stay stable across task retries.
    nodes = stage(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(struct(isnull("key.id").alias("lacks_id"), "key")).alias("first"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("n_shingles", "signature")),
        )
        .withColumn("node", monotonically_increasing_id()),
        "shingle-sets",
    )
    components = _verify_clusters(
        _find_candidate_clusters(nodes, minhash), nodes, texts, minhash
    )

    clustered = stage(
        components.onto(nodes.select("node", "digest", "first", "copies"), how="left")
        .filter("component IS NOT NULL OR copies > 1")
        .select("digest", "first", coalesce("component", "node").alias("component")),
        "grouped-sets",
    )
    canonical_keys = clustered.groupBy("component").agg(
        F.min("first")["key"].alias("keeper")
    )
    by_digest = (
        LookupTable(canonical_keys, ["component"])
        .onto(clustered, ["digest"])
        .select("digest", "keeper")
    )
    return (
        LookupTable(by_digest, ["digest"])
        .onto(sketches.drop("signature"), ["key"], "left")
        .selectExpr(
            "key",
            "n_shingles",
            "coalesce(keeper, key) AS keeper",
            "keeper IS NOT NULL AS has_company",
        )
    )


def _find_candidate_clusters(nodes: DataFrame, minhash: MinHash) -> LookupTable:
    bucket_members = nodes.select(
        explode(minhash.buckets("signature")).alias("group"),
        "node",
        lit(minhash.bands * minhash.band_rows).alias("n_bytes"),
    )
    signatures = nodes.selectExpr("node", "signature AS payload")
    return find_similarity_components(
        bucket_members, signatures, minhash.compare_signatures
    )


def _verify_clusters(
    candidates: LookupTable, nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> LookupTable:
    node_sizes = nodes.selectExpr(
        "node", "first.key", f"n_shingles * {SHINGLE_DTYPE.itemsize} AS n_bytes"
    )
    candidate_nodes = LookupTable(candidates.onto(node_sizes), ["key"])
    shingle_sets = stage(
        candidate_nodes.onto(texts)
        .select("node", "text")
        .dropDuplicates(["node"])
        .select("node", minhash.shingles(sanitize_text("text")).alias("payload")),
        "shingles",
    )
    cluster_members = candidate_nodes.frame.selectExpr(
        "component AS group", "node", "n_bytes"
    )
    return find_similarity_components(
        cluster_members, shingle_sets, minhash.compare_sets
    )
