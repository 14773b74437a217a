"""Exact n-gram Jaccard self-join using vertical partitioning, based on FS-Join (Rong et al., ICDE 2017).

The global n-gram ordering is partitioned into fragments, and each set is split into one segment per fragment.
A pair's overlap is computed per fragment and summed. Candidates come from a prefix filter with no false negatives.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    row_number,
    size,
    struct,
)

from tickloom.llm.documents import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    join_results,
    select_key_and_text,
    select_distinct_docs,
)
from tickloom.llm.scratch import ScratchSpace
from tickloom.llm.shingles import PARITY_WORDS, SimilarityConfig, build_shingle_sets
from tickloom.operators.graph import connected_components


@dataclass(frozen=True)
class _SimilarityJoin:
    """Similarity join stages over ``nodes``, the distinct shingle sets that may have a match."""

    nodes: DataFrame
    similarity: SimilarityConfig
    scratch: ScratchSpace

    def prefixes(self) -> DataFrame:
        """Return each set's prefix of rarest n-grams. Any two matching sets share at least one of them.

        ``remaining`` counts the set's n-grams from the current one to the most frequent. It is an upper bound
        on the overlap with any set that shares no rarer n-gram.
        """
        postings = self.nodes.select(
            "node", "size", explode(flatten("segments")).alias("shingle")
        )
        shared_shingles = self.scratch.table(
            postings.groupBy("shingle").count().filter(col("count") > 1)
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
        remaining = row_number().over(frequency_window).cast("long").alias("remaining")
        ranked = postings.join(shared_shingles, "shingle").select(
            "shingle", "node", "size", remaining
        )
        prefixes = ranked.filter(self.similarity.reached(col("remaining"), col("size")))
        return self.scratch.table(
            prefixes.join(self.nodes.select("node", "parity"), "node")
        )

    def links(
        self, left_df: DataFrame, right_df: DataFrame, group_col: str
    ) -> DataFrame:
        """Return matching pairs from two tables of prefix entries, skipping pairs with the same ``group_col`` value.

        The join condition prunes pairs that cannot reach the threshold: each differing parity bit implies
        an n-gram that is in only one of the two sets.
        """
        left, right = col("one"), col("other")
        total_size = left["size"] + right["size"]
        hamming_distance = sum(
            bit_count(left["parity"][i].bitwiseXOR(right["parity"][i]))
            for i in range(PARITY_WORDS)
        )
        max_overlap = least(left["remaining"], right["remaining"])
        joined = left_df.select("shingle", struct("*").alias("one")).join(
            right_df.select("shingle", struct("*").alias("other")), "shingle"
        )
        candidates = joined.filter(
            (left[group_col] != right[group_col])
            & self.similarity.reached(max_overlap, total_size - max_overlap)
            & self.similarity.reached(
                total_size - hamming_distance, total_size + hamming_distance
            )
        )
        endpoints = left["node"], right["node"]
        pairs = candidates.select(
            least(*endpoints).alias("low"),
            greatest(*endpoints).alias("high"),
            total_size.alias("sizes"),
        )
        return self.scratch.table(self._verified(self.scratch.table(pairs.distinct())))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        def explode_segments(side: str) -> DataFrame:
            segments = self.nodes.select("node", posexplode("segments")).toDF(
                side, "fragment", f"{side}_segment"
            )
            return segments.filter(size(f"{side}_segment") > 0)

        fragments = pairs.join(explode_segments("low"), "low").join(
            explode_segments("high"), ["high", "fragment"]
        )
        partial_overlap = size(array_intersect("low_segment", "high_segment"))
        overlaps = fragments.groupBy("low", "high", "sizes").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        meets_threshold = self.similarity.reached(
            col("overlap"), col("sizes") - col("overlap")
        )
        return overlaps.filter(meets_threshold)

    def roots(self) -> DataFrame:
        """Return each non-root node's component ``root``, avoiding all-pairs comparison of near-duplicates.

        Sets that share a prefix n-gram are first compared with a single hub, the set with the fewest rarer
        n-grams, which connects most near-duplicates. Any edge that could still merge components has an endpoint
        outside the largest component for its n-gram, so only those nodes are compared with the rest.
        """
        prefixes = self.prefixes()
        hub = max_by(
            struct(*prefixes.drop("shingle").columns),
            struct(col("remaining") / col("size"), "node"),
        )
        hubs = self.scratch.table(
            prefixes.groupBy("shingle").agg(hub.alias("hub")).select("shingle", "hub.*")
        )
        roots = connected_components(self.links(hubs, prefixes, "node"), "low", "high")

        prefixes = self.scratch.table(_with_roots(prefixes, roots))
        shingle_stats = prefixes.groupBy("shingle", "root").count().groupBy("shingle")
        shingle_stats = shingle_stats.agg(
            max_by("root", "count").alias("largest"), count("*").alias("roots")
        )
        multi_root_prefixes = prefixes.join(
            self.scratch.table(shingle_stats.filter(col("roots") > 1)), "shingle"
        )
        minority_prefixes = self.scratch.table(
            multi_root_prefixes.filter(col("root") != col("largest"))
        )
        extra_edges = self.links(minority_prefixes, prefixes, "root").select(
            "low", "high"
        )
        return (
            roots
            if extra_edges.isEmpty()
            else connected_components(extra_edges.union(roots), "low", "high")
        )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _deduplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct set that may have a match, with its smallest document ID as ``first``."""
    set_cols = (any_value(name).alias(name) for name in ("size", "parity", "segments"))
    nodes = (
        shingle_sets.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), *set_cols)
    )
    return nodes.withColumn("node", monotonically_increasing_id())


def _find_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with ScratchSpace(docs.sparkSession, "jaccard") as scratch:
        shingle_sets = build_shingle_sets(
            select_key_and_text(docs), similarity, scratch
        )
        nodes = scratch.table(_deduplicate_sets(shingle_sets))
        members = _with_roots(
            nodes.select("digest", "first", "node"),
            _SimilarityJoin(nodes, similarity, scratch).roots(),
        )
        component_ids = scratch.table(
            members.groupBy("root").agg(F.min("first").alias("component_id"))
        )
        components = members.join(component_ids, "root").select(
            "digest", "component_id"
        )
        assigned = shingle_sets.join(components, "digest").select(
            *DOC_KEY, "size", "component_id"
        )
        singletons = shingle_sets.filter(col("digest").isNull()).select(
            *DOC_KEY, "size", col("doc_id").alias("component_id")
        )
        return scratch.result(assigned.union(singletons).distinct())


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, the shingle set size, and ``component_id``, the smallest ID in the connected component.

    A shingle set holds the distinct n-grams of the text after ASCII lowercasing; a text shorter than n words is
    a single n-gram. The similarity threshold is inclusive. Null, empty and blank texts have an empty set and
    never match. Identical sets are deduplicated before the join, and no match is missed regardless of group size.
    Duplicate rows get the same result, and rows that share only an ID are matched on their own texts. Null IDs
    are matched normally but never used as the component ID, so a component with only null IDs gets a null one.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "n_shingles": result["size"],
            "component_id": nullif(result["component_id"], lit(NULL_ID_SENTINEL)),
        }

    return join_results(docs, _find_components(docs, similarity), build_columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest ID in each component, leaving its columns unchanged.

    Among rows with the same ID and text, an arbitrary one is kept. Null IDs count as a single ID that sorts last.
    """
    return select_distinct_docs(
        docs,
        _find_components(docs, similarity).filter(col("doc_id") == col("component_id")),
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return matching pairs as ``doc_id``, a larger ``other_id`` and their ``jaccard`` similarity.

    Each distinct set is represented by the document with the smallest ID, which is paired with the representative
    of every similar set and with each of its own duplicates. Rows are handled as in :func:`group_near_duplicates`.
    Prefer that function when large near-duplicate groups would make the number of pairs quadratic.
    """
    with ScratchSpace(docs.sparkSession, "jaccard") as scratch:
        shingle_sets = build_shingle_sets(
            select_key_and_text(docs), similarity, scratch
        )
        nodes = scratch.table(_deduplicate_sets(shingle_sets))
        similarity_join = _SimilarityJoin(nodes, similarity, scratch)
        edges = similarity_join.links(
            prefixes := similarity_join.prefixes(), prefixes, "node"
        )
        for side in ("low", "high"):
            edges = edges.join(
                nodes.select("node", "first").toDF(side, f"{side}_id"), side
            )
        jaccard = col("overlap") / (col("sizes") - col("overlap"))
        similar_pairs = edges.select(
            least("low_id", "high_id"), greatest("low_id", "high_id"), jaccard
        )
        duplicates = shingle_sets.join(
            nodes.select("digest", "first"), "digest"
        ).filter(col("doc_id") > col("first"))
        pairs = similar_pairs.union(
            duplicates.select("first", "doc_id", lit(1.0))
        ).toDF("doc_id", "other_id", "jaccard")
        id_cols = {
            name: nullif(name, lit(NULL_ID_SENTINEL)) for name in ("doc_id", "other_id")
        }
        return scratch.result(pairs.distinct().withColumns(id_cols))
