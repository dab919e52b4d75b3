"""Exact Jaccard self-join on word shingles, returning the connected components of the similarity graph.

1. Deduplicate documents with identical shingle sets, keeping one representative per set.
2. Bucket representatives by PartEnum signature. Similar sets share at least a known number k of signatures, so each
   set can be removed from its k - 1 largest buckets, which is where boilerplate would cause skew.
3. Bound each set's overlap using the shingles no other candidate has, and prune sets that cannot reach the threshold.
4. Compare each bucket's members with its leader, which connects a group of near-duplicates in linear time.
5. Compare members still outside their leader's component with all of its other followers, so no link is missed.

Comparisons run in tiles of bounded size and return only spanning links (see `set_tiles`).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tidegauge.llm.components import connected_components
from tidegauge.llm.groups import with_group_aggregates
from tidegauge.llm.partenum import PartEnum, hash_shingles
from tidegauge.llm.rows import hint_shuffle_hash, temp_column_name
from tidegauge.llm.set_tiles import SHINGLES_PER_BLOCK, TiledSetJoin
from tidegauge.llm.shared_keys import shared_keys
from tidegauge.llm.texts import evaluate_once, make_row_udf, utf8_bytes
from tidegauge.llm.workspace import SaveFn, persist_result, workspace

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80


def similarity_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    count_links: bool = False,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row of `documents` (`doc_id`, `text`).

    Two documents are linked if their shingle sets (see `hash_shingles`) have a Jaccard similarity of at least
    `percent`%. The component ID is the smallest `doc_id` in the connected component. A text that is null or has no
    words has an empty set and no links. Rows with a null ID are excluded from matching and get a null component. Rows
    with the same ID are treated as one document and matched on their largest set. Other columns are ignored.

    `count_links` adds `n_links`, the number of other documents each document is linked to. Unlike finding components,
    this requires comparing all distinct sets within each component.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = documents.select(
        F.col("doc_id").cast("long"), utf8_bytes("text").alias("data")
    )
    with workspace(documents.sparkSession, "jaccard_join") as save:
        search = _CandidateSearch(shingle_words, PartEnum(percent), save)
        set_stats = save(search.describe_sets(texts))
        exact_groups = save(_with_representatives(set_stats))
        representatives = exact_groups.filter(F.col("doc_id") == F.col("component"))
        buckets = search.buckets(texts, set_stats, representatives)
        sets = save(
            search.sets_of(texts, representatives.join(buckets, "doc_id", "left_semi"))
        )
        candidate_groups = save(
            _build_candidate_groups(
                save(buckets.join(search.largest_partners(sets), "doc_id"))
            )
        )
        tiled_join = TiledSetJoin(sets, percent, shingles_per_block)
        roots = _find_component_roots(candidate_groups, tiled_join, save)
        result = set_stats.join(
            _relabel_components(exact_groups, roots).select("doc_id", "component"),
            "doc_id",
            "left",
        )
        result = result.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
        )
        if count_links:
            result = result.join(
                _count_links(exact_groups, roots, tiled_join), "doc_id", "left"
            ).fillna({"n_links": 0})
        return persist_result(result, "similarity_components")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the row with the smallest ID in each component, preserving all columns.

    Ties on ID are broken by longest text, then by text sort order. All rows with a null ID are kept.
    """
    components = similarity_components(documents, shingle_words, percent)
    root_ids = components.filter(F.col("doc_id") == F.col("component_id"))
    root_docs = documents.join(hint_shuffle_hash(root_ids), "doc_id", "left_semi")
    rank_col = temp_column_name("turn")
    longest_first = Window.partitionBy("doc_id").orderBy(
        F.octet_length("text").desc(), "text"
    )
    deduped = (
        root_docs.withColumn(rank_col, F.row_number().over(longest_first))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return documents.filter(F.col("doc_id").isNull()).unionByName(deduped)


def _with_representatives(set_stats: DataFrame) -> DataFrame:
    """Return one row per eligible document with the count (`copies`) and lowest ID (`component`) of identical sets."""
    eligible = set_stats.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    largest_sets = eligible.groupBy("doc_id").agg(
        F.max(F.struct("n_shingles", "fingerprint")).alias("set")
    )
    aggregates = {"component": (F.min, "doc_id"), "copies": (F.sum, F.lit(1))}
    return with_group_aggregates(
        largest_sets.select("doc_id", "set.*"), "fingerprint", "doc_id", **aggregates
    )


def _relabel_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each `component` with its root, using a salted aggregation because a direct join would be skewed."""
    combined = df.unionByName(roots.toDF("component", "root"), allowMissingColumns=True)
    with_roots = with_group_aggregates(
        combined, "component", "doc_id", new_root=(F.min, "root")
    ).filter(F.col("root").isNull())
    return with_roots.withColumn(
        "component", F.coalesce("new_root", "component")
    ).select(*df.columns)


class _CandidateSearch:
    """Candidate generation and pruning for the similarity join."""

    def __init__(self, shingle_words: int, scheme: PartEnum, save: SaveFn):
        self._words = shingle_words
        self._scheme = scheme
        self._save = save

    def describe_sets(self, texts: DataFrame) -> DataFrame:
        """Return the size and 128-bit fingerprint of each row's shingle set."""
        shingle_words = self._words

        def compute_set_stats(data: bytes) -> tuple[int, bytes]:
            hashes = hash_shingles(data, shingle_words)
            return len(hashes), xxh3_128_digest(hashes)

        set_stats = make_row_udf(
            "struct<n_shingles: long, fingerprint: binary>", compute_set_stats
        )("data")
        return texts.select("doc_id", set_stats.alias("set")).select("doc_id", "set.*")

    def buckets(
        self, texts: DataFrame, set_stats: DataFrame, representatives: DataFrame
    ) -> DataFrame:
        """Return (`doc_id`, `bucket`) rows such that any two linked representatives share a bucket.

        Signatures shared by the same documents are merged into one bucket, weighted by the number of signatures.
        """
        shingle_words, scheme = self._words, self._scheme
        row_count, total_shingles = set_stats.agg(
            F.count("*"), F.sum("n_shingles")
        ).first()
        shared_signatures = shared_keys(
            texts.filter(F.col("doc_id").isNotNull()).withColumnRenamed(
                "doc_id", "owner"
            ),
            lambda data: scheme.signatures(hash_shingles(data, shingle_words)),
            8 * row_count + (total_shingles or 0) * scheme.signatures_per_element(),
        )
        band = scheme.band_of(F.col("key"))
        members = shared_signatures.select(
            "owner", band, F.xxhash64(band, "company")
        ).toDF("doc_id", "band", "bucket")
        weighted = members.groupBy("doc_id", "band", "bucket").agg(
            F.count("*").alias("weight")
        )
        representative_buckets = self._save(
            weighted.join(representatives.select("doc_id", "n_shingles"), "doc_id")
        )
        return self._save(self._rarest(representative_buckets))

    def _rarest(self, buckets: DataFrame) -> DataFrame:
        """Apply prefix filtering. A global ordering ensures two similar sets keep their rarest shared signature."""
        shared = with_group_aggregates(
            buckets, "bucket", "doc_id", members=(F.sum, F.lit(1))
        ).filter(F.col("members") > 1)
        largest_first = Window.partitionBy("doc_id", "band").orderBy(
            F.desc("members"), "bucket"
        )
        cumulative_weights = shared.withColumn(
            "passed", F.sum("weight").over(largest_first)
        )
        min_shared = self._scheme.least_shared(F.col("band"), F.col("n_shingles"))
        return cumulative_weights.filter(F.col("passed") >= min_shared).select(
            "doc_id", "bucket"
        )

    def sets_of(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return each candidate's `shingles`, computed from the row that matches its ID and fingerprint."""
        shingle_words = self._words

        def get_shingles(data: bytes, fingerprint: bytes) -> np.ndarray | None:
            hashes = hash_shingles(data, shingle_words)
            return (
                hashes.view(np.int64)
                if xxh3_128_digest(hashes) == fingerprint
                else None
            )

        shingles = evaluate_once(
            make_row_udf("array<long>", get_shingles)("data", "fingerprint")
        ).alias("shingles")
        sets = texts.join(hint_shuffle_hash(candidates), "doc_id").select(
            "doc_id", "n_shingles", shingles
        )
        return sets.dropna().dropDuplicates(["doc_id"])

    def largest_partners(self, sets: DataFrame) -> DataFrame:
        """Return the largest set size each candidate could match, assuming all its non-unique shingles overlap."""
        percent = self._scheme.percent
        by_shingle = sets.select(
            "doc_id", F.explode("shingles").alias("shingle")
        ).groupBy("shingle")
        unique = by_shingle.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
        ).filter(F.col("holders") == 1)
        sizes = sets.join(
            unique.groupBy("doc_id").agg(F.count("*").alias("private")),
            "doc_id",
            "left",
        )
        size = F.col("n_shingles")
        max_overlap = size - F.coalesce("private", F.lit(0))
        max_match_size = (
            F.floor(max_overlap * (100 + percent) / percent) - size
        ).alias("largest_partner")
        return sizes.filter(100 * max_overlap >= percent * size).select(
            "doc_id", size, max_match_size
        )


def _build_candidate_groups(buckets: DataFrame) -> DataFrame:
    """Build one candidate group per leader, containing the leader and the members of every bucket it leads.

    A bucket's leader is the member with the most overlap slack, such as the original among its edited copies. The
    smaller set in a linked pair can always match a set of its own size, so a bucket with no such member has no links.
    """
    slack = F.col("largest_partner") / F.col("n_shingles")
    leader_agg = (F.max, F.struct(slack.alias("spare"), "doc_id"))
    with_leaders = with_group_aggregates(
        buckets, "bucket", "doc_id", best=leader_agg, smallest=(F.min, "n_shingles")
    )
    candidates = with_leaders.filter(
        (F.col("best.spare") >= 1) & (F.col("largest_partner") >= F.col("smallest"))
    )
    groups = candidates.select(
        F.col("best.doc_id").alias("leader"), "doc_id", "n_shingles"
    ).distinct()
    return groups.withColumn("component", F.col("doc_id"))


def _find_component_roots(
    groups: DataFrame, tiled_join: TiledSetJoin, save: SaveFn
) -> DataFrame:
    """Return (`doc_id`, `component`) for each candidate group member, after resolving all links within the groups."""
    is_leader = F.col("doc_id") == F.col("leader")
    leader_links = tiled_join.spanning_links(
        groups.withColumn("probes", is_leader), "leader"
    )
    groups = save(_relabel_components(groups, connected_components(leader_links, save)))

    labelled = with_group_aggregates(
        groups,
        "leader",
        "doc_id",
        led_into=(F.max, F.when(is_leader, F.col("component"))),
    )
    sides = F.when(
        F.col("component") != F.col("led_into"), F.lit([True, False])
    ).otherwise(F.lit([False]))
    follower_links = tiled_join.spanning_links(
        save(labelled.filter(~is_leader).withColumn("probes", F.explode(sides))),
        "leader",
    )
    members = groups.select("doc_id", "component").distinct()
    return save(
        _relabel_components(members, connected_components(follower_links, save))
    )


def _count_links(
    exact_groups: DataFrame, roots: DataFrame, tiled_join: TiledSetJoin
) -> DataFrame:
    """Compute `n_links` per document. Links never cross components, and a linked set counts once per copy."""
    members = roots.join(exact_groups.drop("component"), "doc_id").withColumn(
        "probes", F.explode(F.lit([True, False]))
    )
    counts = exact_groups.join(
        tiled_join.linked_copies(members, "component"), "doc_id", "left"
    )
    per_set = with_group_aggregates(
        counts,
        "component",
        "doc_id",
        reached=(F.max, F.coalesce("linked_copies", "copies")),
    )
    return per_set.select("doc_id", (F.col("reached") - 1).alias("n_links"))
