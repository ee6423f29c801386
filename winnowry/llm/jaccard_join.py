"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global ordering of the shingles, two sufficiently similar sets share a prefix token.
Candidate pairs are generated from the rarest-first ordering, must also share a prefix token under
each additional ordering (Rong et al., 2013), and are then verified against the full sets.

Near-duplicates are clustered without enumerating all pairs. Sets that share a prefix token form a
bucket. Each set is first compared with a single hub, which connects nearly all clusters; after that,
only sets still in different components are compared. No edge that would merge two components is
missed.
"""

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.functions.numbers import ceil_div, index_range
from winnowry.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from winnowry.llm.components import connected_components, with_component
from winnowry.llm.shingles import shingle_profiles
from winnowry.llm.tallies import BLOCK_BYTES, TextBlocks
from winnowry.operators.joins import lookup
from winnowry.workspace import materialize

_MEMBERS_PER_SALT = 256

# Resample hubs while each round reduces the remaining comparisons to this fraction or less.
_LEAST_PROGRESS = 0.8


def jaccard_components(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.75,
    orders: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Each document is represented by its distinct shingles of ``width`` words, ASCII-lowercased; a
    shorter text is a single shingle. Documents are linked when their Jaccard similarity is at least
    ``threshold``, and ``component_id`` is the smallest id in the connected component.

    Texts that are null or contain no words have no shingles and never match. Texts are not
    truncated. Duplicate rows are preserved and assigned to the same component. Rows with a null id
    are matched, but ignored when choosing ``component_id``. Other columns are ignored, and empty
    input returns an empty result.
    """
    clustered = _assign_components(docs, width, threshold, orders, block_bytes)
    return clustered.select(
        "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )


def jaccard_links(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.75,
    orders: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similarity edges between classes of documents with identical shingle sets.

    Returns the edges (``left_id, right_id, similarity``) and the class membership (``doc_id,
    class_id``). A class is identified by its smallest id. Nulls and duplicates are handled as in
    `jaccard_components`. A cluster of n distinct near-duplicates has about n^2/2 edges, so prefer
    components for deduplication.
    """
    min_similarity = _threshold_to_fraction(threshold)
    documents, sets = _build_shingle_sets(
        docs, width, min_similarity, orders, block_bytes
    )
    classes = _with_representatives(
        documents, sets.select("node", F.col("node").alias("component"))
    )
    members = materialize(_find_unresolved_buckets(_postings(sets, min_similarity), 0))
    edges = _verify_pairs(
        _passing_all_orders(_remaining_pairs(members, members), sets),
        sets,
        min_similarity,
    )
    class_ids = documents.groupBy("node").agg(F.min("doc_id").alias("name"))
    edges_with_ids = edges.join(class_ids, "node").join(
        class_ids.toDF("other", "other_name"), "other"
    )
    ids = F.sort_array(F.array("name", "other_name"))
    return (
        edges_with_ids.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
        ),
        classes.select("doc_id", F.col("leader.doc_id").alias("class_id")),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.75,
    orders: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_components` cluster, with all columns.

    Rows with the same id and text are deduplicated. A row with a null id is kept only if its
    cluster has no non-null id.
    """
    keys = ["doc_id", "text_key"]
    clustered = _assign_components(docs, width, threshold, orders, block_bytes)
    duplicates = (
        clustered.groupBy(*keys)
        .agg(
            F.count("*").alias("rows"),
            F.bool_and(F.col("leader") != _dedup_sort_key()).alias("goes"),
        )
        .filter("goes or rows > 1")
    )
    keyed = alias_passthrough_columns(
        docs, doc_id=F.col("doc_id").cast("long"), text_key=F.xxhash64("text")
    )
    duplicates = materialize(duplicates)
    flagged = lookup(keyed, duplicates, keys, "left", weight=F.col("rows"), stored=True)
    deduplicated = flagged.filter(F.col("goes").isNull())
    if not duplicates.filter(~F.col("goes")).isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(~F.col("goes")).dropDuplicates(keys)
        )
    return restore_passthrough_columns(docs, deduplicated)


def _dedup_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")


def _assign_components(
    docs: DataFrame, width: int, threshold: float, orders: int, block_bytes: int
) -> DataFrame:
    """Return each document with its component's representative in ``leader``."""
    min_similarity = _threshold_to_fraction(threshold)
    documents, sets = _build_shingle_sets(
        docs, width, min_similarity, orders, block_bytes
    )
    return _with_representatives(documents, _find_set_components(sets, min_similarity))


def _threshold_to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must lie in (0, 1], not at {threshold}")
    return Fraction(threshold).limit_denominator(10**6)


def _build_shingle_sets(
    docs: DataFrame, width: int, min_similarity: Fraction, orders: int, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their ``node`` (null if they cannot match) and each node's set."""
    if width < 1 or orders < 2:
        raise ValueError("need a positive width and two or more orders")
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text")
    blocks = TextBlocks(texts.toDF("doc_id", "text_key", "text"), block_bytes)
    profiles = materialize(shingle_profiles(blocks, width, min_similarity, orders))
    sets = materialize(
        profiles.filter(F.size("shared") > 0)
        .select("node", F.col("n_shingles").alias("size"), "shared", "prefixes")
        .dropDuplicates(["node"])
    )
    return profiles.select("doc_id", "text_key", "n_shingles", "node"), sets


def _with_representatives(documents: DataFrame, components: DataFrame) -> DataFrame:
    singletons = documents.filter(F.col("node").isNull()).withColumn(
        "leader", _dedup_sort_key()
    )
    clustered = with_component(documents.filter(F.col("node").isNotNull()), components)
    representatives = clustered.groupBy("component").agg(
        F.min(_dedup_sort_key()).alias("leader"), F.count("*").alias("members")
    )
    joined = lookup(clustered, representatives, ["component"], weight=F.col("members"))
    return singletons.union(joined.select(singletons.columns))


def _find_set_components(sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Compute the connected components of the distinct shingle sets."""
    members = _postings(sets, min_similarity)
    components = members.select("node", "component").limit(0)
    comparison_counts = []
    for iteration in count():
        members = materialize(_find_unresolved_buckets(members, iteration))
        unresolved = members.filter(F.col("component") != F.col("hub.component"))
        n_postings, n_comparisons = unresolved.agg(
            F.count("*"), F.sum("bucket_size")
        ).first()
        if not n_postings:
            return components
        if not iteration:
            comparison_budget = n_postings
        comparison_counts.append(n_comparisons)
        stalled = (
            iteration >= 2 and n_comparisons > _LEAST_PROGRESS * comparison_counts[-2]
        )
        is_last = stalled or n_comparisons <= comparison_budget
        pairs = (
            _remaining_pairs(unresolved, members)
            if is_last
            else _hub_pairs(unresolved, iteration)
        )
        edges = _verify_pairs(_passing_all_orders(pairs, sets), sets, min_similarity)
        components = connected_components(components.union(edges.drop("similarity")))
        if is_last:
            return components
        members = with_component(
            members.select("token", "node", "size", "room"), components
        )


def _postings(sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Build an inverted index with one row per set and token in its rarest-first prefix.

    Positional filter: the overlap of two sets is bounded by the number of tokens from their first
    common token onward. ``room`` is the largest size of the other set for which that bound still
    meets the threshold.
    """
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    prefix = F.slice("shared", 1, F.size(F.col("prefixes")[0]))
    with_prefix = sets.withColumns({"n_shared": F.size("shared"), "prefix": prefix})
    tokens = with_prefix.select("*", F.posexplode("prefix").alias("place", "token"))
    max_match_size = F.expr(
        f"bigint(n_shared - place) * {numerator + denominator} div {numerator} - size"
    )
    initial_component = F.col("node").alias("component")
    return tokens.select(
        "token", "node", "size", max_match_size.alias("room"), initial_component
    )


def _find_unresolved_buckets(members: DataFrame, iteration: int) -> DataFrame:
    """Return members of multi-component buckets, with a ``hub`` from the bucket's largest component.

    The first hub is the set with the least unique content, usually the original document. Later
    hubs are chosen at random so that one unrepresentative set cannot stop a cluster from merging.
    """
    hub_score = (
        F.xxhash64("token", "node", F.lit(iteration))
        if iteration
        else F.expr("room / size")
    )
    component_stats = members.groupBy("token", "component").agg(
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.max(
            F.struct(hub_score.alias("merit"), "node", "size", "room", "component")
        ).alias("hub"),
    )
    buckets = component_stats.groupBy("token").agg(
        F.count("*").alias("components"),
        F.sum("members").alias("bucket_size"),
        F.min("smallest").alias("smallest"),
        F.max(F.struct("members", "hub"))["hub"].dropFields("merit").alias("hub"),
    )
    unresolved_buckets = buckets.filter("components > 1").drop("components")
    # Salt the join because AQE cannot split a skewed key when one side is an aggregate.
    joined = lookup(
        members,
        unresolved_buckets,
        ["token"],
        weight=F.col("bucket_size"),
        rows_per_salt=_MEMBERS_PER_SALT,
    )
    return joined.filter("room >= smallest").drop("smallest")


def _hub_pairs(unresolved: DataFrame, iteration: int) -> DataFrame:
    """Pair each set with one hub: from its largest bucket at first, then from a random bucket."""
    priority = (
        F.xxhash64("token", "node", F.lit(iteration))
        if iteration
        else F.col("bucket_size")
    )
    selected_hub = F.max(F.struct(priority, F.col("hub.node").alias("other")))["other"]
    candidates = unresolved.filter("room >= hub.size and hub.room >= size")
    return candidates.groupBy("node").agg(selected_hub.alias("other"))


def _remaining_pairs(unresolved: DataFrame, members: DataFrame) -> DataFrame:
    """Return all cross-component candidate pairs within each bucket, salting large buckets."""
    n_salts = ceil_div(F.col("bucket_size"), _MEMBERS_PER_SALT)
    posting = F.struct("node", "size", "room", "component")
    left = unresolved.select(
        "token", F.explode(index_range(n_salts)).alias("salt"), posting.alias("a")
    )
    right = members.select(
        "token", F.pmod("node", n_salts).alias("salt"), posting.alias("b")
    )
    return (
        left.join(right, ["token", "salt"])
        .filter("a.component != b.component and a.room >= b.size and b.room >= a.size")
        .select(F.least("a.node", "b.node"), F.greatest("a.node", "b.node"))
        .toDF("node", "other")
        .distinct()
    )


def _passing_all_orders(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep pairs whose prefixes overlap under every ordering, without shuffling the full sets."""
    overlaps = F.zip_with("a.prefixes", "b.prefixes", F.arrays_overlap)
    candidates = _join_set_columns(pairs, sets, "prefixes").filter(
        F.array_min(overlaps)
    )
    return candidates.select("node", "other")


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    overlap = F.size(F.array_intersect("a.shared", "b.shared")).cast("long")
    total_size = F.col("a.size") + F.col("b.size")
    is_similar = overlap * (numerator + denominator) >= numerator * total_size
    matches = _join_set_columns(pairs, sets, "size", "shared").filter(is_similar)
    return matches.select(
        "node", "other", (overlap / (total_size - overlap)).alias("similarity")
    )


def _join_set_columns(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Join the given columns of both sets onto each pair, as the structs ``a`` and ``b``.

    The hub side is joined last, when the rows are wide enough for AQE to split skew by size.
    """
    set_structs = sets.select("node", F.struct(*columns))
    return pairs.join(set_structs.toDF("node", "a"), "node").join(
        set_structs.toDF("other", "b"), "other"
    )
