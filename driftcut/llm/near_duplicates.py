"""Near-duplicate clustering using Order MinHash buckets and banded alignment.

Any two similar texts in a bucket end up in the same class, without enumerating all of the bucket's pairs.
Exact duplicates are first collapsed into one vertex. Each bucket is then split into bounded-size blocks that
emit only a spanning forest of their closest pairs, which resolves groups of near duplicates with a linear
number of alignments. Members still outside their bucket's largest class are then compared with the rest.

Pages generated from one template can form a hot bucket without being similar. For these buckets, shingles
are counted first, and texts that share too few with all other classes combined are pruned before comparison.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
    xxhash64,
)

from driftcut.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    hint_shuffle_hash,
    keyed,
    restore_input_rows,
    join_findings,
)
from driftcut.llm.edit_bounds import (
    PROFILE_SCHEMA,
    crossing_pairs,
    pairs_by_block,
    spanning_forest,
)
from driftcut.llm.order_minhash import SHINGLE_SCHEMA, SKETCH_SCHEMA, OrderMinHash
from driftcut.operators.components import label_components_from_links
from driftcut.operators.skew import find_hot_keys, salted_join, salted_join_by_counts
from driftcut.settings import Setting
from driftcut.workspace import Scratch, store

# Target number of bucket members processed together in one block.
BLOCK_ROWS = Setting("spark.driftcut.bucketBlockRows", 1024)

# Above this many blocks of ``outsider`` rows, a bucket's shingles take less space than its replicated profiles.
_CROWD_BLOCKS = 8

_PAIRS = "src bigint, dst bigint"


def _deduplicate_texts(sketches: DataFrame) -> DataFrame:
    """Return one row per content hash, with a ``vertex_id``, ``buckets``, ``copies`` count and ``first`` document."""
    return (
        sketches.groupBy("content")
        .agg(
            F.min(struct(isnull("doc_id").alias("anonymous"), *DOC_KEY)).alias("first"),
            expr("count(1) AS copies"),
            expr("any_value(buckets) AS buckets"),
        )
        .withColumn("vertex_id", monotonically_increasing_id())
    )


def _build_bucket_members(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``vertex_id``, ``bucket`` and bucket ``size`` for buckets with more than one text.

    Buckets with identical members are deduplicated. If the members span several blocks, a second bucket
    is kept: it partitions them differently, which connects the first bucket's per-block spanning forests.
    """
    memberships = texts.selectExpr("vertex_id", "explode(buckets) AS bucket")
    second_bucket = f"if(size > {BLOCK_ROWS.get(texts.sparkSession)}, highest, lowest)"
    buckets = (
        memberships.groupBy("bucket")
        .agg(expr("count(1) AS size"), expr("bit_xor(xxhash64(vertex_id)) AS members"))
        .filter("size > 1")
        .groupBy("size", "members")
        .agg(expr("min(bucket) AS lowest"), expr("max(bucket) AS highest"))
        .selectExpr(
            "size", f"explode(array_distinct(array(lowest, {second_bucket}))) AS bucket"
        )
    )
    return salted_join_by_counts(
        memberships, scratch.store(buckets), ["bucket"], "size"
    )


def _get_candidate_texts(
    docs: DataFrame, texts: DataFrame, members: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return ``vertex_id``, ``buckets``, ``text`` and ``profile`` for texts that share a bucket with another."""
    representatives = texts.select("vertex_id", "buckets", "first.*").join(
        members, "vertex_id", "left_semi"
    )
    candidates = (
        keyed(docs)
        .join(hint_shuffle_hash(representatives), DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .select("vertex_id", "buckets", "text")
    )
    return candidates.mapInArrow(
        method.profile,
        f"vertex_id bigint, buckets array<bigint>, text string, {PROFILE_SCHEMA}",
    )


def _assign_blocks(members: DataFrame, count: str) -> tuple[Column, Column]:
    """Return a member's block id and all block ids when ``count`` bucket members are hash-partitioned into blocks."""
    num_blocks = f"ceil({count} / {BLOCK_ROWS.get(members.sparkSession)})"
    return expr(f"pmod(xxhash64(vertex_id, bucket), {num_blocks})"), expr(
        f"sequence(0L, {num_blocks} - 1)"
    )


def _generate_candidate_pairs(
    blocks: DataFrame, choose: Callable, method: OrderMinHash
) -> DataFrame:
    sorted_blocks = blocks.repartition("block").sortWithinPartitions(
        "block", "vertex_id"
    )
    return sorted_blocks.mapInArrow(
        partial(pairs_by_block, choose=choose, max_share=method.edit_share), _PAIRS
    ).distinct()


def _find_closest_pairs(members: DataFrame, method: OrderMinHash) -> DataFrame:
    block_id, _ = _assign_blocks(members, "size")
    blocks = members.select(
        xxhash64("bucket", block_id).alias("block"), "vertex_id", "profile"
    )
    return _generate_candidate_pairs(blocks, spanning_forest, method)


def _remaining_pairs(members: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return candidate pairs between each ``outsider`` and the members of its bucket in another ``class``.

    Rows are replicated over a grid, with one key per combination of an ``outsider`` block and a member block.
    """
    (grid_row, all_rows), (grid_column, all_columns) = _assign_blocks(
        members, "outsiders"
    ), _assign_blocks(members, "size")

    def build_cell(row: Column, column: Column, probe: bool) -> Column:
        return struct(
            xxhash64("bucket", row, column).alias("block"), lit(probe).alias("probe")
        )

    probe_cells = transform(
        all_columns, lambda column: build_cell(grid_row, column, probe=True)
    )
    member_cells = transform(
        all_rows, lambda row: build_cell(row, grid_column, probe=False)
    )
    cells = when(col("outsider"), concat(probe_cells, member_cells)).otherwise(
        member_cells
    )
    blocks = members.select(
        "vertex_id", "class", "bucket", "buckets", "profile", inline(cells)
    )
    return _generate_candidate_pairs(blocks, crossing_pairs, method)


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Filter the materialized ``pairs`` to those whose texts meet the similarity threshold."""
    endpoints = pairs.selectExpr("explode(array(src, dst)) AS vertex_id")
    hot_keys = find_hot_keys(
        endpoints.groupBy("vertex_id").count(), ["vertex_id"], "count"
    )
    for side in ("src", "dst"):
        pairs = salted_join(
            pairs,
            candidates.selectExpr(f"vertex_id AS {side}", f"text AS {side}_text"),
            [side],
            hot_keys,
        )
    return pairs.mapInArrow(method.verify, _PAIRS)


def _label_classes(edges: DataFrame) -> DataFrame:
    return label_components_from_links(edges).selectExpr(
        "vertex_id", "component_id AS class"
    )


def _join_classes(vertices: DataFrame, classes: DataFrame) -> DataFrame:
    return vertices.join(classes, "vertex_id", "left").withColumn(
        "class", coalesce("class", "vertex_id")
    )


def _find_unresolved_buckets(
    members: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the buckets that span several classes, and their members.

    The ``outsider`` column flags members that are not in their bucket's largest class.
    """
    memberships = scratch.store(members.select("vertex_id", "bucket", "class"))
    buckets = scratch.store(
        memberships.groupBy("bucket", "class")
        .count()
        .groupBy("bucket")
        .agg(expr("sum(count) AS size"), expr("max(struct(count, class)) AS largest"))
        .selectExpr(
            "bucket",
            "size",
            "size - largest.count AS outsiders",
            "largest.class AS largest",
        )
        .filter("outsiders > 0")
    )
    return buckets, salted_join_by_counts(
        memberships, buckets, ["bucket"], "size"
    ).selectExpr("*", "class != largest AS outsider")


def _find_matchable_texts(
    texts: DataFrame, method: OrderMinHash, scratch: Scratch
) -> DataFrame:
    """Return the ``vertex_id`` of texts that share enough shingles with other classes to possibly match."""
    shingles = texts.mapInArrow(
        method.list_shingles, f"vertex_id bigint, class bigint, {SHINGLE_SCHEMA}"
    )
    shared_shingles = scratch.store(
        shingles.groupBy("shingle")
        .agg(expr("count(1) AS uses"), expr("min(class) < max(class) AS shared"))
        .filter("shared")
    )
    matches = salted_join_by_counts(
        shingles.drop("class"), hint_shuffle_hash(shared_shingles), ["shingle"], "uses"
    )
    return (
        matches.groupBy("vertex_id", "needed")
        .count()
        .filter("count >= needed")
        .select("vertex_id")
    )


def _prune_bucket_members(
    members: DataFrame, candidates: DataFrame, method: OrderMinHash, scratch: Scratch
) -> DataFrame:
    """Return the members of unresolved buckets, dropping those in hot buckets that cannot match another class."""
    buckets, unresolved = _find_unresolved_buckets(members, scratch)
    is_hot = col("outsiders") > _CROWD_BLOCKS * BLOCK_ROWS.get(members.sparkSession)
    if buckets.filter(is_hot).isEmpty():
        return unresolved
    hot_members = unresolved.filter(is_hot)
    texts = candidates.join(
        hint_shuffle_hash(hot_members.select("vertex_id", "class").distinct()),
        "vertex_id",
    )
    matchable_ids = _find_matchable_texts(
        texts.select("vertex_id", "class", "text"), method, scratch
    )
    matchable_members = hot_members.join(matchable_ids, "vertex_id", "left_semi")
    _, pruned_members = _find_unresolved_buckets(
        unresolved.filter(~is_hot).unionByName(matchable_members), scratch
    )
    return pruned_members


def _cluster_similar_texts(
    docs: DataFrame, texts: DataFrame, method: OrderMinHash, scratch: Scratch
) -> DataFrame:
    """Return ``vertex_id`` and ``class`` for texts that have at least one near duplicate."""
    members = scratch.store(_build_bucket_members(texts, scratch))
    candidates = scratch.store(_get_candidate_texts(docs, texts, members, method))
    profiles = candidates.drop("text")
    closest_pairs = scratch.store(
        _find_closest_pairs(members.join(profiles, "vertex_id"), method)
    )
    classes = _label_classes(
        scratch.store(_verify_pairs(closest_pairs, candidates, method))
    )
    unresolved = _prune_bucket_members(
        _join_classes(members, classes), candidates, method, scratch
    )
    remaining_pairs = _remaining_pairs(unresolved.join(profiles, "vertex_id"), method)
    new_edges = scratch.store(
        _verify_pairs(scratch.store(remaining_pairs), candidates, method)
    )
    class_edges = classes.selectExpr("class AS src", "vertex_id AS dst").filter(
        "src < dst"
    )
    return (
        classes if new_edges.isEmpty() else _label_classes(new_edges.union(class_edges))
    )


def _assign_duplicate_classes(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return ``DOC_KEY``, ``doc_id``, ``class_size`` and the class's ``first`` document for every row."""
    keyed_docs = keyed(docs, expr("bigint(doc_id) AS doc_id"))
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.store(
            keyed_docs.mapInArrow(
                method.sketch, f"{DOC_KEY_SCHEMA}, doc_id bigint, {SKETCH_SCHEMA}"
            )
        )
        texts = scratch.store(_deduplicate_texts(sketches))
        clustered = _join_classes(
            texts.drop("buckets"), _cluster_similar_texts(docs, texts, method, scratch)
        )
        class_stats = clustered.groupBy("class").agg(
            expr("min(first) AS first"), expr("sum(copies) AS class_size")
        )
        content_classes = salted_join_by_counts(
            clustered.drop("first"), scratch.store(class_stats), ["class"], "class_size"
        )
        hot_keys = find_hot_keys(texts, ["content"], "copies")
        doc_classes = salted_join(
            sketches.select(*DOC_KEY, "doc_id", "content"),
            content_classes,
            ["content"],
            hot_keys,
        )
        return store(
            doc_classes.select(*DOC_KEY, "doc_id", "class_size", "first"),
            "duplicate-classes",
        )


def duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for each row of ``docs`` (``doc_id``, ``text``).

    A class is a connected component of near duplicates, identified by its smallest document id.
    Null and blank texts count as duplicates of each other, as do repeated rows. Long texts are compared
    in full. Rows with null or duplicate ids are clustered by their own text; a class with only null ids
    has a null ``class_id``. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_duplicate_classes(docs, method).selectExpr(
        "doc_id", "if(first.anonymous, NULL, first.id) AS class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one row with the smallest id from each class of ``duplicate_classes``, preserving all columns."""
    representatives = (
        _assign_duplicate_classes(docs, method)
        .filter("id = first.id AND variant = first.variant")
        .select(*DOC_KEY)
    )
    return restore_input_rows(
        join_findings(
            docs, hint_shuffle_hash(representatives), "left_semi"
        ).dropDuplicates(DOC_KEY)
    )
