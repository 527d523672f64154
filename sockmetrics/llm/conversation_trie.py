"""Prefix trie of conversations, with the totals of every subtree by parallel tree contraction.

Conversations that open with the same turns share the trie's nodes.  A node is
named by the sum of the hashes of its (position, turn) pairs, about 93 bits, so
that a conversation of any length is keyed by running sums and never gathered.

Subtree totals take rounds of joins, as many as the logarithm of the longest
path.  A round rakes all leaves, adding their totals to their parents, and
compresses chains: where a node has a single child, the child may be tied to
the node's parent instead.  Once every node is gone, the compressed ones are put
back from the last round to the first, each with its child's total and its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sockmetrics.operators.running import running_sums

#: A conversation's turns are taken in ranges of so many turn numbers.
TURNS_AT_ONCE = 1024
#: A part of a node's name; two of them fit a decimal of 28 digits, whose sums fit 38.
_HALF = 10**14
_NAME = "decimal(38,0)"


def steps(turns: DataFrame) -> DataFrame:
    """The turns of ``turns`` (conv_id, turn, role, text) as narrow rows: two hashes in place of role and text.

    A null role or text counts as empty.  Rows without a conv_id are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), F.xxhash64(role, text).alias("hash"),
        F.xxhash64(F.lit(1), role, text).alias("hash2"), F.length(text).cast("bigint").alias("chars"))


def numbered(steps: DataFrame) -> DataFrame:
    """Add ``depth``, the position from 1 in order of ``turn``, null first; turns of the same number go by their hashes."""
    order = [F.col("turn").asc_nulls_first(), F.col("hash"), F.col("hash2")]
    return running_sums(steps, ["conv_id"], order, F.floor(F.col("turn") / TURNS_AT_ONCE), {"depth": F.lit(1).cast("bigint")})


def _named(places: DataFrame) -> DataFrame:
    """Add ``node``, the name of the conversation's first ``depth`` turns, and that of its parent."""
    first, second = (F.pmod(F.xxhash64(F.lit(i), "depth", "hash", "hash2"), F.lit(_HALF)).cast("decimal(14,0)") for i in (1, 2))
    own = (first * F.lit(_HALF).cast("decimal(15,0)") + second).cast("decimal(28,0)")
    sums = running_sums(places.withColumn("own", own), ["conv_id"], [F.col("depth")], F.floor(F.col("depth") / TURNS_AT_ONCE), {"node": F.col("own")})
    node = F.col("node").cast(_NAME)
    return sums.select("conv_id", "depth", "chars", node.alias("node"), (node - F.col("own")).cast(_NAME).alias("parent"))


def _coin(node: Column, depth: Column, round_: int, bits: int) -> Column:
    """Picks about every other node of a chain: by the bits of its depth, then at random."""
    picked = F.shiftright(depth, round_) if round_ < bits else F.xxhash64(F.lit(round_), node)
    return picked.bitwiseAND(F.lit(1).cast("bigint")) == 1


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """(node, leaves, saved) summed over each node's subtree.

    ``nodes`` has node, parent (null for the root), depth, n_children and the
    node's own ``saved``.
    """
    zero = F.lit(0).cast("bigint")
    active = nodes.select(
        "node", "parent", "depth", F.col("n_children").alias("open"), (F.col("n_children") == 0).cast("bigint").alias("leaves"), "saved",
        zero.alias("up_leaves"), zero.alias("up_saved")).checkpoint()
    bits = int(nodes.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]).bit_length()
    leaf, rounds, left = F.col("open") == 0, [], active.count()
    while left:
        sent = {c: F.sum(F.when(leaf, F.col(c) + F.col(f"up_{c}")).otherwise(0)).alias(f"add_{c}") for c in ("leaves", "saved")}
        below = active.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(leaf).alias("raked"), *sent.values(),
            F.min(F.when(~leaf, F.struct("node", "depth", "up_leaves", "up_saved"))).alias("child"))
        picked = _coin(F.col("node"), F.col("depth"), len(rounds), bits) & ~_coin(F.col("child.node"), F.col("child.depth"), len(rounds), bits)
        inner = active.where(~leaf).join(below, "node").select(
            "node", "parent", "depth", (F.col("open") - F.col("raked")).alias("open"), "up_leaves", "up_saved",
            *[(F.col(c) + F.col(f"add_{c}")).alias(c) for c in ("leaves", "saved")], "child")
        inner = inner.withColumn("via", F.when((F.col("open") == 1) & F.col("parent").isNotNull() & picked, F.col("child.node"))).checkpoint()
        compressed = inner.where("via is not null").select(
            "node", "parent", "via", "up_leaves", "up_saved", *[(F.col(c) + F.col(f"child.up_{c}")).alias(c) for c in ("leaves", "saved")])
        moved = compressed.select(
            F.col("via").alias("node"), F.col("parent").alias("new_parent"), *[(F.col(c) + F.col(f"up_{c}")).alias(f"new_{c}") for c in ("leaves", "saved")])
        rounds.append((active.where(leaf), compressed))
        active = inner.where("via is null").join(moved, "node", "left").select(
            "node", F.coalesce("new_parent", "parent").alias("parent"), "depth", "open", "leaves", "saved",
            *[F.coalesce(f"new_{c}", f"up_{c}").alias(f"up_{c}") for c in ("leaves", "saved")]).checkpoint()
        left = active.count()
    return _expanded(rounds, nodes)


def _expanded(rounds: list[tuple[DataFrame, DataFrame]], nodes: DataFrame) -> DataFrame:
    """The totals of raked nodes, and of compressed ones by way of the child that outlived them."""
    columns = ["node", "leaves", "saved"]
    totals = nodes.select("node", F.lit(0).cast("bigint").alias("leaves"), "saved").limit(0)
    for raked, compressed in reversed(rounds):
        if compressed.isEmpty():
            totals = totals.union(raked.select(*columns))
            continue
        later = totals.select(F.col("node").alias("via"), *[F.col(c).alias(f"via_{c}") for c in columns[1:]])
        back = compressed.join(later, "via").select("node", *[(F.col(c) + F.col(f"via_{c}")).alias(c) for c in columns[1:]])
        totals = totals.union(raked.select(*columns)).union(back.checkpoint())
    return totals


def _ends(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node: the digest of its conv_ids as decimals, ascending and comma-joined.

    Ids are joined in ranges of 4,096 first, and a node's ranges pass through
    the digest one by one, so that memory doesn't grow with the node.
    """
    ranges = ends.groupBy("node", F.shiftright("conv_id", 12).alias("range")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids")).select(
        F.col("node").cast("string").alias("node"), "range", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == name:
                    digest.update(b",")
                else:
                    done += [(name, digest.hexdigest())] if name else []
                    name, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["node", "ends_sha256"])
        if name:
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    in_order = ranges.repartition("node").sortWithinPartitions("node", "range")
    return in_order.mapInArrow(digests, "node string, ends_sha256 string").withColumn("node", F.col("node").cast(_NAME))


def trie(steps: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``steps``.

    A node stands for its first ``depth`` turns, which conversation ``conv_id``,
    its smallest member, has too; the root has depth 0.  ``n_convs`` counts the
    members, ``n_children`` the children, ``n_leaves`` the childless nodes of the
    subtree, and ``saved_tokens`` what a cache of shared openings saves there: of
    each node, its last turn's characters for every member but one.
    ``ends_sha256`` digests the members that end at the node.

    ``conversations`` may name (conv_id) conversations without turns, which are
    members of the root alone.  Repeated rows are turns of their own.  Without
    any conversation there is no node.
    """
    places = _named(numbered(steps.checkpoint()).checkpoint()).checkpoint()
    ids = places.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")))
    ids = ids.distinct().checkpoint()
    ends = ids.select("conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast(_NAME).alias("node")).union(places.select("conv_id", "depth", "node"))
    ends = ends.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    shared = places.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.count("*").alias("n_convs"), F.min("chars").alias("chars"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast(_NAME).alias("node"), "conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(None).cast(_NAME).alias("parent"), "n_convs", F.lit(0).cast("bigint").alias("chars"))
    nodes = root.unionByName(shared).checkpoint()
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0).cast("bigint")), "saved": (F.col("n_convs") - 1) * F.col("chars")}).checkpoint()
    found = nodes.join(subtree_totals(nodes).withColumnRenamed("saved", "saved_tokens"), "node").join(_ends(ends), "node", "left")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return found.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
