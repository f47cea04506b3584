"""Links between similar rows: found inside shared buckets, counted, and joined to groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.shared import likely_matches, sent_if_small
from emporium.session import saved


# Rows of one bucket that are compared at a time; a fuller bucket is dealt out in
# pairs of parts of this size.
PART_ROWS = 500

Similar = Callable[[list], tuple[np.ndarray, np.ndarray]]


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """For each node the buckets in which it has to be compared with others.

    ``nodes`` has node and buckets (an array with one bucket for each table, all
    tables' buckets being different numbers). Buckets of a single node are left
    out, and of several buckets with the very same nodes only one stays.
    Returns node and wanted (an array of buckets); nodes without any are left out.
    """
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    return wanted_by_node(members.join(different_buckets(bucket_sizes(members)), "bucket"))


def bucket_sizes(members: DataFrame) -> DataFrame:
    """The buckets of several nodes: bucket, n (its nodes) and who (equal for the very same nodes).

    ``members`` has node and bucket.
    """
    return (members.groupBy("bucket")
            .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("who"))
            .filter("n > 1"))


def different_buckets(sizes: DataFrame) -> DataFrame:
    """bucket and n of one bucket for each set of nodes, from :func:`bucket_sizes`."""
    return sizes.groupBy("n", "who").agg(F.min("bucket").alias("bucket")).select("bucket", "n")


def wanted_by_node(members: DataFrame) -> DataFrame:
    """node and wanted, all buckets of a node with their sizes, from rows of node, bucket and n."""
    return members.groupBy("node").agg(F.collect_set(F.struct("bucket", "n")).alias("wanted"))


def _dealt(nodes: DataFrame, *columns: str) -> DataFrame:
    """The nodes of each bucket, sorted together in cells of at most about two parts' rows.

    ``nodes`` has node, wanted (from :func:`shared_buckets`) and ``columns``. Returns bucket,
    low and high (the parts of the bucket that meet in the cell), part, node, n (nodes in
    the bucket) and the columns.
    """
    return (nodes.select("node", *columns, F.explode("wanted").alias("at"))
            .withColumn("parts", F.ceil(F.col("at.n") / PART_ROWS))
            .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select(F.col("at.bucket").alias("bucket"), F.least("part", "other").alias("low"),
                    F.greatest("part", "other").alias("high"), "part", "node", F.col("at.n").alias("n"), *columns)
            .repartition("bucket", "low", "high")
            .sortWithinPartitions("bucket", "low", "high", "node"))


def likely_buckets(nodes: DataFrame, may_link: Similar) -> DataFrame:
    """For each node the buckets in which it may have a link.

    ``nodes`` has node, wanted and sketch. ``may_link`` gets the sketches of a cell and
    returns the positions of the pairs that have to be compared exactly. Returns node and
    wanted, as :func:`shared_buckets` does.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _runs(batches, 3):
            first, second = may_link(cell.column("sketch").to_pylist())
            part = cell.column("part").to_numpy()
            if cell.column("low")[0] != cell.column("high")[0]:
                across = part[first] != part[second]
                first, second = first[across], second[across]
            paired = np.unique(np.concatenate([first, second]))
            if len(paired):
                found = cell.select(["node", "bucket", "n"]).take(pa.array(paired)).combine_chunks()
                yield from found.to_batches()

    return (_dealt(nodes, "sketch").mapInArrow(compare, "node long, bucket long, n long")
            .groupBy("node").agg(F.collect_set(F.struct("bucket", "n")).alias("wanted")))


def links_in_buckets(nodes: DataFrame, similar: Similar) -> DataFrame:
    """Compares the nodes of each bucket with each other.

    ``nodes`` has node, copies (rows it stands for), buckets, wanted (from
    :func:`shared_buckets`) and item. ``similar`` gets the items of one bucket and
    returns the positions of its linked pairs, as two arrays. Pairs never become
    rows: for each bucket, a node with links yields n_links (copies linked to it; a
    pair that meets in several buckets counts in the first) and root (the smallest
    node it is joined to by the bucket's links).
    """
    own_wanted = F.transform("buckets", lambda b: F.when(F.array_contains(F.col("wanted.bucket"), b), b).otherwise(0))
    dealt = _dealt(nodes.withColumn("buckets", own_wanted), "copies", "buckets", "item")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _runs(batches, 3):
            if cell.num_rows < 2:
                continue
            first, second = similar(cell.column("item").to_pylist())
            part = cell.column("part").to_numpy()
            if cell.column("low")[0] != cell.column("high")[0]:
                across = part[first] != part[second]
                first, second = first[across], second[across]
            own = np.array(cell.column("buckets").to_pylist())
            bucket, fresh = cell.column("bucket")[0].as_py(), np.zeros(len(first), bool)
            for at in range(0, len(first), 50_000):
                a, b = own[first[at:at + 50_000]], own[second[at:at + 50_000]]
                place = ((a == b) & (a != 0)).argmax(axis=1)
                fresh[at:at + 50_000] = a[np.arange(len(a)), place] == bucket
            first, second = first[fresh], second[fresh]
            if not len(first):
                continue
            copies, node = cell.column("copies").to_numpy(), cell.column("node").to_numpy()
            n_links = np.zeros(len(node), np.int64)
            np.add.at(n_links, first, copies[second])
            np.add.at(n_links, second, copies[first])
            linked = np.flatnonzero(n_links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[linked]), pa.array(n_links[linked]), pa.array(node[_roots(len(node), first, second)[linked]])],
                names=["node", "n_links", "root"])

    return dealt.mapInArrow(compare, "node long, n_links long, root long")


def _runs(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """The rows that share their first ``n_keys`` columns, from batches sorted by these."""
    open_rows: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy() for i in range(n_keys)], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if last is not None and tuple(keys[a]) != last:
                yield pa.Table.from_batches(open_rows)
                open_rows = []
            last = tuple(keys[a])
            open_rows.append(batch.slice(a, b - a))
    if open_rows:
        yield pa.Table.from_batches(open_rows)


def _roots(n: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each of n rows, the first row that the links join it to."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, first, before[second])
        np.minimum.at(root, second, before[first])
        root = root[root]
        if (root == before).all():
            return root


def joined_groups(links: DataFrame) -> DataFrame:
    """Connected components: (node, component: its smallest node) for all linked nodes but these.

    ``links`` has node and root. Each round hangs every node's neighbours on the
    smallest one, first the larger neighbours, then the smaller ones, until nothing
    changes; the rounds grow with the logarithm of the number of nodes.
    """
    higher, lower = F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    edges = saved(links.filter("node != root").select(higher, lower).distinct(), "links")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        large = (both.join(least, "node").filter("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .filter("node != root").unionByName(least.withColumnRenamed("least", "root")).distinct())
        edges = saved(small, "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == mark:
            return edges.withColumnRenamed("root", "component")
        mark = now


def linked_groups(signed: DataFrame, similar: Similar, item: Column, id_name: str, may_link: Similar | None = None,
                  choose: Callable[[DataFrame], DataFrame] = shared_buckets) -> DataFrame:
    """Groups the rows of ``signed`` by the links that ``similar`` finds between them.

    ``signed`` is a stored table of record (a struct with the id), row (a number of
    its own for each row), copy (equal for equal contents, NULL for rows that link
    with nothing) and buckets. Equal contents are compared once, as one node, in the
    buckets that ``choose`` picks for it.

    Returns record, n_links (other rows linked directly), group_id (the smallest id
    in the group, NULL only if none of its rows has one) and kept (true for one row
    of each group: that of the smallest id).
    """
    own_id = F.col("record").getField(id_name)
    order = F.struct(own_id.isNull().alias("none"), own_id.alias("id"), "row")
    # What the choice of buckets needs is stored with the contents, so it is shuffled once.
    signs = ["buckets", *["sketch"] * bool(may_link)]
    contents = saved(signed.filter("copy IS NOT NULL").groupBy("copy").agg(
        F.min("row").alias("node"), F.count("*").alias("copies"), F.min(order).alias("first"),
        *[F.min_by(c, "row").alias(c) for c in signs]), "contents")
    wanted = choose(contents.select("node", "buckets"))
    if may_link:
        wanted = likely_buckets(contents.select("node", "sketch").join(wanted, "node"), may_link)
    wanted = saved(wanted, "wanted-buckets")
    # Most contents meet no other one; theirs need not be shuffled.
    met = (likely_matches(signed.withColumn("node", F.col("row")), wanted, "node")
           .select("node", "buckets", item.alias("item")))
    found = saved(links_in_buckets(met.join(wanted.join(contents.select("node", "copies"), "node"), "node"), similar), "found-links")
    groups = (contents.join(joined_groups(found), "node", "left")
              .join(found.groupBy("node").agg(F.sum("n_links").alias("others")), "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    # Only groups of several texts need a common one; stored first, so that a large group is split over tasks.
    keepers = groups.filter("others IS NOT NULL").groupBy("component").agg(F.min("first").alias("keeper"))
    placed = groups.join(sent_if_small(keepers, "group-keepers"), "component", "left").select(
        "copy", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("keeper", "first").alias("keeper"))
    return signed.select("record", "row", "copy").join(placed, "copy", "left").select(
        "record", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("keeper").isNull(), own_id).otherwise(F.col("keeper.id")).alias("group_id"),
        F.coalesce(F.col("keeper.row") == F.col("row"), F.lit(True)).alias("kept"))
