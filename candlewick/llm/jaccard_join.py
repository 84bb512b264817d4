"""Exact near-duplicate join: texts whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

Two linked sets share a shingle among the rarest quarter of each, so an index
of those shingles finds every pair.  Set relations keep the work in proportion
to the corpus, also within large groups of copies:

- Equal sets are one node, however many documents have them.
- In each index list, every set is compared with a pivot of the list, and with
  another one if it isn't in that pivot's component.
- The sets that are still apart from their pivot's component meet the others of
  its lists in one cluster, cut into blocks of bounded size.  A task compares the
  sets of two blocks.  What a set shares with all others it derives from the
  answers of the most similar set before it, by looking up only the members in
  which the two differ.  Index entries are compared first, and whole sets only
  where these leave room for a link.  No row is made for a pair that isn't linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components, near_labels
from candlewick.llm.text_arrays import NON_SPACE, Words, mixed, shingles, signed, slices, with_fields
from candlewick.plans.tables import work_dir

WORDS = 5
PERCENT = 75
#: As many document ids as are sent to all tasks at once, 16 bytes each; beyond, they are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: The counts of shingles have at most 2 ** SLOT_BITS slots, so that the tasks' and the driver's memory doesn't grow with the corpus.
SLOT_BITS = 22
#: Rounds of comparison with pivots before the remaining sets are compared in clusters.
TURNS = 2
#: Sets in a block of a cluster, and members of these sets together, one larger set aside.
BLOCK_SETS, BLOCK_MEMBERS = 512, 1_000_000


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text is one shingle, an empty or null one has none."""
    for _, data, offsets in slices(column):
        words = Words(data, offsets, NON_SPACE)
        hashes = words.hashes()
        grams = shingles(hashes, WORDS)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            values = np.sort(grams[a : b - WORDS + 1]) if b - a >= WORDS else shingles(hashes[a:b], max(b - a, 1))
            yield values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def set_name(values: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(signed(mixed(np.add.reduce(mixed(values ^ np.uint64(len(values))), keepdims=True)))[0])


def slot_bits(sets: int) -> int:
    """Bits of a slot's number in the counts for so many sets: about 16 slots a set, as far as SLOT_BITS goes.

    More shingles in a slot only blur which ones are rare; the pairs found are the same.
    """
    return min(max(sets.bit_length() + 4, 12), SLOT_BITS)


def shingle_levels(documents: DataFrame, bits: int, shingles: int) -> np.ndarray:
    """How common shingles are in each of ``2 ** bits`` slots by their hash, as one byte a slot.

    Slots whose count chance explains are all alike, at 0.  ``shingles`` is the number in all documents.
    """
    mean = max(shingles / (1 << bits), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        for batch in batches:
            held = [np.zeros(0, np.uint64)]
            for values in shingle_sets(batch[0]):
                held.append(values)
                if len(held) == 2000:
                    total += np.bincount(np.concatenate(held) >> np.uint64(64 - bits), minlength=1 << bits)
                    held = held[:1]
            total += np.bincount(np.concatenate(held) >> np.uint64(64 - bits), minlength=1 << bits)
        parts = total.astype("<u4").reshape(-1, 1 << 12)
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(len(parts)), pa.int32()), "counts": pa.array([x.tobytes() for x in parts], pa.binary())})

    def summed(table):
        total = sum(np.frombuffer(x.as_py(), "<u4").astype(np.int64) for x in table["counts"])
        levels = np.log2(np.maximum((total - mean) / (2 * np.sqrt(mean)), 1)).astype(np.uint8)
        return pa.table({"part": table["part"][:1], "levels": pa.array([levels.tobytes()], pa.binary())})

    found = documents.select("text").mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(summed, "part int, levels binary")
    return np.concatenate([np.frombuffer(row["levels"], np.uint8) for row in found.orderBy("part").collect()] or [np.zeros(1 << bits, np.uint8)])


def rare_shingles(documents: DataFrame, bits: int, shingles: int) -> DataFrame:
    """(token, node, size): the rarest shingles of each set, enough for any two linked sets to share one."""
    # The more often a slot occurs, the later its shingles are in order.
    levels = documents.sparkSession.sparkContext.broadcast(shingle_levels(documents, bits, shingles))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, nodes, sizes, seen = [np.zeros(0, np.uint64)], [], [], set()
            for values in shingle_sets(batch[0]):
                n = len(values)
                if n and (node := set_name(values)) not in seen:
                    seen.add(node)
                    first = n - -(-PERCENT * n // 100) + 1
                    level = levels.value[values >> np.uint64(64 - bits)]
                    tokens.append(values[np.argsort(level, kind="stable")[:first]])
                    nodes.append(node)
                    sizes.append(n)
            lengths = [len(x) for x in tokens[1:]]
            yield pa.RecordBatch.from_pydict({
                "token": pa.array(signed(np.concatenate(tokens))), "node": pa.array(np.repeat(np.array(nodes, np.int64), lengths)), "size": pa.array(np.repeat(np.array(sizes, np.int32), lengths))
            })

    return documents.select("text").mapInArrow(prefixes, "token long, node long, size int")


def shared_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lists with several sets, each entry once and with the first set of its list, the pivot.

    Entries (token, node, size) come in order of token and node.  Between batches,
    only the pivot of the last list is held, so a list can have any length.
    """
    pivot, given, last = None, False, None
    for batch in batches:
        if not batch.num_rows:
            continue
        token, node, size = (x.to_numpy() for x in batch.columns)
        follows = pivot is not None and token[0] == pivot[0]
        new = np.append(not follows, token[1:] != token[:-1])
        fresh = new | np.append(not follows or node[0] != last, node[1:] != node[:-1])
        last, token, node, size, new = node[-1], token[fresh], node[fresh], size[fresh], new[fresh]
        if follows:
            token, node, size, new = (np.append(np.array(x, y.dtype), y) for x, y in zip((*pivot, True), (token, node, size, new)))
        first = np.flatnonzero(new)
        lengths = np.diff(np.append(first, len(token)))
        heads = np.repeat(first, lengths)
        shown = np.repeat(lengths > 1, lengths)
        shown[0] &= not (follows and given)
        given = bool(lengths[-1] > 1) or (follows and given and len(first) == 1)
        pivot = (token[first[-1]], node[first[-1]], size[first[-1]])
        yield pa.RecordBatch.from_pydict({
            "token": token[shown], "node": node[shown], "size": size[shown], "pivot_node": node[heads[shown]], "pivot_size": size[heads[shown]]
        })


def named_sets(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, node) of each row; node is null for an empty set."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(values), set_name(values) if len(values) else None) for values in shingle_sets(batch["text"])]
            sizes, nodes = zip(*sets) if sets else ((), ())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "node": pa.array(nodes, pa.int64())})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(name, "doc_id long, n_shingles long, node long")


def enough(shared: Column, a: Column, b: Column) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with ``shared`` common members are linked."""
    return (100 + PERCENT) * shared >= PERCENT * (a + b)


def rest(size: str) -> Column:
    """How many members of a set aren't in the index."""
    return F.ceil(F.col(size) * PERCENT / 100) - 1


def common_members(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two of ``sets`` have in common.

    A set's answers are those of the most similar set before it, less what only that
    one has and plus what only this one has, if these are fewer than all members.
    """
    n, ends = len(sets), np.cumsum([0, *map(len, sets)])
    values, members = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(members, kind="stable")
    holders, first = np.repeat(np.arange(n), np.diff(ends))[order], np.append(0, np.cumsum(np.bincount(members, minlength=len(values))))
    marked = np.zeros(len(values), bool)

    def having(some: np.ndarray) -> np.ndarray:
        lengths = first[some + 1] - first[some]
        at = np.repeat(first[some] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(holders[at], minlength=n)

    answers = np.zeros((n, n), np.int64)
    for i in range(n):
        own = members[ends[i] : ends[i + 1]]
        near = int(np.argmax(answers[:i, i])) if i else 0
        common = answers[near, i]
        if i and ends[near + 1] - ends[near] - common < common:
            other = members[ends[near] : ends[near + 1]]
            marked[own] = True
            gone = other[~marked[other]]
            marked[own], marked[other] = False, True
            new = own[~marked[own]]
            marked[other] = False
            answers[i] = answers[near] - having(gone) + having(new)
        else:
            answers[i] = having(own)
    return answers


def clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each two blocks of a cluster (head, low, high), which come one after the other."""
    key, held = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch[name].to_numpy() for name in ("head", "low", "high")], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if key != tuple(keys[a]):
                if held:
                    yield pa.Table.from_batches(held)
                key, held = tuple(keys[a]), []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def answered(cluster: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sizes of a cluster's sets, their components, and the common entries of ``members`` for each two."""
    column = cluster["members"].combine_chunks()
    ends = np.append(0, np.cumsum(column.value_lengths().to_numpy()))
    values = column.flatten().to_numpy()
    return cluster["size"].to_numpy().astype(np.int64), cluster["own"].to_numpy(), common_members([values[a:b] for a, b in zip(ends, ends[1:])])


def reaching(shared: np.ndarray, sizes: np.ndarray, own: np.ndarray) -> np.ndarray:
    """For each two sets of different components, whether ``shared`` common members are enough for a link."""
    return ((100 + PERCENT) * shared >= PERCENT * (sizes[:, None] + sizes)) & (own[:, None] != own)


def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of each cluster that may have a link there, going by their index entries."""
    for cluster in clusters(batches):
        sizes, own, shared = answered(cluster)
        outside = -(-PERCENT * sizes // 100) - 1  # members that aren't in the index
        most = np.minimum(shared + np.maximum(outside[:, None], outside), np.minimum(sizes[:, None], sizes))
        open_ = reaching(most, sizes, own).any(axis=1)
        if open_.any():
            yield from cluster.select(["head", "low", "high", "node", "size", "own"]).filter(pa.array(open_)).combine_chunks().to_batches()


def missing_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between the sets of each cluster that join their components, and no more than needed for it."""
    for cluster in clusters(batches):
        sizes, own, shared = answered(cluster)
        linked, nodes, found = reaching(shared, sizes, own), cluster["node"].to_numpy(), []
        for i in np.flatnonzero(linked.any(axis=1)):
            while len(others := np.flatnonzero(linked[i] & (own != own[i]))):
                found.append((nodes[i], nodes[others[0]]))
                own = np.where(own == own[others[0]], own[i], own)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], names=["a", "b"])


def whole_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (doc_id, node, ...) with the members of each row's set, made from its text again, for doc_id."""
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    found = documents.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").drop("doc_id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, offsets in slices(batch["text"]):
                part = batch.slice(row, len(offsets) - 1)
                # Where ids repeat, a row can hold another text of the same id.
                held = [(i, values) for i, (node, values) in enumerate(zip(part["node"].to_pylist(), shingle_sets(part["text"]))) if len(values) and set_name(values) == node]
                ends = np.cumsum([0, *(len(values) for _, values in held)])
                members = signed(np.concatenate([np.zeros(0, np.uint64), *(values for _, values in held)]))
                kept = part.take(pa.array([i for i, _ in held], pa.int64()))
                columns = {name: kept[name] for name in kept.schema.names if name != "text"}
                yield pa.RecordBatch.from_pydict(columns | {"members": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), members)})

    return found.mapInArrow(sets, with_fields(found.schema, {"text"}, "members array<long>"))


def compared(pairs: DataFrame, entries: DataFrame, documents: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (a, b, size_a, size_b) with shared, the number of common shingles, for all that may be linked.

    Rare shingles come first: all others of a set are outside its index entries,
    so their number and that of common entries bound what two sets share.
    ``entries`` has the index entries of each node, and ``texts`` names a document for it.
    """
    spark = documents.sparkSession
    path = work_dir(spark, "jaccard_pairs")
    side = lambda name: entries.select(F.col("node").alias(name), F.col("tokens").alias(f"tokens_{name}"))
    bound = F.size(F.array_intersect("tokens_a", "tokens_b")) + F.greatest(rest("size_a"), rest("size_b"))
    close = pairs.join(side("a"), "a").join(side("b"), "b").where(enough(bound, F.col("size_a"), F.col("size_b")))
    close.select("a", "b", "size_a", "size_b").write.parquet(path)
    close = spark.read.parquet(path)

    wanted = close.select(F.col("a").alias("node")).union(close.select("b")).distinct().join(texts, "node")
    wanted.write.parquet(f"{path}-ids")
    members = whole_sets(documents, spark.read.parquet(f"{path}-ids"))
    side = lambda name: members.select(F.col("node").alias(name), F.col("members").alias(f"members_{name}"))
    return close.join(side("a"), "a").join(side("b"), "b").select("a", "b", "size_a", "size_b", F.size(F.array_intersect("members_a", "members_b")).alias("shared"))


def link_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``documents`` (doc_id, text).

    component_id is the smallest doc_id that links reach.  Texts that are null or
    without words are linked with nothing, and so are rows without a doc_id, whose
    component_id is null.  Repeated rows stay.  Sets are told apart by 64-bit hashes.
    """
    spark, path = documents.sparkSession, work_dir(documents.sparkSession, "jaccard_join")
    named_sets(documents).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    texts = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
    known = documents.where("doc_id is not null")

    # Lists with one set only say nothing; the others go to a table.
    in_list = Window.partitionBy("token")
    count, total = sets.agg(F.count("*"), F.sum(F.when(F.col("doc_id").isNotNull(), F.col("n_shingles")))).first()
    lists = rare_shingles(known, slot_bits(count), total or 0).repartition("token").sortWithinPartitions("token", "node")
    lists = lists.mapInArrow(shared_lists, "token long, node long, size int, pivot_node long, pivot_size int")
    lists.select("token", "node", "size", F.struct(F.col("pivot_node").alias("node"), F.col("pivot_size").alias("size")).alias("pivot")).write.parquet(f"{path}/lists")
    index = spark.read.parquet(f"{path}/lists")
    index.groupBy("node", "size").agg(F.collect_list("token").alias("tokens")).write.parquet(f"{path}/entries")
    entries = spark.read.parquet(f"{path}/entries")

    near = lambda a, b: enough(F.least(a, b), F.col(a), F.col(b))

    def pairs_with(lists: DataFrame, other: str) -> DataFrame:
        pairs = lists.select(F.col("node").alias("a"), F.col(f"{other}.node").alias("b"), F.col("size").alias("size_a"), F.col(f"{other}.size").alias("size_b"))
        return pairs.where("a <> b").where(near("size_a", "size_b")).distinct()

    def answers() -> DataFrame:
        return spark.read.parquet(f"{path}/answers")

    def linked() -> DataFrame:
        return answers().where(enough(F.col("shared"), F.col("size_a"), F.col("size_b")))

    def open_lists(turn: int, groups: DataFrame) -> DataFrame:
        """Index entries with what ``groups`` says of their set (own) and of the pivot, for lists of more than one component."""
        own = entries.join(groups, "node", "left").withColumn("own", F.coalesce("component", "node"))
        placed = own.select("node", "size", "own", F.size("tokens").alias("entries"), F.explode("tokens").alias("token"))
        other = F.min(F.struct(F.xxhash64("node", F.lit(turn)).alias("by"), "node", "size", "own")).over(in_list)
        pivot = F.min(F.struct("node", "size", "own")).over(in_list)
        return placed.withColumns({"low": F.min("own").over(in_list), "high": F.max("own").over(in_list), "other": other, "pivot": pivot}).where("low <> high")

    # Sets that missed their pivot's component get others, while lists within one component drop out.
    compared(pairs_with(index, "pivot"), entries, documents, texts).write.parquet(f"{path}/answers/turn=0")
    for turn in range(1, TURNS):
        pairs = pairs_with(open_lists(turn, near_labels(linked())).where("own <> other.own"), "other").join(answers().select("a", "b"), ["a", "b"], "left_anti")
        compared(pairs, entries, documents, texts).write.parquet(f"{path}/answers/turn={turn}")

    # What is left: sets outside their pivot's component, and all others of such lists, by that component.
    groups = connected_components(linked())
    held = open_lists(TURNS, groups).select(F.col("pivot.own").alias("head"), "node", "size", "own").distinct()
    held.write.parquet(f"{path}/open")
    held = spark.read.parquet(f"{path}/open")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_MEMBERS)).cast("int")
    held = held.join(held.groupBy("head").agg(blocks.alias("blocks")), "head").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    held = held.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    held = held.select("head", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "size", "own")
    by = ["head", "low", "high"]
    placed = held.join(entries.select("node", F.col("tokens").alias("members")), "node").repartition(*by).sortWithinPartitions(*by)
    placed.mapInArrow(possible, "head long, low int, high int, node long, size int, own long").write.parquet(f"{path}/possible")
    held = spark.read.parquet(f"{path}/possible")
    more = whole_sets(documents, held.join(texts, "node")).repartition(*by).sortWithinPartitions(*by).mapInArrow(missing_links, "a long, b long")
    links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)

    classes = sets.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = classes.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    joined = classes.join(first, "component", "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")).alias("component_id"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` without near duplicates: of each group, the smallest doc_id stays, once.

    Texts without words and rows without a doc_id all stay.
    """
    path = work_dir(documents.sparkSession, "jaccard_groups")
    link_groups(documents).where("doc_id is not null and n_shingles > 0").write.parquet(path)
    groups = documents.sparkSession.read.parquet(path)

    def sized(ids: DataFrame) -> DataFrame:
        return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids

    left = documents.join(sized(groups.where("doc_id <> component_id").select("doc_id").distinct()), "doc_id", "left_anti")
    repeated = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return left.select(documents.columns)
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(documents.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The number of shingles and the group of near duplicates of every document."""
    return link_groups(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
