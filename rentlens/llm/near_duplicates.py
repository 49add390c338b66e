"""Near-duplicate documents by MinHash with tensored banding.

Two texts are linked when their sets of word shingles are alike enough. To find
the links, every set gets two small collections of keys, each key made of a few
MinHash values; a hash table is named by one key of either collection, so
``keys`` + ``keys`` keys serve ``keys`` x ``keys`` tables and the number of
MinHash values is about the square root of what separate tables would need.
Sets that meet in a table are compared by a short profile that can rule a link
out but never wrongly, and what remains is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from rentlens.llm.columns import unused_name
from rentlens.operators.components import connected_components
from rentlens.llm.shingles import mix, shingle_set
from rentlens.session import materialize
from rentlens.sources.tables import read_table

#: Bins in which a set's hashes are counted: a few for every set in a table, more for those that may be linked.
PROFILE, FINE_PROFILE = 64, 1024
BATCH_ROWS, BATCH_BYTES = 10_000, 8 << 20
#: Low bits of a hash that tell which rows a join may need.
FILTER_BITS = 24


@dataclass(frozen=True)
class Likeness:
    """When texts are linked, and how they are searched.

    ``percent``: least share of common shingles, 100 * intersection / union.
    ``keys``, ``rows``: keys per collection and MinHash values per key. At the
    defaults a pair of 85 % likeness is missed by all 64 tables once in 14,000
    times, one of 80 % once in 1,800.
    ``block``: members of one table compared at once. A table with more is cut
    into such blocks, each gathered around a few of its members; these then meet
    in turn, so that the work grows with the number of members.
    """

    width: int = 5
    percent: int = 80
    keys: int = 8
    rows: int = 2
    block: int = 2048


def find_groups(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Linked documents, directly or over others, share the smallest doc_id among
    them as component_id; the document of that id is kept. Texts with equal
    shingle sets are linked; a text without words (or null) is linked with
    nothing. Repeated rows are repeated in the result. A row without doc_id
    takes part in links; it is kept only when its group has no doc_id at all.
    """
    labelled = _labelled(docs, likeness)
    first = labelled.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("first_id"))
    component_id = F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id"))
    return labelled.join(first, "component", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"))


def _labelled(docs: DataFrame, likeness: Likeness) -> DataFrame:
    """(doc_id, text_key, n_shingles, component) per document; linked documents have the same component."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sets = materialize(keyed.mapInArrow(_sketcher(likeness), _SKETCH))
    members = materialize(_table_members(sets, likeness))
    gathered = _gathered(members, likeness)
    full = materialize(_full_sets(keyed, sets, gathered, likeness))
    near = materialize(_confirmed(gathered, full, likeness))
    groups = connected_components(near)
    known = members.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    rest = materialize(_pairs_between_groups(known, likeness))
    more = materialize(_full_sets(keyed, sets, rest, likeness, loaded=full))
    groups = connected_components(near.unionByName(_confirmed(rest, full.unionByName(more), likeness)))
    return sets.select("doc_id", "text_key", "n_shingles", "set_key").join(
        groups.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component", "set_key").alias("component"))


def keep_one_of_each(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """``docs`` without near duplicates: of each group the row of the smallest doc_id stays, whole.

    Rows without doc_id come last in their group. Different texts that are not
    alike all stay, also when they have the same doc_id or none; of rows with
    equal doc_id and text one stays.
    """
    labelled = _labelled(docs, likeness)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = labelled.filter("n_shingles > 0").groupBy("component").agg(F.min(place).alias("first")).select("first")
    kept = first.unionByName(labelled.filter("n_shingles = 0").select(place.alias("first")).distinct()).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_text"))
    text_key = unused_name(docs, "text_key")
    keyed = docs.withColumn(text_key, F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(kept["kept_id"]) & (keyed[text_key] == kept["kept_text"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", text_key]).drop(text_key)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return find_groups(read_table(spark, tables_dir, "documents"), Likeness(width=3, percent=85))


_SKETCH = ("doc_id long, text_key long, n_shingles long, set_key binary, "
           "left_keys array<long>, right_keys array<long>, profile binary")


def _sketcher(likeness: Likeness):
    count = 2 * likeness.keys * likeness.rows
    factors = np.random.default_rng(20_240_229).integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def keys(shingles: np.ndarray) -> np.ndarray:
        least = np.empty(count, np.uint64)
        for i, factor in enumerate(factors):
            product = shingles * factor
            least[i] = (product ^ (product >> np.uint64(32))).min()
        key = np.zeros(2 * likeness.keys, np.uint64)
        for column in least.reshape(-1, likeness.rows).T:
            key = mix(key + column)
        return key.view(np.int64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
            ("left_keys", pa.list_(pa.int64())), ("right_keys", pa.list_(pa.int64())), ("profile", pa.binary())])
        rows, size = [], 0
        for batch in batches:
            for doc_id, text, text_key in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                shingles = shingle_set(text.as_py(), likeness.width)
                key = keys(shingles) if len(shingles) else np.empty(0, np.int64)
                rows.append((doc_id, text_key, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                             key[:likeness.keys], key[likeness.keys:], _profile(shingles, PROFILE)))
                size += 1
                if size == BATCH_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return sketch


def _profile(shingles: np.ndarray, bins: int) -> bytes:
    """Hashes per bin, up to 255. Two sets differ by at least the differences of their profiles."""
    return np.minimum(np.bincount((shingles % np.uint64(bins)).astype(np.int64), minlength=bins), 255).astype(np.uint8).tobytes()


def _table_members(sets: DataFrame, likeness: Likeness) -> DataFrame:
    """(table_key, table, set_key, n_shingles, profile, keys) for every table entry that at least two sets share.

    Keys that only one set has are dropped before they are combined, so a text
    unlike all others never enters a table. ``table`` is the table's number:
    its left key's place times the keys per collection, plus its right key's.
    """
    keyed = sets.filter("n_shingles > 0").select("set_key", F.posexplode(F.concat("left_keys", "right_keys")).alias("slot", "value"))
    shared = keyed.groupBy("slot", "value").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).filter("low <> high")
    held = (keyed.distinct().join(shared.select("slot", "value"), ["slot", "value"], "left_semi")
            .groupBy("set_key").agg(F.collect_list(F.struct("slot", "value")).alias("held")))
    tables = (held.select("set_key", "held", F.explode(F.filter("held", lambda k: k["slot"] < likeness.keys)).alias("left"))
              .select("set_key", "left", F.explode(F.filter("held", lambda k: k["slot"] >= likeness.keys)).alias("right"))
              .select(F.xxhash64("left", "right").alias("table_key"), "set_key",
                      ((F.col("left.slot") - 1) * likeness.keys + F.col("right.slot")).alias("table")))
    full = tables.groupBy("table_key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    profiles = sets.select("set_key", "n_shingles", "profile", F.concat("left_keys", "right_keys").alias("keys")).distinct()
    return tables.join(full, "table_key").join(profiles, "set_key")


def _gathered(members: DataFrame, likeness: Likeness) -> DataFrame:
    """Pairs (a, b) of sets that may be linked, enough to gather most of each group around a few of its members.

    One table per key serves for that. Each block of a table is compared with
    itself only; the members around which others gathered go on to the next
    turn, until a table fits one block.
    """
    rest, found = members.filter(F.col("table") % (likeness.keys + 1) == 0).drop("members"), []
    while not found or not rest.isEmpty():
        sized = rest.groupBy("table_key").agg(F.ceil(F.count(F.lit(1)) / likeness.block).cast("int").alias("blocks"))
        block = F.pmod(F.xxhash64("set_key"), "blocks").cast("int")
        placed = rest.join(sized, "table_key").withColumns({"own": block, "low": block, "high": block, "component": F.col("set_key")})
        found.append(materialize(_compared(placed, likeness, hubs=True)))
        hubs = found[-1].join(sized.filter("blocks > 1"), "table_key", "left_semi").select("table_key", F.col("a").alias("set_key")).distinct()
        rest = materialize(rest.join(hubs, ["table_key", "set_key"], "left_semi"))
    return materialize(_distinct_pairs(reduce(DataFrame.unionByName, found)))


def _pairs_between_groups(members: DataFrame, likeness: Likeness) -> DataFrame:
    """All pairs (a, b) of different components that meet in a table and may be linked, each from the first table they share.

    In a table, members of its largest component needn't meet each other, so
    their blocks are only compared with those of the others.
    """
    sizes = members.groupBy("table_key", "component").agg(F.count(F.lit(1)).alias("size"))
    split = sizes.groupBy("table_key").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.max("size").alias("n_main"),
                                           F.sum("size").alias("n_all")).filter("n_main < n_all")
    count = lambda size: F.ceil(size / likeness.block).cast("int")
    placed = members.join(split, "table_key").withColumns({
        "is_main": F.col("component") == F.col("main"), "mains": count(F.col("n_main")), "others": count(F.col("n_all") - F.col("n_main"))})
    placed = placed.withColumn("own", F.when(F.col("is_main"), F.pmod(F.xxhash64("set_key"), "mains"))
                               .otherwise(F.col("mains") + F.pmod(F.xxhash64("set_key"), "others")).cast("int"))
    met = F.sequence(F.when(F.col("is_main"), F.col("mains")).otherwise(0), F.col("mains") + F.col("others") - 1)
    placed = placed.withColumn("other", F.explode(met)).withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    return _distinct_pairs(_compared(placed, likeness, hubs=False))


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _compared(placed: DataFrame, likeness: Likeness, hubs: bool) -> DataFrame:
    """(table_key, a, b): pairs within each group of table_key, low and high whose profiles allow a link."""
    grouped = (placed.select("table_key", "low", "high", "own", "table", "set_key", "component", "n_shingles", "profile", "keys")
               .repartition("table_key", "low", "high").sortWithinPartitions("table_key", "low", "high"))
    return grouped.mapInArrow(_comparer(likeness, hubs), "table_key long, a binary, b binary")


def _comparer(likeness: Likeness, hubs: bool):
    percent = likeness.percent

    def possible(profiles: np.ndarray, sizes: np.ndarray, component: np.ndarray) -> np.ndarray:
        allowed = np.zeros((len(sizes), len(sizes)), bool)
        for i in range(len(sizes) - 1):
            total = sizes[i] + sizes[i + 1:]
            apart = np.abs(profiles[i + 1:] - profiles[i]).sum(1)
            allowed[i, i + 1:] = ((100 + percent) * (total - apart) >= 2 * percent * total) & (component[i + 1:] != component[i])
        return allowed

    def spokes(allowed: np.ndarray) -> Iterator[tuple[int, int]]:
        allowed |= allowed.T
        degrees = allowed.sum(1)
        while degrees.any():
            hub = int(degrees.argmax())
            near = np.flatnonzero(allowed[hub])
            yield from ((hub, int(i)) for i in near)
            gone = np.append(near, hub)
            degrees -= allowed[:, gone].sum(1)
            allowed[gone] = False
            allowed[:, gone] = False
            degrees[gone] = 0

    def first_met(allowed: np.ndarray, keys: np.ndarray, own: np.ndarray, table: int, one_block: bool) -> Iterator[tuple[int, int]]:
        a, b = np.nonzero(allowed)
        if not one_block:
            apart = own[a] != own[b]
            a, b = a[apart], b[apart]
        for at in range(0, len(a), likeness.block):
            i, j = a[at:at + likeness.block], b[at:at + likeness.block]
            same = (keys[i] == keys[j]).reshape(-1, 2, likeness.keys).argmax(2)
            new = same[:, 0] * likeness.keys + same[:, 1] == table
            yield from zip(i[new], j[new])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, edges in _whole_groups(batches, ["table_key", "low", "high"]):
            profiles = np.frombuffer(b"".join(rows["profile"].to_pylist()), np.uint8).reshape(-1, PROFILE).astype(np.int16)
            sizes, keys = rows["n_shingles"].to_numpy(), rows["set_key"].to_pylist()
            component = np.unique(np.array(rows["component"].to_pylist(), "S16"), return_inverse=True)[1]
            held = rows["keys"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
            own, table, low, high, table_key = (rows[name].to_numpy() for name in ("own", "table", "low", "high", "table_key"))
            found = set()
            for start, end in zip(edges, edges[1:]):
                allowed = possible(profiles[start:end], sizes[start:end], component[start:end])
                if allowed.any():
                    pairs = spokes(allowed) if hubs else first_met(
                        allowed, held[start:end], own[start:end], table[start], low[start] == high[start])
                    found.update((int(table_key[start]), keys[start + i], keys[start + j]) for i, j in pairs)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.binary(), pa.binary()))],
                                                 names=["table_key", "a", "b"])

    return compare


def _whole_groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Rows batch by batch with the edges of their groups, each a run of equal ``by`` values and never cut."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        if not len(table):
            continue
        changed = np.zeros(len(table) - 1, bool)
        for name in by:
            values = table[name].to_numpy()
            changed |= values[1:] != values[:-1]
        edges = [0, *(np.flatnonzero(changed) + 1).tolist()]
        if len(edges) > 1:
            yield table.slice(0, edges[-1]), edges
        rest = table.slice(edges[-1])
    if rest is not None and len(rest):
        yield rest, [0, len(rest)]


def possibly_among(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in ``wanted``, a frame of one column of 64-bit hashes.

    Filters large rows before a join that would shuffle them. Every task gets
    one bit per value of the hash's low bits, 2 MB in all whatever the size of
    ``wanted``; rows that share these bits with a wanted one pass too.
    """
    low_bits = lambda name: F.col(name).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    found = low_bits(wanted.columns[0])
    sets = wanted.groupBy(F.bitmap_bucket_number(found).alias("filter_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(found)).alias("filter_bits"))
    place = F.bitmap_bit_position(low_bits(key))
    byte = F.conv(F.hex(F.substring("filter_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    joined = rows.join(F.broadcast(sets), F.bitmap_bucket_number(low_bits(key)) == F.col("filter_bucket"))
    return joined.filter(F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1).select(*[rows[f"`{c}`"] for c in rows.columns])


def _full_sets(keyed: DataFrame, sets: DataFrame, pairs: DataFrame, likeness: Likeness, loaded: DataFrame | None = None) -> DataFrame:
    """(set_key, n_shingles, profile, shingles) of the sets in ``pairs`` that aren't yet ``loaded``, read again from one text of each."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    if loaded is not None:
        wanted = wanted.join(loaded.select("set_key"), "set_key", "left_anti")
    text = F.min(F.struct("doc_id", "text_key")).alias("of")
    chosen = materialize(sets.join(wanted, "set_key", "left_semi").groupBy("set_key").agg(text).select(
        "set_key", F.col("of.doc_id").alias("of_id"), F.col("of.text_key").alias("of_text")))
    keyed = possibly_among(keyed, "text_key", chosen.select("of_text"))
    texts = keyed.join(chosen, keyed["doc_id"].eqNullSafe(chosen["of_id"]) & (keyed["text_key"] == chosen["of_text"])).select("set_key", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = shingle_set(text.as_py(), likeness.width)
                rows.append((key, len(shingles), _profile(shingles, FINE_PROFILE), shingles.view(np.int64)))
                size += shingles.nbytes
                if size > BATCH_BYTES:
                    yield _set_rows(rows)
                    rows, size = [], 0
            if rows:
                yield _set_rows(rows)

    return texts.mapInArrow(read, "set_key binary, n_shingles long, profile binary, shingles array<long>").dropDuplicates(["set_key"])


def _set_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.binary(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["set_key", "n_shingles", "profile", "shingles"])


def _confirmed(pairs: DataFrame, candidates: DataFrame, likeness: Likeness) -> DataFrame:
    """The pairs whose full shingle sets are alike enough.

    Full sets only travel for pairs that a finer profile doesn't rule out.
    """
    def side(name: str, *columns: str) -> DataFrame:
        return candidates.select(F.col("set_key").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])

    def beside(some: DataFrame, *columns: str) -> DataFrame:
        return some.join(side("a", *columns), "a").join(side("b", *columns), "b")

    @F.pandas_udf("long")
    def apart(left: pd.Series, right: pd.Series) -> pd.Series:
        counts = [np.frombuffer(b"".join(profiles), np.uint8).reshape(-1, FINE_PROFILE).astype(np.int16) for profiles in (left, right)]
        return pd.Series(np.abs(counts[0] - counts[1]).sum(1, dtype=np.int64))

    enough = lambda common, total: 100 * common >= likeness.percent * (total - common)
    total = F.col("a_n_shingles") + F.col("b_n_shingles")
    possible = materialize(beside(pairs, "n_shingles", "profile").filter(enough((total - apart("a_profile", "b_profile")) / 2, total)).select("a", "b"))
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return beside(possible, "n_shingles", "shingles").filter(enough(common, total)).select("a", "b")
