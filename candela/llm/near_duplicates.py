"""Near-duplicate documents: a set-similarity join with adaptive multi-match prefixes.

Documents are sets of word shingles, in one global order with the rarest shingle first. Two sets that
are similar enough share shingles among the first of each, its prefix. A prefix with one shingle
more asks for one shared shingle more, so each document takes the length whose lists promise the
least work. A document whose prefix holds only shingles of its own has no partner at all, which
settles most of them before anything is compared.

Shingles travel packed: once by shingle, to count the documents that hold it, and once by document,
to choose the prefixes. Only shingles found in two documents go on, and they suffice to compare sets.

Documents are first compared with single members of the lists of a few shingles; those that link
become one component. Only what is still separate is compared by whole prefixes, in blocks of documents that are
mostly alike: two blocks meet when their prefixes could hold a linked pair, and the documents of one that
may have a partner in the other are then compared with it within one task. So neither a large group of copies nor one of texts that are merely alike
is expanded into rows for all its pairs, and no link that could join two components is left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, Window

from candela.llm.arrow_text import text_slices
from candela.llm.components import merge_components
from candela.llm.shingles import shingle_sets

_FREQUENT = 0.01  # share of documents from which the list of a shingle is spread over many tasks
_COMPARISON = 20  # cost of comparing two sets, in list entries read
_PASSES = 3  # comparisons with single list members, before all that is still apart is compared
_SAMPLE = 8  # shingles of each document whose lists these use
_BLOCK = 1 << 15  # shingles of like documents that are compared as one
_ENTRY = 8  # cost of reading a list entry to choose a document, in shingles sent
_BUCKET_BYTES = 12 << 20  # text whose shingles one task sorts
_WIDTH = 6  # bytes kept of a shingle's hash; the others choose its bucket


def pack_hashes(hashes: np.ndarray) -> bytes:
    """The low bytes of each hash."""
    return np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, :_WIDTH].tobytes()


def unpack_hashes(packed: bytes) -> np.ndarray:
    """Hashes from their low bytes, as non-negative numbers."""
    whole = np.zeros((len(packed) // _WIDTH, 8), np.uint8)
    whole[:, :_WIDTH] = np.frombuffer(packed, np.uint8).reshape(-1, _WIDTH)
    return whole.view(np.int64).ravel()


def choose_prefix(counts: np.ndarray, need: int) -> tuple[int, int]:
    """Length of a prefix and the shared shingles it asks for, at the least estimated cost.

    ``counts`` are the lengths of the lists of a document's repeated shingles, shortest first; a
    partner shares at least ``need`` of them. A prefix that asks for ``k`` shared shingles reads all its
    lists and compares at most their total length over ``k`` documents.
    """
    asked = np.arange(1, need + 1)
    read = np.cumsum(counts, dtype=np.float64)[len(counts) - need :]
    best = int(np.argmin(read * (1 + _COMPARISON / asked)))
    return len(counts) - need + best + 1, best + 1


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Bounds of the runs of equal rows."""
    new = np.zeros(max(len(columns[0]) - 1, 0), bool)
    for c in columns:
        new |= c[1:] != c[:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1, [len(columns[0])]]) if len(columns[0]) else np.zeros(1, np.int64)


def overlaps(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every set with every other one, as products of membership tables."""
    sides = [(np.concatenate(x), np.repeat(np.arange(len(x)), [len(s) for s in x]), len(x)) for x in (sets, others)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    both = np.zeros((len(sets), len(others)), np.float32)
    width = max(64, (1 << 22) // (len(sets) + len(others)))
    for start in range(0, len(common), width):
        some, tables = common[start : start + width], []
        for flat, owner, n in sides:
            at = np.minimum(np.searchsorted(some, flat), len(some) - 1)
            held = some[at] == flat
            tables.append(np.zeros((n, len(some)), np.float32))
            tables[-1][owner[held], at[held]] = 1
        both += tables[0] @ tables[1].T
    return both.astype(np.int64)


def first_links(ids, sizes, comps, sets, host_ids, host_sizes, host_comps, host_sets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each document one link with every other component that has a host like it."""
    found = [np.zeros((2, 0), np.int64)]
    for k in range(0, len(ids) if len(host_ids) else 0, 1024):
        some = slice(k, k + 1024)
        both = overlaps(sets[some], host_sets)
        linked = (100 * both >= percent * (sizes[some, None] + host_sizes - both)) & (comps[some, None] != host_comps)
        i, j = np.nonzero(linked)
        once = np.unique(np.stack([i, host_comps[j]]), axis=1, return_index=True)[1]
        found.append(np.stack([ids[some][i[once]], host_ids[j[once]]]))
    return tuple(np.concatenate(found, axis=1))


def near_duplicates(docs: DataFrame, work_dir: str, percent: int = 75, size: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id`` for every row.

    Documents link when ``100 * |intersection| >= percent * |union|`` of their distinct shingles of
    ``size`` words. ``component_id`` is the smallest id that links reach. Fewer words than ``size``
    form one shingle; a null text or one without words has none and links with nothing. Rows that
    share an id count as documents of their own; rows without an id are left out, other columns are
    ignored. Equal sets are known by a 64-bit hash. ``work_dir`` is a folder of this run that all
    executors reach.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")

    def save(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    def named_sets(data, at):
        sets = shingle_sets(data, at, size)
        return sets, np.fromiter((xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets), np.uint64, len(sets)).view(np.int64)

    def measure(batches):
        for batch in batches:
            for part, data, at in text_slices(batch, "text"):
                sets, names = named_sets(data, at)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(names), pa.nulls(len(sets), pa.int64())], names=["id", "n", "name", "shingle"])
                token, seen = np.unique(np.concatenate(sets), return_counts=True)
                often = seen >= max(3, _FREQUENT * len(sets))
                yield pa.RecordBatch.from_arrays([pa.nulls(int(often.sum()), pa.int64()), pa.array(seen[often], pa.int64()), pa.nulls(int(often.sum()), pa.int64()), pa.array(token[often].view(np.int64))], names=["id", "n", "name", "shingle"])

    measured = save(rows.mapInArrow(measure, "id long, n long, name long, shingle long"), "measured")
    sets = measured.where("id is not null").select("id", "n", "name")
    total = sets.count()
    # at most (mean set size / _FREQUENT) shingles can be in that share of all documents
    often = measured.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= _FREQUENT * total)
    frequent = spark.sparkContext.broadcast(np.sort(np.array([r[0] for r in often.select("shingle").toLocalIterator()], np.int64).view(np.uint64)))
    buckets = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BUCKET_BYTES) + 12

    def by_bucket(bucket, *columns):
        """Each bucket's number and its part of every column."""
        order = np.argsort(bucket, kind="stable")
        cuts = _runs(bucket[order])
        columns = [c[order] for c in columns]
        return [(int(bucket[order[a]]), *(c[a:b] for c in columns)) for a, b in zip(cuts[:-1], cuts[1:])]

    def scatter(batches):
        """All shingles of each set once per slice; those of ``frequent`` spread by document."""
        for batch in batches:
            for part, data, at in text_slices(batch, "text"):
                found, names = named_sets(data, at)
                once = np.unique(names, return_index=True)[1]
                lengths = np.array([len(found[i]) for i in once], np.int64)
                flat = np.concatenate([found[i] for i in once])
                name, n = np.repeat(names[once], lengths), np.repeat(lengths, lengths)
                bucket = ((flat >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                if len(frequent.value):
                    common = frequent.value[np.minimum(np.searchsorted(frequent.value, flat), len(frequent.value) - 1)] == flat
                    bucket[common] = buckets + (name[common].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
                packs = [(k, pack_hashes(s), i.tobytes(), m.astype(np.int32).tobytes()) for k, s, i, m in by_bucket(bucket, flat, name, n)]
                if packs:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*packs), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))], names=["bucket", "shingles", "names", "sizes"])

    def joined(group: pa.Table, column: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(group.column(column).to_pylist()), kind)

    def repeated(group: pa.Table) -> pa.Table:
        """Shingles of several documents, with the number of these, packed by document."""
        hot = group.column("bucket")[0].as_py() >= buckets
        shingle, name, n = unpack_hashes(b"".join(group.column("shingles").to_pylist())), joined(group, "names", np.int64), joined(group, "sizes", np.int32)
        order = np.argsort(shingle)
        if not hot:
            again = shingle[order[1:]] == shingle[order[:-1]]
            order = order[np.append(again, False) | np.append(False, again)]
        shingle, name, n = shingle[order], name[order], n[order]
        order = np.lexsort((name, shingle))
        order = order[_runs(shingle[order], name[order])[:-1]]  # a set met in several slices counts once
        shingle, name, n = shingle[order], name[order], n[order]
        count = np.diff(_runs(shingle))
        count = np.repeat(count, count)
        if hot:
            count = np.full(len(count), np.iinfo(np.int32).max)
        keep = count > 1
        packs = by_bucket((name[keep].view(np.uint64) % np.uint64(buckets)).astype(np.int64), shingle[keep], name[keep], n[keep], count[keep].astype(np.int32))
        packs = [(k, pack_hashes(s), i.tobytes(), m.tobytes(), c.tobytes()) for k, s, i, m, c in packs]
        return pa.table([pa.array([p[j] for p in packs], pa.binary() if j else pa.int64()) for j in range(5)], names=["bucket", "shingles", "names", "sizes", "counts"])

    def prefixes(group: pa.Table) -> pa.Table:
        """The documents that may have partners: repeated shingles, prefix, and how many of it to share."""
        shingle, name = unpack_hashes(b"".join(group.column("shingles").to_pylist())), joined(group, "names", np.int64)
        n, count = joined(group, "sizes", np.int32), joined(group, "counts", np.int32)
        order = np.lexsort((shingle, count, name))
        shingle, name, n, count = shingle[order], name[order], n[order], count[order]
        cuts, out = _runs(name), []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            need = -(-percent * int(n[a]) // 100)
            if b - a >= need:
                length, asked = choose_prefix(count[a:b], need)
                out.append((int(name[a]), int(n[a]), b - a, asked, float(np.log(count[a:b]).mean()), pack_hashes(np.sort(shingle[a:b])), shingle[a : a + length]))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.list_(pa.int64()))
        return pa.table([pa.array([o[j] for o in out], t) for j, t in enumerate(kinds)], names=["id", "n", "known", "asked", "typical", "shingles", "prefix"])

    packed = rows.mapInArrow(scatter, "bucket long, shingles binary, names binary, sizes binary")
    shared = packed.groupBy("bucket").applyInArrow(repeated, "bucket long, shingles binary, names binary, sizes binary, counts binary")
    candidates = save(shared.groupBy("bucket").applyInArrow(prefixes, "id long, n long, known long, asked long, typical double, shingles binary, prefix array<long>"), "candidates")

    @F.pandas_udf("array<long>")
    def sample(shingles: pd.Series) -> pd.Series:
        return pd.Series([unpack_hashes(s[: _SAMPLE * _WIDTH]) for s in shingles])

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
        def common(x: bytes, y: bytes) -> int:
            both = np.concatenate([unpack_hashes(x), unpack_hashes(y)])
            both.sort()
            return int((both[1:] == both[:-1]).sum())

        both = np.array([common(x, y) for x, y in zip(a, b)], np.int64)
        return pd.Series(100 * both >= percent * (n.to_numpy() + m.to_numpy() - both))

    def compare(pairs: DataFrame, name: str) -> DataFrame:
        side = lambda c: candidates.select(F.col("id").alias(c), F.col("shingles").alias(f"{c}_set"))
        heads = side("b").join(pairs.select("b").distinct(), "b")
        return save(pairs.join(side("a"), "a").join(heads, "b").where(linked("a_set", "b_set", "n", "m")).select("a", "b"), name)

    def merged(labels: DataFrame, pairs: DataFrame, step: int) -> DataFrame:
        pairs = save(pairs.select("a", "b", "n", "m"), f"pairs{step}")
        return save(merge_components(labels, compare(pairs, f"linked{step}"), f"{work_dir}/merge{step}"), f"labels{step + 1}")

    # a link needs an overlap of (n + m) * percent / (100 + percent), all of it repeated shingles
    allows = lambda overlap: overlap * (100 + percent) >= (F.col("n") + F.col("m")) * percent
    fits = allows(F.least("n", "m", "known", "b_known"))
    labels = save(candidates.select("id", F.col("id").alias("comp")), "labels0")
    sampled = save(candidates.select("id", "n", "known", "typical", F.explode(sample("shingles")).alias("shingle")), "sampled")
    for step in range(_PASSES):  # with the most typical document of each list, then with any, another one in each
        order = F.col("typical") if step == 0 else F.xxhash64("id", "shingle", F.lit(step)).cast("double")
        placed = sampled.join(labels, "id")
        heads = placed.groupBy("shingle").agg(F.max(F.struct(order.alias("o"), "id", "comp", "n", "known")).alias("h"))
        heads = heads.select("shingle", F.col("h.id").alias("b"), F.col("h.comp").alias("b_comp"), F.col("h.n").alias("m"), F.col("h.known").alias("b_known"))
        pairs = placed.join(heads, "shingle").where((F.col("comp") != F.col("b_comp")) & fits)
        pairs = pairs.groupBy(F.col("id").alias("a"), "b", "n", "m").agg(F.count("*").alias("shared"))
        best = Window.partitionBy("a").orderBy(F.desc("shared"), "b")
        labels = merged(labels, pairs.withColumn("place", F.row_number().over(best)).where("place <= 4"), step)

    # lists within one component have nothing left to say
    listed = candidates.join(labels, "id").select("id", "n", "known", "asked", "comp", F.posexplode("prefix").alias("at", "shingle"))
    listed = listed.withColumn("rest", F.col("known") - F.col("at")).drop("at")
    mixed = listed.groupBy("shingle").agg(F.min("comp").alias("lo"), F.max("comp").alias("hi")).where("lo != hi").select("shingle")
    apart = save(listed.join(mixed, "shingle"), "apart")
    # documents form places, so that the size of a group does not multiply the rows of this join: a large
    # component is one, and small ones that agree in their least shingle, as like texts mostly do, share some. Lists meet
    # by place and no component is spread over several; only documents travel to the blocks of a large one
    members = apart.select("id", "comp", "known").distinct().join(candidates.select("id", F.substring("shingles", 1, _WIDTH).alias("least")), "id")
    comps = members.groupBy("comp").agg(F.sum("known").alias("size"), F.min("least").alias("least"))
    small = F.col("size") < _BLOCK
    alike = comps.where(small).groupBy("least").agg(F.ceil(F.sum("size") / _BLOCK).alias("shares"))
    share = F.xxhash64("least", F.pmod(F.xxhash64("comp"), "shares"))
    comps = comps.join(alike, "least", "left").select("comp", "size", F.when(small, share).otherwise(F.xxhash64("comp", F.lit("component"))).alias("place"))
    totals = comps.groupBy("place").agg(F.sum("size").alias("total"))
    block = F.xxhash64("place", F.when(small, 0).otherwise(F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / _BLOCK))))
    blocks = members.join(comps.join(totals, "place"), "comp")
    blocks = save(blocks.select("id", "known", "total", "place", block.alias("block")), "blocks")
    placed = apart.join(blocks.select("id", "total", F.col("place").alias("a")), "id")
    bounds = [*(F.min(c).alias(c) for c in ("n", "asked")), *(F.max(c).alias(c) for c in ("known", "rest")), F.max("asked").alias("most"), F.min("comp").alias("lo"), F.max("comp").alias("hi")]
    lists = placed.groupBy("shingle", "total", "a").agg(*bounds, F.count("*").alias("entries"))
    others = lists.drop("entries").withColumnsRenamed({"a": "b", "n": "m"} | {c: f"b_{c}" for c in ("total", "known", "rest", "asked", "most", "lo", "hi")})
    # of the shared shingles asked for, even the last leaves enough others behind it
    reaches = allows(F.least("rest", "b_rest") + F.least("most", "b_most") - 1)
    may_link = (F.least("lo", "b_lo") != F.greatest("hi", "b_hi")) & allows(F.least("known", "b_known")) & reaches
    shared = [F.count("*").alias("shared"), F.min(F.least("asked", "b_asked")).alias("least")]
    once = F.struct("total", "a") <= F.struct("b_total", "b")
    met = lists.join(others, "shingle").where(once & may_link)
    pairs = met.groupBy("a", "b").agg(*shared, F.first("total").alias("total"), F.first("b_total").alias("b_total"), F.sum("entries").alias("entries")).where("shared >= least")
    sent = F.col("total") * F.ceil(F.col("b_total") / _BLOCK)
    pairs = save(pairs.select("a", "b", (F.col("entries") * _ENTRY > sent).alias("whole")), "place_pairs")

    # of one place only the documents that may have a partner in the other travel to its blocks, so that places which
    # share a few passages do not exchange all they hold; where most prefixes meet, choosing would cost more
    single = placed.select("shingle", "a", "id", "n", "asked", "known", "rest", F.col("asked").alias("most"), F.col("comp").alias("lo"), F.col("comp").alias("hi"))
    met = met.select("shingle", "a", *(c for c in others.columns if c != "shingle")).join(pairs.where("not whole").drop("whole"), ["a", "b"])
    chosen = met.join(single, ["shingle", "a"]).where(may_link).groupBy("id", "b").agg(*shared).where("shared >= least").select("id", "b")
    whole = pairs.where("whole").join(blocks.select("id", F.col("place").alias("a")), "a").select("id", "b")
    hosting = blocks.select(F.col("place").alias("b"), F.col("block").alias("host")).distinct()
    visits = chosen.unionByName(whole).join(hosting, "b").join(blocks.select("id", "known", "place", "block"), "id")
    visits = save(visits.where("place != b or block <= host").select("id", F.col("host").alias("b"), "known"), "visits")

    # they come in several turns where they are many
    turns = visits.groupBy("b").agg(F.ceil(F.sum("known") / (_BLOCK * 32)).alias("turns"))
    visits = visits.join(turns, "b").select("id", "b", F.pmod(F.xxhash64("id"), "turns").alias("turn"))
    known = candidates.join(labels, "id").select("id", "n", "comp", "shingles")
    within = lambda frame, c: frame.join(known, "id").withColumnsRenamed({x: f"{c}_{x}" for x in known.columns})
    guests = within(visits, "a").groupBy("b", "turn")
    places = visits.select(F.col("b").alias("host"), F.col("turn").alias("host_turn")).distinct()
    hosts = within(places.join(blocks.select("id", F.col("block").alias("host")), "host"), "host").groupBy("host", "host_turn")

    def meet(guests: pa.Table, hosts: pa.Table) -> pa.Table:
        side = lambda t, c: (*(t.column(f"{c}_{x}").to_numpy() for x in ("id", "n", "comp")), [unpack_hashes(x) for x in t.column(f"{c}_shingles").to_pylist()])
        return pa.table(first_links(*side(guests, "a"), *side(hosts, "host"), percent), names=["a", "b"])

    links = save(guests.cogroup(hosts).applyInArrow(meet, "a long, b long"), f"linked{_PASSES}")
    labels = save(merge_components(labels, links, f"{work_dir}/merge{_PASSES}"), f"labels{_PASSES + 1}")

    # a component is named by its smallest document id; equal sets share one name
    grouped = sets.where("n > 0").join(labels.withColumnRenamed("id", "name"), "name", "left").select("id", "n", F.coalesce("comp", "name").alias("comp"))
    smallest = grouped.groupBy("comp").agg(F.min("id").alias("component_id"))
    result = grouped.join(smallest, "comp").select("id", "n", "component_id").unionByName(sets.where("n = 0").select("id", "n", F.col("id").alias("component_id")))
    return result.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id")
