"""Document fingerprints by consistent weighted sampling, in built-in functions only.

A document is its lower-case words, each weighted by the characters that it fills: how often it
occurs times its length. In each of 32 samples a word draws two gamma(2, 1) variates and a uniform one from its hash alone,
which turn its weight into an arrival value; the document keeps the least. Two documents keep the
same value with a probability equal to the generalised Jaccard similarity of their weighted words,
so the share of equal samples estimates it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

_ROUNDS, _WIDTH = 4, 8  # 32 samples; eight at a time keep the generated code short enough to be compiled
_RANGE_ROWS = 100_000


def _uniform(h: Column, shift: int, width: int) -> Column:
    """A number between 0 and 1 from ``width`` bits of a hash."""
    return (F.shiftrightunsigned(h, shift).bitwiseAND((1 << width) - 1).cast("double") + 0.5) / float(1 << width)


def word_samples(words: DataFrame, by: list[str]) -> DataFrame:
    """``by, round, s0..s7``: the least arrival value per group and sample.

    ``words`` has the hash ``h`` and the ``weight`` of each word; one without weight never arrives.
    """
    each = range(_WIDTH)
    rows = words.select(*by, "h", F.when(F.col("weight") > 0, F.log(F.col("weight").cast("double"))).alias("log_weight"))
    rows = rows.select("*", F.explode(F.array(*[F.lit(i) for i in range(_ROUNDS)])).alias("round"))
    keys = [*by, "round", "log_weight"]
    # one projection per step, so that each draw is computed once
    rows = rows.select(*keys, *[F.xxhash64("h", F.col("round") * _WIDTH + k).alias(f"a{k}") for k in each])
    rows = rows.select(*keys, *[c for k in each for c in (F.col(f"a{k}"), F.xxhash64(f"a{k}").alias(f"b{k}"))])
    gamma = lambda h: -F.log(_uniform(F.col(h), 39, 25) * _uniform(F.col(h), 14, 25))
    rows = rows.select(*keys, *[c for k in each for c in (gamma(f"a{k}").alias(f"r{k}"), F.log(gamma(f"b{k}")).alias(f"c{k}"), _uniform(F.col(f"b{k}"), 0, 14).alias(f"u{k}"))])

    def arrival(k: int) -> Column:
        r, c, u = (F.col(f"{x}{k}") for x in "rcu")
        return c - r * ((F.col("log_weight") / r + u).cast("long") - u + 1)

    return rows.groupBy(*by, "round").agg(*[F.min(arrival(k)).alias(f"s{k}") for k in each])


def weighted_words(pairs: DataFrame) -> DataFrame:
    """``id, side, h, weight`` of the words in ``text`` and ``edited``, which both begin with ``stem``.

    Side 1 holds the words that weigh the same in both texts, 0 those of ``text`` and 2 those of
    ``edited`` that do not. ``stem`` is empty or ends in white space, so no word goes on across its end.
    """
    rest = lambda c: F.substring(c, F.length("stem") + 1, F.length(c))
    parts = [("stem", 1, 1), (rest("text"), 1, 0), (rest("edited"), 0, 1)]
    split = F.array(*[F.struct(F.lit(a).alias("own"), F.lit(b).alias("new"), F.split(F.lower(c), r"\s+").alias("words")) for c, a, b in parts])
    words = pairs.select("id", F.inline(split)).select("id", "own", "new", F.explode("words").alias("word"))
    counted = words.select("id", "own", "new", F.xxhash64("word").alias("h"), F.length("word").alias("size")).groupBy("id", "h", "size").agg(F.sum("own").alias("own"), F.sum("new").alias("new"))
    side = lambda i, n: F.struct(F.lit(i).alias("side"), (F.col(n) * F.col("size")).alias("weight"))
    sides = F.when(F.col("own") == F.col("new"), F.array(side(1, "own"))).otherwise(F.array(side(0, "own"), side(2, "new")))
    # a text without words keeps its rows without weight
    return counted.select("id", "h", "size", F.inline(sides)).where("weight > 0 or size = 0").select("id", "side", "h", "weight")


def successors(ids: DataFrame, work_dir: str) -> DataFrame:
    """``id, next_id``: the next smaller id; the smallest is followed by the largest.

    Ids are dealt out by ranges. Only the first id of each range meets in one place.
    """
    spark = ids.sparkSession
    ranges = ids.count() // _RANGE_ROWS + 1
    # written, so that the range of an id stays fixed if a lost task runs again
    ids.repartitionByRange(ranges, F.desc("id")).select("id", F.spark_partition_id().alias("part")).write.parquet(f"{work_dir}/order")
    order = spark.read.parquet(f"{work_dir}/order")
    firsts = order.groupBy("part").agg(F.max("id").alias("first"))
    along = Window.orderBy("part")
    edges = firsts.select("part", F.coalesce(F.lead("first").over(along), F.max("first").over(Window.partitionBy())).alias("beyond"))
    following = F.lead("id").over(Window.partitionBy("part").orderBy(F.desc("id")))
    return order.select("part", "id", following.alias("inside")).join(edges, "part").select("id", F.coalesce("inside", "beyond").alias("next_id"))


def _least(found: Column) -> Column:
    """Per sample the least value of several sides, hashed; 0 where no side has a word."""
    start = F.array_repeat(F.lit(None).cast("double"), _WIDTH)
    values = F.aggregate(found, start, lambda a, x: F.zip_with(a, x["least"], lambda u, v: F.least(u, v)))
    return F.transform(values, lambda v: F.when(v.isNull(), 0).otherwise(F.hash(v)))


def _alike(a: str, b: str) -> Column:
    same = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(same, F.lit(0), lambda n, x: n + x) / float(_ROUNDS * _WIDTH)


def fingerprint(docs: DataFrame, work_dir: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edited copy, with what they say about likeness.

    The edited copy has the last half of its characters replaced by as many from the start of the
    next document in descending order of ids. Returns ``key, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``. A null text is empty; texts without words share
    one fingerprint. Rows that share an id count once, with the smallest text; rows without an id
    are left out, as are other columns. ``work_dir`` is a folder of this run that all executors
    reach.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).where("id is not null")
    next_ids = successors(rows.select("id").distinct(), work_dir)
    one = rows.groupBy("id").agg(F.min("text").alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    wanted = one.select("id", half.alias("half")).join(next_ids, "id").select(F.col("id").alias("to"), "next_id", "half")
    heads = one.withColumnRenamed("id", "next_id").join(wanted, "next_id").select("to", "next_id", F.expr("substring(text, 1, half)").alias("head"))
    front = F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) as int))")
    stem = F.regexp_extract(front, r"(?s)^.*\s", 0)
    pairs = one.join(heads, one["id"] == heads["to"]).select("id", "next_id", "text", F.concat(front, "head").alias("edited"), stem.alias("stem"))

    facts = pairs.select(F.col("id").alias("of"), "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    sampled = word_samples(weighted_words(pairs), ["id", "side"])  # what the texts share is sampled once
    each = [f"s{k}" for k in range(_WIDTH)]
    by_side = F.collect_list(F.struct("side", "round", F.array(*each).alias("least")))
    least = lambda sides_of: F.flatten(F.transform(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), lambda k: _least(F.filter("found", lambda x: (x["round"] == k) & sides_of(x["side"])))))
    signed = sampled.groupBy("id").agg(by_side.alias("found")).select("id", least(lambda s: s <= 1).alias("own"), least(lambda s: s >= 1).alias("new"))
    signed.join(facts, F.col("id") == F.col("of")).drop("of").write.parquet(f"{work_dir}/signatures")

    signed = spark.read.parquet(f"{work_dir}/signatures")
    others = signed.select(F.col("id").alias("other"), F.col("own").alias("next_own"))
    written = lambda c: F.array_join(F.transform(c, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")
    return signed.join(others, F.col("next_id") == F.col("other")).select(
        F.col("id").alias(key), "n_chars", "edited_sha256", written("own").alias("fingerprint"), written("new").alias("edited_fingerprint"),
        _alike("own", "new").alias("near_edited"), _alike("own", "next_own").alias("near_next"),
    )
