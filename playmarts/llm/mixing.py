"""Mixing document sources to target weights by minimum-cost flow.

Documents may belong to several sources. Those with the same memberships form a
pattern, and the words of each pattern are routed to the sources' quotas. A
document may be used more than once, and each further use costs more than the one
before, so the flow repeats documents only where a source needs it. The flow is
solved over patterns, not documents; then documents are picked by a seeded hash
until each pattern gives what was routed from it.

The number of patterns must be moderate, as it is for any table whose sources one
would list (``MAX_PATTERNS``); more raise an error. Documents without words or
without sources are never taken. Rows with equal ids and sizes are picked
together. Reruns with the same seed pick the same documents.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmarts.llm.common import read_table, stored

WEIGHTS = (3, 1, 2)
SHARE_OF_WORDS = 1.5
MAX_USES = 2
MAX_PATTERNS = 100_000
#: A pattern's documents are counted in this many ranges of their tickets before one is looked at closely.
TICKET_RANGES = 4096
PLAN = "pattern string, uses long, upto long, also long"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_words(sizes: dict[str | None, int], weights: Iterable[int] = WEIGHTS, share: float = SHARE_OF_WORDS,
                 ceiling: float = MAX_USES) -> dict[str | None, float]:
    """Each source's words in the mix: ``share`` of all words, dealt by weight.

    The weights repeat over the sources by code point, the nameless last. No source
    gets more than ``ceiling`` times its size; what it can't use goes to the others.
    """
    names, weights = sorted(sizes, key=lambda s: (s is None, s or "")), list(weights)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, left, open_ = {}, share * sum(sizes.values()), list(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > ceiling * sizes[s]]
        for s in full or open_:
            targets[s] = float(ceiling * sizes[s] if full else weight[s] * unit)
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in full] if full else []
    return targets


def route(patterns: dict[tuple, int], quotas: dict[str | None, int], max_uses: int = MAX_USES) -> dict[tuple, dict]:
    """Words that each pattern gives to each of its sources, at the least repetition.

    The k-th use of a pattern's words costs more than the one before, so the flow is
    augmented use by use: first everything that one use can give, then the second.
    An augmenting path may move an earlier pattern's words to another of its sources.
    """
    flow = {p: dict.fromkeys(p, 0) for p in patterns}
    room, holders = dict(quotas), {}
    for p in patterns:
        for s in p:
            holders.setdefault(s, []).append(p)
    for use in range(1, max_uses + 1):
        for p, words in patterns.items():
            while (spare := use * words - sum(flow[p].values())) > 0:
                came, queue, end = {("p", p): None}, deque([("p", p)]), None
                while queue and end is None:
                    kind, at = node = queue.popleft()
                    if kind == "s" and room.get(at, 0) > 0:
                        end = node
                        break
                    nexts = [("s", s) for s in at] if kind == "p" else [("p", h) for h in holders[at] if flow[h][at] > 0]
                    for n in nexts:
                        if n not in came:
                            came[n] = node
                            queue.append(n)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                steps = list(zip(path[1:], path))
                amount = min([spare, room[end[1]], *(flow[b[1]][a[1]] for a, b in steps if a[0] == "s")])
                for a, b in steps:
                    if a[0] == "p":
                        flow[a[1]][b[1]] += amount
                    else:
                        flow[b[1]][a[1]] -= amount
                room[end[1]] -= amount
    return flow


def pattern_of(sources: Column) -> Column:
    """A document's memberships as one text value."""
    return F.to_json(F.array_sort(F.array_distinct(F.coalesce(sources, F.array()))))


def ticket_of(key: Column, size: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, size), 1)


def mixing_plan(docs: DataFrame, quotas: dict[str | None, float], max_uses: int = MAX_USES) -> DataFrame:
    """What to take of each pattern, one row each.

    ``docs`` has ``pattern``, ``size`` and ``ticket``. Every document is used
    ``uses`` times, and once more if its ticket is at most ``upto`` or equals
    ``also``: the one document that best closes the gap left to the routed words.
    """
    spark = docs.sparkSession
    docs = docs.where("size > 0")
    found = docs.groupBy("pattern").agg(F.sum("size").alias("size")).limit(MAX_PATTERNS + 1).collect()
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} combinations of sources")
    sizes = {r["pattern"]: r["size"] for r in sorted(found)}
    members = {p: tuple(json.loads(p)) for p in sizes}
    flow = route({members[p]: n for p, n in sizes.items()}, {s: round(q) for s, q in quotas.items()}, max_uses)
    routed = {p: divmod(sum(flow[members[p]].values()), sizes[p]) for p in sizes}

    rest = spark.createDataFrame([(p, r) for p, (_, r) in routed.items()], "pattern string, rest long")
    width = 2**63 // TICKET_RANGES
    ranges = (docs.groupBy("pattern", F.floor(F.col("ticket") / width).alias("range")).agg(F.sum("size").alias("size"))
              .withColumn("upto", F.sum("size").over(Window.partitionBy("pattern").orderBy("range")))
              .join(F.broadcast(rest), "pattern").where("upto > rest")
              .groupBy("pattern").agg(F.min(F.struct("range", (F.col("upto") - F.col("size")).alias("before"), "rest")).alias("r"))
              .select("pattern", "r.*"))
    edge = {r["pattern"]: r for r in ranges.collect()}
    edges = spark.createDataFrame([(p, r["range"], r["before"], r["rest"]) for p, r in edge.items()],
                                  "pattern string, range long, before long, rest long")
    inside = (docs.join(F.broadcast(edges), "pattern").where(F.floor(F.col("ticket") / width) == F.col("range"))
              .withColumn("taken", F.col("before") + F.sum("size").over(Window.partitionBy("pattern").orderBy("ticket")))
              .where("taken <= rest").groupBy("pattern").agg(F.max("ticket").alias("ticket"), F.max("taken").alias("taken")))
    last = {r["pattern"]: (r["ticket"], r["taken"]) for r in inside.collect()}
    begun = {p: last.get(p) or (r["range"] * width - 1, r["before"]) for p, r in edge.items()}
    gaps = spark.createDataFrame([(p, t, routed[p][1] - taken) for p, (t, taken) in begun.items()],
                                 "pattern string, upto long, gap long")
    off = F.abs(F.col("size") - F.col("gap"))
    closing = (docs.join(F.broadcast(gaps), "pattern").where((F.col("ticket") > F.col("upto")) & (off < F.col("gap")))
               .groupBy("pattern").agg(F.min(F.struct(off.alias("off"), "ticket")).alias("c")))
    also = {r["pattern"]: r["c"]["ticket"] for r in closing.collect()}
    return spark.createDataFrame([(p, routed[p][0], begun.get(p, (-1,))[0], also.get(p, -1)) for p in sizes], PLAN)


def times_taken(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs``, with ``pattern`` and ``ticket``, and how often the mix ``uses`` each."""
    more = (F.col("ticket") <= F.col("upto")) | (F.col("ticket") == F.col("also"))
    return (docs.join(F.broadcast(plan), "pattern", "left")
            .withColumn("uses", F.when(F.col("size") > 0, F.coalesce(F.col("uses") + more.cast("long"), F.lit(0))).otherwise(0))
            .drop("upto", "also"))


def prepared(docs: DataFrame, sources: Column, seed: int) -> DataFrame:
    """The id, source, size, pattern and ticket of each document."""
    size = word_count(F.col("text"))
    return (docs.select("doc_id", "source", size.alias("size"), pattern_of(sources).alias("pattern"))
            .withColumn("ticket", ticket_of(F.col("doc_id"), F.col("size"), seed)))


def weighted_quotas(docs: DataFrame) -> tuple[dict, dict]:
    """Words and target of every source."""
    found = docs.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_PATTERNS + 1).collect()
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} sources")
    sizes = {r["source"]: r["size"] for r in found}
    return sizes, target_words(sizes)


def mixed_sources(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """How many words of every document go into a mix of all sources by weight."""
    docs = stored(prepared(read_table(spark, data_dir, "documents"), F.array("source"), seed))
    sizes, targets = weighted_quotas(docs)
    known = spark.createDataFrame([(s, n, targets[s]) for s, n in sizes.items()], "name string, source_size long, target double")
    return (times_taken(docs, mixing_plan(docs, targets))
            .join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", (F.col("uses") * F.col("size")).alias("taken")))


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` as the mix has them: left out, once or repeated."""
    known = stored(prepared(docs, F.array("source"), seed))
    plan = mixing_plan(known, weighted_quotas(known)[1])
    size = word_count(F.col("text"))
    whole = docs.select(F.struct(*docs.columns).alias("row"), size.alias("size"), pattern_of(F.array("source")).alias("pattern"),
                        ticket_of(F.col("doc_id"), size, seed).alias("ticket"))
    return (times_taken(whole, plan).where("uses > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("uses")))).select("row.*"))
