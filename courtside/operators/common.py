"""Small plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.sources.sinks import materialize

_ONE = "__one"


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a global aggregate (exactly one row) to every row
    of df. The one-row side is broadcast and matched on a constant key, an
    equi-join whose build side cannot grow with the data."""
    t = totals.withColumn(_ONE, F.lit(1))
    return df.withColumn(_ONE, F.lit(1)).join(F.broadcast(t), _ONE, "inner").drop(_ONE)


def with_levels(df: DataFrame, levels: dict[str, list]) -> DataFrame:
    """Repeat each row once per combination of the given category levels (a
    fixed grid such as 3 tiers x 6 clusters), by exploding a literal array."""
    names = list(levels)
    combos: list[tuple] = [()]
    for name in names:
        combos = [c + (v,) for c in combos for v in levels[name]]
    arr = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, combo)]) for combo in combos])
    return df.withColumn("__lvl", F.explode(arr)).select(
        *[c for c in df.columns], *[F.col(f"__lvl.{n}").alias(n) for n in names]
    )


# monotonically_increasing_id keeps a row's place within its partition in
# the low 33 bits and the partition index above them.
_POSITION_BITS = 33


def rank_rows(df: DataFrame, order: list[Column], within: list[str] = (), out: str = "rank") -> DataFrame:
    """Add ``out``, 1-based row numbers in ``order``, restarting at 1 for each
    value of ``within``: what row_number() over a window ordered by ``order``
    and partitioned by ``within`` gives, without that window's single task per
    group (a whole slate, or a whole date whose rows grow with the archive).

    The rows are range-partitioned and sorted by (within, order), so the
    sort spreads over as many tasks as the rows need. Each sorted partition's
    row count goes to a table of one row per partition; its running totals
    give every partition's first global position, and a row's global position
    is that offset plus its place in its partition. Within a group the number
    is the global position minus the group's first position, plus one.

    The sorted rows are stored once before they are numbered: every run of a
    range-partitioned sort samples its own bounds, so the counts and the rows
    must come from the same stored partitions."""
    keys = [F.col(c) for c in within] + list(order)
    s = materialize(df.orderBy(*keys)).withColumn("__id", F.monotonically_increasing_id())
    s = s.withColumns({
        "__part": F.shiftright("__id", _POSITION_BITS),
        "__pos": F.col("__id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
    })
    counts = s.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per sorted partition: bounded by the partition count.
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    g = s.join(F.broadcast(offsets), "__part").withColumn("__g", F.col("__off") + F.col("__pos"))
    if within:
        first = g.groupBy(*within).agg(F.min("__g").alias("__first"))
        first = first.select(*[F.col(c).alias(f"__w_{c}") for c in within], "__first")
        cond = None
        for c in within:
            eq = g[c].eqNullSafe(first[f"__w_{c}"])
            cond = eq if cond is None else cond & eq
        g = g.join(first, cond, "inner").drop(*[f"__w_{c}" for c in within])
        number = F.col("__g") - F.col("__first") + F.lit(1)
    else:
        number = F.col("__g") + F.lit(1)
    return g.withColumn(out, number.cast("int")).select(*df.columns, out)
