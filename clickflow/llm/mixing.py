"""Mixing the sources of a corpus to target weights.

Each source gets a target number of words, and its words should come from
documents about as long as those of the whole corpus, so that sources don't
differ more than they must. Entropy balancing finds how often to take each
document: the rates closest to taking every document alike that reach the
target and a mean length moved towards that of the corpus. They are the
exponential tilt ``rate / (most - rate) = exp(a + b * length)``; Newton steps
over all documents, aggregated by source, solve the convex dual for ``a`` and
``b``. Rates are then rounded to whole copies.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.session import work_path

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
# Words in the mix as a share of all words, and the most copies of a document.
SHARE, MOST = 1.5, 2.0
# Documents that are rounded together, about; a larger source is dealt into slices.
SLICE = 10_000
ROUNDS, CLOSE = 30, 1e-9
# How far a source's length moves at most, in standard deviations, if hardly any of it is taken.
MOVE = 0.5
# Keeps the tilt finite where a few documents would have to carry the move.
RIDGE = 0.002


def _stored(frame: DataFrame, name: str) -> DataFrame:
    frame.write.parquet(path := work_path(frame.sparkSession, name))
    return frame.sparkSession.read.parquet(path)


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Adds ``target`` to ``sources`` (source, source_size): its words in the mix.

    ``share`` of all words is dealt by weight. No source gets more than
    ``most`` times its size; what it can't take is dealt to the others by
    weight. Only this table of one row for each source is put in one order.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    pattern = F.array(*map(F.lit, weights))
    full = most * F.col("source_size")
    weighed = sources.withColumn("weight", F.get(pattern, (F.row_number().over(by_name) - 1) % len(weights))).withColumn(
        "full", full
    )
    # Sources fill up in the order of room by weight. The level is what a unit of weight gets once those before are full.
    filling = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("full").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everyone) - before) / rest
    open_level = F.when(F.col("full") > F.col("level") * F.col("weight"), F.col("level"))
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.first(open_level, ignorenulls=True).over(everyone))
        .withColumn("target", F.coalesce(F.least("full", F.col("level") * F.col("weight")), "full"))
        .select("source", "source_size", "target")
    )


def length_aims(cells: DataFrame, targets: DataFrame, most: float = MOST) -> DataFrame:
    """Adds ``n_documents``, ``rate`` and ``aim`` to ``targets`` (source, source_size, target).

    ``rate`` is how often the source is taken on average. Lengths are
    logarithms of words, and each word counts with the length of its document.
    ``aim`` is the source's mean length, moved towards that of all ``cells``
    (source, size, n documents) as far as it goes by :data:`MOVE`; the more of
    a source is taken, the less choice it leaves.
    """
    words, length = F.col("size") * F.col("n"), F.log(F.greatest("size", F.lit(1)))
    facts = cells.groupBy(F.col("source").alias("of")).agg(
        F.sum("n").alias("n_documents"),
        F.sum(words).alias("words"),
        (F.sum(words * length) / F.nullif(F.sum(words), F.lit(0))).alias("mean"),
        (F.sum(words * length * length) / F.nullif(F.sum(words), F.lit(0))).alias("square"),
    )
    overall = facts.agg(F.sum(F.col("words") * F.col("mean")) / F.nullif(F.sum("words"), F.lit(0))).first()[0] or 0.0
    rate = F.col("target") / F.greatest("source_size", F.lit(1))
    joined = targets.join(facts, F.col("source").eqNullSafe(F.col("of"))).withColumn("rate", rate)
    spread = F.sqrt(F.greatest(F.col("square") - F.col("mean") * F.col("mean"), F.lit(0.0)))
    room = MOVE * spread * (1 - F.col("rate") / most)
    aim = F.col("mean") + F.greatest(-room, F.least(room, overall - F.col("mean")))
    # Sums differ in their last digits from run to run.
    return joined.select("source", "source_size", "target", "n_documents", "rate", F.round(aim, 9).alias("aim"))


def tilted(size: Column, most: float = MOST) -> Column:
    """How often to take a document of ``size`` words, given its source's ``a``, ``b`` and ``aim``."""
    return most / (1 + F.exp(-(F.col("a") + F.col("b") * (F.log(F.greatest(size, F.lit(1))) - F.col("aim")))))


def balance(cells: DataFrame, aims: DataFrame, most: float = MOST) -> DataFrame:
    """Adds the multipliers ``a`` and ``b`` to ``aims`` (:func:`length_aims`), from ``cells`` (source, size, n documents).

    With them, the rates of :func:`tilted` reach a source's target of words
    and its mean length, the latter up to :data:`RIDGE` times ``b``. A source
    that is taken whole ``most`` times, or not at all, has no finite
    multipliers; its ``a`` and ``b`` stay null.
    """
    cells = cells.withColumnRenamed("source", "of")
    same = F.col("source").eqNullSafe(F.col("of"))
    inner = (F.col("rate") > 0) & (F.col("rate") < most * (1 - 1e-12))
    # Equal rates reach the target; from there the length is moved.
    start = {"a": F.log(F.col("rate") / (most - F.col("rate"))), "b": F.lit(0.0), "off": F.lit(1.0)}
    state = _stored(aims.withColumns({name: F.when(inner, value) for name, value in start.items()}), "mix-state")
    for _ in range(ROUNDS):
        joined = cells.join(state.where("a IS NOT NULL"), same)
        taken = joined.select(
            "of", "target", "b", (F.log(F.greatest("size", F.lit(1))) - F.col("aim")).alias("z"),
            (F.col("size") * F.col("n") * tilted(F.col("size"), most)).alias("taken"),
            (1 - tilted(F.col("size"), most) / most).alias("left"),
        )
        slope, ridge = F.col("taken") * F.col("left"), RIDGE * F.first("target")
        sums = taken.groupBy("of").agg(
            (F.first("target") - F.sum("taken")).alias("g0"),
            (-F.sum(F.col("taken") * F.col("z")) - ridge * F.first("b")).alias("g1"),
            F.sum(slope).alias("h0"),
            F.sum(slope * F.col("z")).alias("h1"),
            (F.sum(slope * F.col("z") * F.col("z")) + ridge).alias("h2"),
        )
        det = F.col("h0") * F.col("h2") - F.col("h1") * F.col("h1")
        step_a = (F.col("h2") * F.col("g0") - F.col("h1") * F.col("g1")) / det
        step_b = (F.col("h0") * F.col("g1") - F.col("h1") * F.col("g0")) / det
        # Far from the solution whole steps can overshoot.
        part = 1 / F.greatest(F.lit(1.0), F.abs(step_a), F.abs(step_b))
        moved = state.join(sums, same, "left").select(
            *aims.columns,
            (F.col("a") + part * step_a).alias("a"),
            (F.col("b") + part * step_b).alias("b"),
            ((F.abs("g0") + F.abs("g1")) / F.col("target")).alias("off"),
        )
        state = _stored(moved, "mix-state")
        if (state.agg(F.max("off")).first()[0] or 0.0) < CLOSE:
            break
    return state.withColumns({"a": F.round("a", 9), "b": F.round("b", 9)})


def whole_copies(sizes: list[int], rates: list[float]) -> list[int]:
    """Each rate rounded up or down, for documents from the longest to the shortest.

    A document is rounded the way that brings the words taken so far closer
    to the words wanted so far; shorter documents make up for what is left.
    """
    copies, due = [], 0.0
    for size, rate in zip(sizes, rates):
        least = int(rate)
        due += (rate - least) * size
        more = rate > least and 2 * due >= size
        due -= more * size
        copies.append(least + more)
    return copies


def mix_sources(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights=WEIGHTS,
    share: float = SHARE,
    most: float = MOST,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``id_col``, ``size`` (words), ``source_size``, ``target``,
    ``rate``, ``copies`` and ``taken`` (copies x size). The documents of a
    source are rounded in slices of about :data:`SLICE`, dealt by a hash of
    the id, so that no source is rounded in one task. Reruns agree.

    A null source is a source of its own; a null or empty text has size 0. A
    source without words has target 0. Repeated rows count each.
    """
    sizes = _stored(
        documents.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
        ),
        "mix-sizes",
    )
    cells = _stored(sizes.groupBy("source", "size").agg(F.count("*").alias("n")), "mix-cells")
    sources = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    solved = balance(cells, length_aims(cells, source_targets(sources, weights, share, most), most), most)
    slices = F.ceil(F.col("n_documents") / SLICE)
    solved = solved.withColumnRenamed("source", "of")
    rated = sizes.join(solved, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").cast("string").alias("id"),  # pandas would turn a whole number into a float beside a null
        "source",
        "size",
        "source_size",
        "target",
        F.coalesce(tilted(F.col("size"), most), "rate").alias("rate"),
        F.xxhash64("id").alias("order"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(slices, F.lit(1))).alias("slice"),
    )
    kind = documents.schema[id_col].dataType
    columns = ("id", "size", "source_size", "target", "rate")
    schema = T.StructType([*[rated.schema[c] for c in columns], T.StructField("copies", T.LongType())])

    def round_slice(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "order"], ascending=[False, True], kind="stable")
        return rows[list(columns)].assign(copies=whole_copies(rows["size"].tolist(), rows["rate"].tolist()))

    return (
        rated.groupBy("source", "slice")
        .applyInPandas(round_slice, schema)
        .select(F.col("id").cast(kind).alias(id_col), *columns[1:], "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def take_mix(documents: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns.

    Rows that share an id, a null one too, are taken alike.
    """
    taken = mix_sources(documents, id_col, **options).groupBy(F.col(id_col).alias("id")).agg(F.max("copies").alias("n"))
    row = documents.select(F.struct("*").alias("row"))
    joined = row.join(taken.where("n > 0"), F.col(f"row.{id_col}").eqNullSafe(F.col("id")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("n")))).select("row.*")
