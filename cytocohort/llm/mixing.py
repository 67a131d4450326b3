"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document hashes to a fixed point of a 24-bit line. Per source, sizes are summed over
4,096 coarse buckets of that line; the running sum shows in which bucket the source's budget
ends, and only that bucket is summed again over 4,096 finer ones. The result is one threshold
per source, and the mix is a filter: documents below it are taken once more than the others.
Thresholds are nested: a larger budget keeps everything a smaller one took, and reruns agree.

Only per-source and per-bucket sums are grouped, so a source holding most rows costs no more
than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytocohort.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096
WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share=TOTAL_SHARE,
                   max_repeats=MAX_REPEATS) -> DataFrame:
    """Words to take from each source, from a table of (source, source_size).

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share ``total_share``
    times all words. No source gives more than ``max_repeats`` times its size; what it cannot
    give is shared among the others by weight. The level at which budgets settle is found by
    adding up the sources in the order in which they reach their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    by_limit = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(total_share)))
        .withColumn("left", F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.struct(F.row_number().over(by_limit), F.col("left") / F.col("open_weight")))
    )
    settled = F.min(F.when(F.col("level.col2") <= F.col("fills_at"), F.col("level"))).over(everything)["col2"]
    target = F.least(F.col("most"), F.coalesce(settled * F.col("weight"), F.col("most")))
    return ranked.select("source", "source_size", target.alias("target"))


def _crossing(sums: DataFrame, bucket: str) -> DataFrame:
    """Per source, the bucket in which the running size passes ``need``, and the need left there."""
    run = Window.partitionBy("source_key").orderBy(bucket)
    upto = sums.withColumn("upto", F.sum("words").over(run))
    return upto.where((F.col("upto") >= F.col("need")) & (F.col("upto") - F.col("words") < F.col("need")))


def _with_keys(docs: DataFrame) -> DataFrame:
    """Adds what the mix looks at: mix_source, mix_size and mix_spot, the document's place on the line."""
    return docs.withColumns({
        # Tells a NULL source from every string.
        "mix_source": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")),
        "mix_size": word_count(F.col("text")),
        "mix_spot": F.pmod(F.xxhash64(F.col("doc_id"), F.lit("mix")), F.lit(BUCKETS * BUCKETS))})


def mixing_plan(sized: DataFrame, **settings) -> DataFrame:
    """Per source: source_size, target, how often all its documents are taken, and the threshold below
    which they are taken once more.

    ``sized`` has mix_source, mix_size and mix_spot; ``settings`` go to :func:`source_targets`.
    """
    sized = sized.select(F.col("mix_source").alias("source_key"), F.col("mix_size").alias("size"),
                         F.col("mix_spot").alias("spot"))
    coarse = materialize(sized.groupBy("source_key", F.floor(F.col("spot") / BUCKETS).alias("coarse"))
                         .agg(F.sum("size").alias("words")), "mix-buckets")
    source = F.when(F.col("source_key") != "", F.substring(F.col("source_key"), 2, 2**31 - 1))
    targets = source_targets(coarse.groupBy("source_key").agg(F.sum("words").alias("source_size"))
                             .withColumn("source", source), **settings)
    whole = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    budgets = materialize(
        targets.withColumn("source_key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
        .drop("source").withColumn("rounds", whole)
        .withColumn("need", F.col("target") - F.col("rounds") * F.col("source_size")), "mix-targets")

    edge = materialize(_crossing(coarse.join(budgets.select("source_key", "need"), "source_key"), "coarse")
                       .select("source_key", F.col("coarse").alias("edge"),
                               (F.col("need") - F.col("upto") + F.col("words")).alias("need")), "mix-edges")
    fine = (sized.join(edge, "source_key").where(F.floor(F.col("spot") / BUCKETS) == F.col("edge"))
            .groupBy("source_key", "edge", "need", F.col("spot").alias("fine")).agg(F.sum("size").alias("words")))
    # The last document goes in when that ends nearer to the budget than leaving it out.
    nearer = F.col("upto") - F.col("need") <= F.col("need") - F.col("upto") + F.col("words")
    last = _crossing(fine, "fine").select("source_key", (F.col("fine") + nearer.cast("long")).alias("threshold"))
    return materialize(budgets.join(last, "source_key", "left").select(
        F.col("source_key").alias("mix_source"), F.col("source_size").cast("long").alias("source_size"), "target",
        F.col("rounds").alias("mix_rounds"), F.coalesce("threshold", F.lit(0)).alias("mix_threshold")), "mix-plan")


def _times() -> Column:
    return F.when(F.col("mix_size") > 0, F.col("mix_rounds") + (F.col("mix_spot") < F.col("mix_threshold")).cast("long")).otherwise(0)


def mix(docs: DataFrame, **settings) -> DataFrame:
    """How many words of each document a weighted mix of its sources takes.

    ``docs`` has doc_id, source and text; ``settings`` go to :func:`source_targets`. One row per
    input row: doc_id, size, source_size, target, taken. A document is taken whole, 0, 1 or 2
    times. NULL and empty texts have size 0 and are never taken; rows with equal doc_id are taken
    alike; an empty table gives no rows. A NULL source is a source of its own, after all others.
    """
    sized = materialize(_with_keys(docs.select("doc_id", "source", "text"))
                        .select("doc_id", "mix_source", "mix_size", "mix_spot"), "mix-sizes")
    return sized.join(mixing_plan(sized, **settings), "mix_source").select(
        "doc_id", F.col("mix_size").alias("size"), "source_size", "target", (F.col("mix_size") * _times()).alias("taken"))


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix that :func:`mix` describes, each as often as it is taken.

    Only the small plan of the sources is joined to the documents, so their texts stay where they are.
    """
    sized = materialize(_with_keys(docs.select("doc_id", "source", "text"))
                        .select("mix_source", "mix_size", "mix_spot"), "mix-sizes")
    plan = mixing_plan(sized, **settings).select("mix_source", "mix_rounds", "mix_threshold")
    # Rows travel as one value, so that columns named like those added here keep what they hold.
    whole = _with_keys(docs.select(F.struct("*").alias("mix_row"), "doc_id", "source", "text"))
    taken = (whole.select("mix_row", "mix_source", "mix_size", "mix_spot").join(plan, "mix_source")
             .withColumn("mix_times", _times()).where("mix_times > 0"))
    return taken.select("mix_row", F.explode(F.sequence(F.lit(1), F.col("mix_times").cast("int")))).select("mix_row.*")
