"""Mixing of document sources to target weights.

Targets share out a multiple of all words by weight. Equal blocks of words are then apportioned to
the sources by highest quotients (Sainte-Lague), each source's blocks to its shards the same way,
and a seeded choice picks that many blocks of every shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tallyport.llm.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, cap: int) -> DataFrame:
    """``sources`` (source, source_size) with ``target``, the words the mix takes from each.

    Sources in order of their names, null last, get the weights in turn. Together they get ``share``
    times all words; no target exceeds ``cap`` times its source, what is above goes to the others by
    weight. The window without a partition holds one row per source.
    """
    if not 0 <= share <= cap:
        raise ValueError("share must lie between 0 and cap")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))) \
        .withColumn("most", cap * F.col("source_size"))
    # Were the sources that fill up first all full, the rest would share what is left at this rate;
    # the rate that holds is the highest of these.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    rate = (share * F.sum("source_size").over(everything) - before) / after
    return (ranked.withColumn("rate", rate).withColumn("rate", F.max("rate").over(everything))
            .select("source", "source_size", F.least(F.col("most").cast("double"), F.col("rate") * F.col("weight"))
                    .alias("target")))


def apportioned(items: DataFrame, pool: list[str], key: str, weight: str, seats: str) -> DataFrame:
    """``items`` with ``quota``: the ``seats`` of each pool, dealt one by one to the highest quotient.

    The k-th seat of an item has the quotient weight / (k - 1/2). Seats that an item is sure to win
    are counted at once, so that only about two rows an item are ranked.
    """
    group = Window.partitionBy(*pool)
    total, n = F.sum(weight).over(group), F.count("*").over(group)
    won = lambda shift: F.when(total > 0, F.floor(F.greatest(F.col(seats) + shift * n / 2, F.lit(0))
                                                  * F.col(weight) / total + 0.5)).otherwise(F.lit(0)).cast("long")
    bounds = items.withColumn("sure", won(-1)).withColumn("most_seats", F.greatest(won(1), "sure"))
    contested = F.explode(F.expr("sequence(sure, most_seats)")).alias("seat")
    seat_rows = bounds.select("*", contested)  # the row of the sure seats themselves ranks first
    quotient = F.when(F.col("seat") == F.col("sure"), F.lit(float("inf"))).otherwise(F.col(weight) / (F.col("seat") - 0.5))
    ranking = group.orderBy(F.desc("quotient"), F.col(key).asc_nulls_last())
    open_seats = F.col(seats) - F.sum(F.when(F.col("seat") == F.col("sure"), F.col("sure")).otherwise(0)).over(group)
    ranked = (seat_rows.withColumn("quotient", quotient).withColumn("open_seats", open_seats)
              .withColumn("place", F.row_number().over(ranking) - n))
    return (ranked.where("quotient = double('infinity') OR place <= open_seats")
            .groupBy(*items.columns).agg(F.max("seat").alias("quota")))


def mixed(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
          weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, cap: int = 2, block_words: int = 32,
          shard_words: int = 2_000_000, seed: int = 17) -> DataFrame:
    """How many words of every document the mix takes: (id_col, size, source_size, target, taken).

    ``size`` counts the words, 0 for a null or empty text, of which nothing is taken. A source's
    documents are dealt over shards of about ``shard_words`` words and lined up there in a seeded
    order; the shard's quota of blocks is spread evenly over that line from a seeded start. A block
    is taken at most ``cap`` times. The same rows always give the same mix. Rows of a null source
    form a source of their own; repeated rows count each by itself.
    """
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                               F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, cap)
    blocks = targets.withColumn("pool", F.lit(0)).withColumn(
        "blocks", F.round(F.sum("target").over(Window.partitionBy("pool")) / block_words))
    quotas = stored(apportioned(blocks, ["pool"], "source", "target", "blocks")
                    .select("source", "source_size", "target", "quota"))

    names = quotas.withColumnRenamed("source", "name")
    shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    dealt = (sized.join(names, F.col("source").eqNullSafe(F.col("name"))).drop("name")
             .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "id"), shards)))
    cells = dealt.groupBy("source", "quota", "shard").agg(F.sum("size").alias("words"))
    cells = (apportioned(cells.withColumnRenamed("quota", "blocks"), ["source"], "shard", "words", "blocks")
             .withColumn("n", F.greatest(F.ceil(F.col("words") / block_words), F.lit(1)))
             .select(F.col("source").alias("name"), F.col("shard").alias("part"), "n",
                     F.least("quota", cap * F.col("n")).alias("picked"),
                     F.pmod(F.xxhash64(F.lit(seed + 1), "source", "shard"), F.col("n")).alias("start")))
    line = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 2), "id"), "id", "size")
    placed = dealt.withColumn("end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    chosen = placed.join(cells, F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("part")))

    def taken_before(position: Column) -> Column:
        """Words taken from the first ``position`` words of the shard's line."""
        block = F.floor(position / block_words)
        picked = lambda i: F.floor((i * F.col("picked") + F.col("start")) / F.col("n"))
        inside = position - block * block_words
        return picked(block) * block_words + inside * (picked(block + 1) - picked(block))

    return chosen.select(F.col("id").alias(id_col), "size", "source_size", "target",
                         (taken_before(F.col("end")) - taken_before(F.col("end") - F.col("size"))).alias("taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from every document."""
    return mixed(spark.read.parquet(f"{tables_dir}/documents.parquet"))
