"""How far authors' posts are spread by others, directly and through further authors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of an author's influence that goes on to the authors they repost.
PASSED_ON = 0.85


def author_influence(current_posts: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Per author: how often others repost them, and their influence, which is 1 on average.

    Every author starts with the same influence and passes ``PASSED_ON`` of it to the
    authors they repost, in proportion to the reposts; what authors without reposts
    would pass goes to all alike. Each step follows the links once more. Soon every
    author gains by a similar factor less than the step before; the smallest and the
    largest factor bound what all further steps add. Steps end when that is known to
    within ``tolerance`` for every author.

    What goes to all alike only scales the result, so steps follow links alone, and
    authors whom no further influence reaches drop out. Reposts are counted per
    author and post before they meet the posts, so a viral post is no hot key.
    """
    named = current_posts.where(F.col("author").isNotNull())
    reposts = named.where(F.col("retweet_of").isNotNull()).groupBy(F.col("author").alias("source"), F.col("retweet_of").alias("post_id")).agg(F.count("*").alias("n"))
    links = (
        reposts.join(named.select("post_id", F.col("author").alias("target")), "post_id")
        .where("source != target")
        .groupBy("source", "target")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    leaving = links.groupBy("source").agg(F.sum("n").alias("leaving"))
    weighed = links.join(leaving, "source").select("source", "target", (PASSED_ON * F.col("n") / F.col("leaving")).alias("weight")).checkpoint()
    steps, total = [], 0.0
    reached = weighed.groupBy(F.col("target").alias("author")).agg(F.sum("weight").alias("influence")).withColumn("last", F.lit(None).cast("double")).checkpoint()
    while True:
        factor = F.col("influence") / F.col("last")
        added, most, low, high = reached.agg(F.sum("influence"), F.max("influence"), F.min(factor), F.max(factor)).first()
        if not added:
            break
        steps.append(reached)
        total += added
        if added * PASSED_ON / (1 - PASSED_ON) < tolerance:
            break
        if high is not None and high < 1:
            least, utmost = low / (1 - low), high / (1 - high)
            if most * (utmost - least) / 2 < tolerance:
                rest = (least + utmost) / 2
                steps.append(reached.withColumn("influence", F.col("influence") * rest))
                total += added * rest
                break
        before = reached.where("influence > 0").select("author", F.col("influence").alias("last"))
        onward = weighed.join(before, F.col("author") == F.col("source")).groupBy("target").agg(F.sum(F.col("weight") * F.col("last")).alias("gain"))
        # Nobody is reached who wasn't before.
        reached = before.join(onward, F.col("author") == F.col("target"), "left").select("author", F.coalesce("gain", F.lit(0.0)).alias("influence"), "last").checkpoint()
    authors = named.select("author").distinct()
    received = links.groupBy(F.col("target").alias("author")).agg(F.sum("n").alias("reposts"))
    if not steps:
        return authors.select("author", F.lit(0).cast("long").alias("reposts"), F.lit(1.0).alias("influence"))
    gained = reduce(DataFrame.unionByName, steps).groupBy("author").agg(F.sum("influence").alias("gained"))
    count = authors.count()
    influence = (1 + F.coalesce("gained", F.lit(0.0))) * (count / (count + total))
    return authors.join(received.join(gained, "author"), "author", "left").select("author", F.coalesce("reposts", F.lit(0)).alias("reposts"), influence.alias("influence"))
