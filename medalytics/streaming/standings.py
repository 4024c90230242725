"""Tables that follow the award feed by what is known of each award.

Both jobs append, for each award that a batch names, its first counted copy and its
first revocation in that batch. The smallest of these over all batches decide, so
neither the order in which files are read nor a batch that is repeated after a stop
changes anything, and a batch costs what it holds. A revocation may come at any
time, so awards are kept for the whole edition.

* ``follow_medals`` adds the feed's awards to the medals of the results history.
  Like the other tables over the whole feed, the totals are brought up to date after
  the first, second, fourth, eighth batch and so on, and at the end of each run.
* ``follow_corrections`` lists awards that were revoked after they were shown.

Totals are committed together with the number of batches they include, so that the
same change never counts twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalytics.operators.ranking import rank_by_scores
from medalytics.plans.scope import STARTS_CTE, lookup_codes
from medalytics.schema import MEDALS
from medalytics.session import work_root
from medalytics.sources import sinks
from medalytics.streaming.feed import due

COLOURS = {"gold": "Gold", "silver": "Silver", "bronze": "Bronze"}


def award_events(messages: DataFrame) -> DataFrame:
    """(award_id, revoked, received, noc, medal) of countable awards and of revocations."""
    countable = (F.col("action") == "award") & F.col("medal").isin(MEDALS) & F.col("noc").isNotNull()
    revoked = F.col("action") == "revoke"
    return (messages.where(countable | (revoked & F.col("ref_feed_id").isNotNull()))
            .select(F.when(revoked, F.col("ref_feed_id")).otherwise(F.col("feed_id")).alias("award_id"),
                    revoked.alias("revoked"), F.unix_micros("received_ts").alias("received"), "noc", "medal"))


def award_times(events: DataFrame) -> DataFrame:
    """(award_id, shown, revoked): first counted copy and first revocation of each award."""
    copy = F.when(~F.col("revoked"), F.struct("received", "noc", "medal"))
    return events.groupBy("award_id").agg(
        F.min(copy).alias("shown"), F.min(F.when(F.col("revoked"), F.col("received"))).alias("revoked"))


def all_times(spark: SparkSession, root: str) -> DataFrame:
    """``award_times`` over all batches stored under ``root``."""
    return (sinks.read_published(spark, root, "times").groupBy("award_id")
            .agg(F.min("shown").alias("shown"), F.min("revoked").alias("revoked")))


def medals_of(starts_df: DataFrame) -> DataFrame:
    """(noc, gold, silver, bronze): medal starts of each committee that has any."""
    return starts_df.where(F.col("medal").isin(MEDALS)).groupBy("noc").agg(*(F.count_if(F.col("medal") == m).alias(c) for c, m in COLOURS.items()))


def standings(history: DataFrame, live: DataFrame) -> DataFrame:
    """History and live awards added up per committee and ranked, gold first."""
    both = (history.withColumn("n_live", F.lit(0).cast("long"))
            .unionByName(live.withColumn("n_live", F.col("gold") + F.col("silver") + F.col("bronze"))))
    total = (both.groupBy("noc").agg(*(F.sum(c).alias(c) for c in [*COLOURS, "n_live"]))
             .where("gold > 0 OR silver > 0 OR bronze > 0"))
    return rank_by_scores(total, list(COLOURS)).select("noc", *COLOURS, "n_live", "rank")


def add_changes(root: str) -> Callable[[DataFrame, int], None]:
    """The function that adds a batch's changes to the totals committed under ``root``."""
    def add(changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        live = changes.groupBy("noc").agg(*(
            F.sum(F.when(F.col("medal") == m, F.col("n")).otherwise(0)).alias(c) for c, m in COLOURS.items()))
        if sinks.latest_commit(spark, root) is not None:
            if sinks.read_published(spark, root, "progress").first()["batch_id"] >= batch_id:
                return
            live = live.unionByName(sinks.read_published(spark, root, "live"))
        live = live.groupBy("noc").agg(*(F.sum(c).alias(c) for c in COLOURS)).checkpoint()
        history = sinks.read_published(spark, os.path.join(root, "history"), "history")
        sinks.publish({"live": live, "standings": standings(history, live),
                       "progress": spark.createDataFrame([(batch_id,)], "batch_id long")}, root)
    return add


def count_awards(spark: SparkSession, root: str, times_root: str) -> None:
    """Bring the totals under ``root`` up to date with the stored batches."""
    commit = sinks.latest_commit(spark, times_root)
    if commit is None:
        return
    counted = (all_times(spark, times_root).where("shown IS NOT NULL AND revoked IS NULL")
               .groupBy("shown.noc", "shown.medal").agg(F.count(F.lit(1)).alias("n")))
    if sinks.latest_commit(spark, root) is not None:
        before = sinks.read_published(spark, root, "live").select("noc", F.explode(F.create_map(
            *(x for c, m in COLOURS.items() for x in (F.lit(m), -F.col(c))))).alias("medal", "n"))
        counted = counted.unionByName(before)
    add_changes(root)(counted, len(commit["tables"]["times"]))


def follow_medals(messages: DataFrame, starts_df: DataFrame, repaired_lookup: DataFrame, root: str) -> DataFrame:
    """Bring the all-time medal table under ``root`` up to date with a feed stream.

    Awards of committees that the lookup lacks do not count. The history is
    counted when the table is first made. Run it again to continue with messages
    that have come since.
    """
    spark = starts_df.sparkSession
    work_root(spark)
    history_root, times_root = os.path.join(root, "history"), os.path.join(root, "times")
    if sinks.latest_commit(spark, history_root) is None:
        sinks.publish({"history": medals_of(starts_df)}, history_root)
    known = lookup_codes(repaired_lookup).withColumn("_known", F.lit(True))

    def follow(batch: DataFrame, batch_id: int) -> None:
        events = award_events(batch).join(known, "noc", "left").where("revoked OR _known")
        if due(len(sinks.publish({"times": award_times(events)}, times_root, extend=True)["times"])):
            count_awards(spark, root, times_root)

    _run(messages, follow, root)
    count_awards(spark, root, times_root)
    return sinks.read_published(spark, root, "standings")


def follow_corrections(messages: DataFrame, root: str) -> DataFrame:
    """Awards revoked after they were first shown, from a feed stream, to its present end."""
    spark = messages.sparkSession
    work_root(spark)

    def follow(batch: DataFrame, batch_id: int) -> None:
        sinks.publish({"times": award_times(award_events(batch))}, root, extend=True)

    _run(messages, follow, root)
    late = all_times(spark, root).select("award_id", "shown.*", "revoked").where("revoked > received")
    return late.select(F.col("award_id").alias("feed_id"), "noc", "medal",
                       F.timestamp_micros("received").alias("shown_ts"), F.timestamp_micros("revoked").alias("revoked_ts"),
                       ((F.col("revoked") - F.col("received")) / 1e6).alias("delay_seconds"))


def _run(stream: DataFrame, write: Callable[[DataFrame, int], None], root: str) -> None:
    """Process everything the stream offers now, then stop."""
    (stream.writeStream.foreachBatch(write)
     .option("checkpointLocation", os.path.join(root, "_checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())


# Reference SQL (DuckDB) over the whole feed as a table.

ALL_TIME_MEDAL_TABLE_SQL = STARTS_CTE + """,
awards AS (
    SELECT noc, medal FROM (
        SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY received_ts, noc, medal) AS copy
        FROM result_feed WHERE action = 'award' AND medal IN ('Gold', 'Silver', 'Bronze')
          AND noc IN (SELECT noc FROM lookup))
    WHERE copy = 1 AND feed_id NOT IN (
        SELECT ref_feed_id FROM result_feed WHERE action = 'revoke' AND ref_feed_id IS NOT NULL)
),
medals AS (SELECT noc, medal, 0 AS live FROM starts UNION ALL SELECT noc, medal, 1 FROM awards),
totals AS (
    SELECT noc, count(*) FILTER (WHERE medal = 'Gold')::BIGINT AS gold,
           count(*) FILTER (WHERE medal = 'Silver')::BIGINT AS silver,
           count(*) FILTER (WHERE medal = 'Bronze')::BIGINT AS bronze, sum(live)::BIGINT AS n_live
    FROM medals GROUP BY noc
)
SELECT *, rank() OVER (ORDER BY gold DESC, silver DESC, bronze DESC)::INT AS rank
FROM totals WHERE gold + silver + bronze > 0
"""

LATE_FEED_CORRECTIONS_SQL = """
WITH shown AS (
    SELECT feed_id, noc, medal, received_ts FROM result_feed
    WHERE action = 'award' AND medal IN ('Gold', 'Silver', 'Bronze') AND noc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY received_ts, noc, medal) = 1
),
revoked AS (
    SELECT ref_feed_id AS feed_id, min(received_ts) AS revoked_ts
    FROM result_feed WHERE action = 'revoke' GROUP BY ref_feed_id
)
SELECT feed_id, noc, medal, received_ts::TIMESTAMP AS shown_ts, revoked_ts::TIMESTAMP AS revoked_ts,
       (epoch_us(revoked_ts) - epoch_us(received_ts)) / 1e6 AS delay_seconds
FROM shown JOIN revoked USING (feed_id) WHERE revoked_ts > received_ts
"""
