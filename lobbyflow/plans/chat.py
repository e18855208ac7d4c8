"""Reports on recorded chat lines, on their own and combined with player events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, explode, expr, zeroifnull

from lobbyflow.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, floor_to, utc_day
from lobbyflow.functions.exact import wide_product
from lobbyflow.functions.messages import word_message
from lobbyflow.functions.text import all_words, without_cr
from lobbyflow.operators.lookup import lookup
from lobbyflow.operators.ordered import running_sum, scan
from lobbyflow.operators.ranking import top_per_group
from lobbyflow.operators.windows import WORD_WINDOWS
from lobbyflow.plans.engagement import ONLINE_DELTA
from lobbyflow.sinks.files import OutputFolder
from lobbyflow.sources.records import read_events
from lobbyflow.sources.tables import SOCKET_LINES
from lobbyflow.sources.text import explode_chat_words, repartition_to_cores
from lobbyflow.storage import materialize

# Chat within this interval of the start of a high-disconnect minute counts as a reaction to it.
REACTION_WINDOW_MS = 3 * MINUTE_MS


def _read_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_chat_words(
        repartition_to_cores(SOCKET_LINES.read(spark, data_dir).drop("line_id"))
    )


def _read_windowed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    window_start = floor_to("unix_millis(received_at)", WORD_WINDOWS.size_ms).alias(
        "window_start"
    )
    return SOCKET_LINES.read(spark, data_dir).select(
        window_start, without_cr("line").alias("line")
    )


def word_window_count_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the word stream's counts and messages per 20-second window over the full history."""
    counts = (
        repartition_to_cores(_read_windowed_lines(spark, data_dir))
        .select("window_start", explode(all_words("line")).alias("word"))
        .groupBy("window_start", "word")
        .agg(WORD_WINDOWS.end(), count("*").alias("n"))
    )
    return OutputFolder(spark, output).table_and_lines("counts", counts, word_message())


def trending_words(
    spark: SparkSession, data_dir: str, min_count: int = 5, min_lift: int = 5
) -> DataFrame:
    """Find words whose relative frequency in an hour far exceeds that of the preceding 24 hours.

    ``n`` is the word's count in the hour and ``m`` its count in the preceding 24 hours. Both
    baseline counts use add-one smoothing, so a previously unseen word has a finite ``lift``.
    """
    hourly_counts = materialize(
        _read_words(spark, data_dir)
        .groupBy(floor_to("received_ms", HOUR_MS).alias("hour_start"), "word")
        .agg(count("*").alias("n"))
    )
    totals = (
        hourly_counts.groupBy("hour_start")
        .agg(F.sum("n").alias("words"))
        .withColumn("age_ms", expr(f"explode(sequence(0, {DAY_MS}, {HOUR_MS}))"))
        .groupBy(expr("hour_start + age_ms AS hour_start"))
        .agg(
            expr("sum(if(age_ms = 0, words, 0)) AS all_n"),
            expr("sum(if(age_ms > 0, words, 0)) AS all_m"),
        )
    )
    # Each word has one row per hour, so window partitions stay small even for the most common words.
    trailing_day_window = (
        Window.partitionBy("word").orderBy("hour_start").rangeBetween(-DAY_MS, -1)
    )
    frequent_words = hourly_counts.withColumn(
        "m", zeroifnull(F.sum("n").over(trailing_day_window))
    ).where(f"n >= {min_count}")
    observed = wide_product("n", "all_m + 1")
    expected = wide_product("all_n", "m + 1")
    return (
        lookup(frequent_words, totals, ["hour_start"])
        .where(f"{observed} >= {expected} * {min_lift}")
        .selectExpr(
            "hour_start",
            "word",
            "n",
            "m",
            f"double({observed}) / double({expected}) AS lift",
        )
    )


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new words per day to measure how fast word-keyed state grows."""
    daily_counts = (
        _read_words(spark, data_dir)
        .groupBy(utc_day("received_ms").alias("received_day"), "word")
        .agg(count("*").alias("n"))
        .withColumn("first_day", F.min("received_day").over(Window.partitionBy("word")))
        .groupBy("received_day")
        .agg(
            F.sum("n").alias("words"),
            count("*").alias("distinct_words"),
            expr("count_if(received_day = first_day) AS new_words"),
        )
    )
    return scan(
        materialize(daily_counts), ["received_day"], vocabulary=running_sum("new_words")
    )


def chat_flood_windows(
    spark: SparkSession, data_dir: str, min_copies: int = 5
) -> DataFrame:
    """Find lines sent at least ``min_copies`` times within one 20-second window.

    Floods distort the window's word counts and top words. ``share`` is the flood's fraction of the window's lines.
    """
    lines = _read_windowed_lines(spark, data_dir)
    floods = (
        lines.groupBy("window_start", "line")
        .agg(count("*").alias("copies"))
        .where(f"copies >= {min_copies}")
    )
    return lookup(
        floods, lines.groupBy("window_start").count(), ["window_start"]
    ).selectExpr("window_start", "line", "copies", "copies / count AS share")


def lines_per_online_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chat lines per online player for each minute, using the end-of-minute online count."""
    lines = SOCKET_LINES.read(spark, data_dir).selectExpr(
        "received_at AS at", "1 AS lines", "0 AS step"
    )
    online_deltas = read_events(spark, data_dir, "ONLINE", "OFFLINE").selectExpr(
        "arrived_at AS at", "0 AS lines", f"{ONLINE_DELTA} AS step"
    )
    minute_totals = (
        lines.unionByName(online_deltas)
        .groupBy(floor_to("unix_millis(at)", MINUTE_MS).alias("minute_start"))
        .agg(F.sum("lines").alias("lines"), F.sum("step").alias("step"))
    )
    return (
        scan(materialize(minute_totals), ["minute_start"], online=running_sum("step"))
        .where("lines > 0")
        .selectExpr(
            "minute_start",
            "lines",
            "online",
            "if(online > 0, lines / online, NULL) AS lines_per_player",
        )
    )


def words_after_disconnects(
    spark: SparkSession, data_dir: str, minutes: int = 20, places: int = 5
) -> DataFrame:
    """Find words that spike in chat after the minutes in which the most players disconnected.

    Words are ranked by their observed count minus the count expected from their overall frequency.
    """
    reaction_minutes = (
        read_events(spark, data_dir, "OFFLINE")
        .groupBy(floor_to("event_time_ms", MINUTE_MS).alias("minute_start"))
        .agg(count_distinct("player_id").alias("players"))
        .orderBy(desc("players"), "minute_start")
        .limit(minutes)
        .withColumn(
            "minute",
            expr(
                f"explode(sequence(minute_start, minute_start + {REACTION_WINDOW_MS - 1}, {MINUTE_MS}))"
            ),
        )
    )
    lines = SOCKET_LINES.read(spark, data_dir).withColumn(
        "minute", floor_to("unix_millis(received_at)", MINUTE_MS)
    )
    reaction_counts = materialize(
        explode_chat_words(lookup(lines, reaction_minutes, ["minute"]))
        .groupBy("minute_start", "players", "word")
        .agg(count("*").alias("n"))
    )
    overall_counts = materialize(
        _read_words(spark, data_dir).groupBy("word").agg(count("*").alias("n_overall"))
    )
    reaction_totals = reaction_counts.groupBy("minute_start").agg(
        F.sum("n").alias("words")
    )
    observed = wide_product("n", "words_overall")
    expected = wide_product("n_overall", "words")
    scored_words = (
        lookup(
            reaction_counts.join(overall_counts, "word"),
            reaction_totals,
            ["minute_start"],
        )
        .withColumn("words_overall", overall_counts.agg(F.sum("n_overall")).scalar())
        .withColumn("excess", expr(f"{observed} - {expected}"))
    )
    return top_per_group(
        scored_words, ["minute_start"], [desc("excess"), "word"], places
    ).select("minute_start", "place", "players", "word", "n")
