"""Topic traffic: hourly hits for pages about a topic, and the series behind plots.

The flagship job reads dated lines, parses them, keeps pages matching a topic
regex and sums hits per GMT hour and language. The parse and the regex filter
are pipelined into the scan stage; the only shuffle is the hourly aggregate,
whose partial step runs before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.functions.timestamps import shift_hours, stamp_timestamp, time_text
from pageflow.operators.aggregates import hourly_hits
from pageflow.operators.logs import (
    classify_lines,
    filter_dates,
    filter_language,
    find_pages,
    lines_mentioning,
    parse_pageviews,
    topic_match,
)

EASTERN_STANDARD_OFFSET = -5


def topic_traffic(lines: DataFrame, regex: str, lang: str | None = None) -> DataFrame:
    """Hits per (date, hour, lang) of parsed lines whose page matches ``regex``.

    For a plain-text topic, lines not containing the text are dropped before
    they are split and parsed; the page is still matched exactly afterwards.
    """
    return hourly_hits(find_pages(parse_pageviews(lines_mentioning(lines, [regex])), regex, lang))


def topic_traffic_typed(pageviews: DataFrame, regex: str, lang: str | None = None) -> DataFrame:
    """Hits per (date, hour, lang) of typed rows whose page matches ``regex``."""
    return hourly_hits(find_pages(pageviews.select("date", "hour", "lang", "page", "hits"), regex, lang))


def multi_topic_traffic(pageviews: DataFrame, topics: list[tuple[str, str]]) -> DataFrame:
    """Hourly hits per language for several topics from one pass.

    Each row is tagged with the names of every topic regex it matches; the tag
    array is exploded, so a row can feed several topics, and one grouped
    aggregate sums all topics together.
    """
    tags = F.filter(
        F.array(*[F.when(topic_match(rx), F.lit(name)) for name, rx in topics]),
        lambda t: t.isNotNull(),
    )
    tagged = pageviews.select("date", "hour", "lang", "hits", tags.alias("_topics")).filter(F.size("_topics") > 0)
    return (
        tagged.select(F.explode("_topics").alias("topic"), "date", "hour", "lang", "hits")
        .groupBy("topic", "date", "hour", "lang")
        .agg(F.sum("hits").alias("hits"))
    )


def with_timestamp(df: DataFrame, name: str = "ts") -> DataFrame:
    """Add the GMT date-time of the (date, hour) numbers; NULL when not valid."""
    return df.withColumn(name, stamp_timestamp(F.col("date"), time_text("hour")))


def traffic_series(
    report: DataFrame,
    lang: str = "en",
    hours: int = EASTERN_STANDARD_OFFSET,
    after: int | None = None,
    before: int | None = None,
) -> DataFrame:
    """The ``(ts, hits)`` series of one language, shifted by a fixed number of hours.

    ``after`` and ``before`` bound the unshifted GMT date number, exclusively.
    Rows whose date and time are not a valid date-time are left out. Ordered by
    ``ts``, then hour.
    """
    rows = filter_language(report, lang)
    if after is not None or before is not None:
        rows = filter_dates(rows, after if after is not None else -(2**31), before if before is not None else 2**31 - 1)
    stamped = with_timestamp(rows, "_gmt").filter(F.col("_gmt").isNotNull())
    return stamped.select(
        shift_hours("_gmt", hours).alias("ts"), "hits", "date", "hour"
    ).orderBy("ts", "hour")


def daily_totals(series: DataFrame) -> DataFrame:
    """Hits and hour rows per calendar day of ``ts``; days without rows are absent."""
    return (
        series.groupBy(F.to_date("ts").alias("day"))
        .agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("hours"))
        .orderBy("day")
    )


def rolling_daily_mean(series: DataFrame, days: int = 7) -> DataFrame:
    """Daily hits of a series with their trailing ``days``-day mean, on a complete day grid.

    Days run from the first to the last calendar day of ``ts``; a day without
    rows has hits 0. ``window_days`` is the number of grid days in the window,
    fewer than ``days`` only at the start, and ``rolling_mean_hits`` is the
    window's hits divided by it. Each daily total is sent to the ``days`` days
    whose windows hold it and summed there, so the mean is a grouped aggregate
    on day keys rather than an ordered window that would bring every day into
    one task.
    """
    daily = series.groupBy(F.to_date("ts").alias("day")).agg(F.sum("hits").alias("hits"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).filter(F.col("lo").isNotNull())
    grid = bounds.select("lo", F.explode(F.sequence("lo", "hi")).alias("day"))
    window_sums = daily.select(
        F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "hits"
    ).groupBy("day").agg(F.sum("hits").alias("_window_hits"))
    window_days = F.least(F.datediff("day", "lo") + 1, F.lit(days))
    return (
        grid.join(daily, "day", "left")
        .join(window_sums, "day", "left")
        .select(
            "day",
            F.coalesce(F.col("hits"), F.lit(0).cast("bigint")).alias("hits"),
            window_days.cast("int").alias("window_days"),
            (F.coalesce(F.col("_window_hits"), F.lit(0)) / window_days).alias("rolling_mean_hits"),
        )
        .orderBy("day")
    )


def burst_hours(report: DataFrame, factor: float = 3.0, min_hits: int = 10, window_hours: int = 24) -> DataFrame:
    """Hours in which a language's hits jump to ``factor`` times their trailing mean.

    ``report`` holds (date, hour, lang, hits) in GMT. Rows are summed per
    language and whole GMT hour (rows whose date and time are not a valid
    date-time are left out). ``baseline`` is the mean hits per hour over the
    ``window_hours`` hours before, hours without rows counting as zero. An
    hour is a burst when it has at least ``min_hits`` hits and at least
    ``factor`` times its baseline, and the language has rows at least
    ``window_hours`` hours earlier, so a full window lies behind it.

    Each hour's hits are sent to the ``window_hours`` hours after it and summed
    per (lang, hour), a keyed aggregate rather than an ordered window over a
    language's whole history, so a busy language spreads over many tasks.
    """
    stamped = with_timestamp(report, "_gmt").filter(F.col("_gmt").isNotNull())
    hourly = stamped.groupBy("lang", F.date_trunc("hour", "_gmt").cast("timestamp_ntz").alias("hour_ts")).agg(
        F.sum("hits").alias("hits")
    )
    firsts = hourly.groupBy("lang").agg(F.min("hour_ts").alias("_first"))
    one_hour = F.expr("INTERVAL 1 HOUR")
    span = F.make_dt_interval(F.lit(0), F.lit(window_hours))
    prior = (
        hourly.select(
            "lang",
            F.explode(F.sequence(F.col("hour_ts") + one_hour, F.col("hour_ts") + span, one_hour)).alias("hour_ts"),
            "hits",
        )
        .groupBy("lang", "hour_ts")
        .agg(F.sum("hits").alias("_prior"))
    )
    baseline = F.coalesce(F.col("_prior"), F.lit(0)).cast("double") / F.lit(float(window_hours))
    return (
        hourly.join(firsts, "lang")
        .join(prior, ["lang", "hour_ts"], "left")
        .withColumn("baseline", baseline)
        .filter(
            (F.col("hour_ts") >= F.col("_first") + span)
            & (F.col("hits") >= F.lit(min_hits))
            & (F.col("hits").cast("double") >= F.lit(factor) * F.col("baseline"))
        )
        .select("lang", "hour_ts", "hits", "baseline")
    )


def hour_of_day_profile(series: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation and maximum of hits per hour of day of ``ts``."""
    return (
        series.groupBy(F.hour("ts").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("hits").alias("mean_hits"),
            F.stddev_samp("hits").alias("sd_hits"),
            F.max("hits").alias("max_hits"),
        )
        .orderBy("hour_of_day")
    )


def filled_hourly_series(series: DataFrame) -> DataFrame:
    """Hourly sums of a series on a complete grid from its first to last hour.

    Hours with no rows get hits 0 and ``filled`` true. The grid is generated
    from the series' own bounds, so its size grows with the time span, not with
    the data; the join with the hourly sums is on a table of that size.
    """
    hourly = series.groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_ts")).agg(
        F.sum("hits").alias("_hits")
    )
    bounds = hourly.agg(F.min("hour_ts").alias("lo"), F.max("hour_ts").alias("hi"))
    grid = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_ts")
    )
    return (
        grid.join(hourly, "hour_ts", "left")
        .select(
            "hour_ts",
            F.coalesce(F.col("_hits"), F.lit(0).cast("bigint")).alias("hits"),
            F.col("_hits").isNull().alias("filled"),
        )
        .orderBy("hour_ts")
    )


def peak_hours(hourly: DataFrame) -> DataFrame:
    """Per language, the (date, hour) row with most hits (ties: earliest) and the total.

    One grouped aggregate takes the maximum of (hits, -date, -hour), so no
    window sort is needed.
    """
    best = F.max(F.struct(F.col("hits"), (-F.col("date")).alias("nd"), (-F.col("hour")).alias("nh")))
    agg = hourly.groupBy("lang").agg(best.alias("_best"), F.sum("hits").alias("total_hits"))
    return agg.select(
        "lang",
        (-F.col("_best.nd")).cast("int").alias("date"),
        (-F.col("_best.nh")).cast("int").alias("hour"),
        F.col("_best.hits").alias("hits"),
        "total_hits",
    )


def topic_share_of_language(pageviews: DataFrame, regex: str) -> DataFrame:
    """Per (date, lang): all hits, topic hits and the topic's share of them."""
    is_topic = topic_match(regex)
    agg = pageviews.groupBy("date", "lang").agg(
        F.sum(F.when(is_topic, F.col("hits")).otherwise(F.lit(0).cast("bigint"))).alias("topic_hits"),
        F.sum("hits").alias("all_hits"),
    )
    return agg.withColumn(
        "share",
        F.when(F.col("all_hits") != 0, F.col("topic_hits").cast("double") / F.col("all_hits").cast("double")),
    )


def topic_language_totals(pageviews: DataFrame, regex: str) -> DataFrame:
    """Per language: matching rows, hits, first and last date, and distinct matching pages."""
    return (
        find_pages(pageviews, regex)
        .groupBy("lang")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("hits").alias("hits"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("page").alias("pages"),
        )
    )


def topic_page_totals(pageviews: DataFrame, mention: str, regex: str, pattern: str) -> DataFrame:
    """Every page whose lower-cased text contains ``mention``, with rows, hits, languages
    and whether the ``regex`` search and the ``pattern`` wildcard search catch it."""
    rows = pageviews.filter(F.lower(F.col("page")).contains(mention.lower()))
    return rows.groupBy("page").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("hits").alias("hits"),
        F.count_distinct("lang").alias("langs"),
    ).select(
        "page",
        "rows",
        "hits",
        "langs",
        topic_match(regex).alias("by_regex"),
        F.col("page").like(pattern).alias("by_like"),
    )


def stage_counts(lines: DataFrame, regex: str, lang: str = "en") -> DataFrame:
    """One row counting lines at each step of the topic job, in one scan."""
    classified = classify_lines(lines)
    parsed = F.col("reason").isNull()
    topic = parsed & F.coalesce(topic_match(regex), F.lit(False))
    return classified.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("reason").eqNullSafe("short")).alias("full_lines"),
        F.count_if(parsed).alias("parsed"),
        F.count_if(topic).alias("topic_rows"),
        F.count_if(topic & (F.col("lang") == lang)).alias("topic_en_rows"),
    )
