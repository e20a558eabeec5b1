"""Questions about single pages: how traffic concentrates, what rises, what moves together, how titles are spelt.

A language can hold most pages and a page a tenth of all rows, so rows are always summed
per page before anything else, and nothing sorts or gathers the pages of a language in
one task. Windows only run over tables whose groups the calendar or the hits bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageflow.functions.timestamps import stamp_timestamp
from pageflow.functions.titles import decoded_title, folded_title, title_words
from pageflow.tables import stored

#: Whole numbers beyond BIGINT, so that products and sums of hits stay exact.
EXACT = "decimal(38,0)"


def calendar_day(date: Column | str) -> Column:
    """``DATE`` of a ``yyyyMMdd`` number; NULL if there is no such day."""
    return stamp_timestamp(date, F.lit("000000")).cast("date")


def pages_for_hit_share(df: DataFrame, percents: list[int]) -> DataFrame:
    """How many of a language's most-viewed pages cover each of ``percents`` of its hits.

    Columns: lang, percent, pages, covered_hits, last_hits (of the last page counted),
    all_pages, all_hits. Languages without hits are left out.

    Pages with equal hits count as one step of the running total. A language with H hits
    has at most sqrt(2 H) steps, so the window sorts a few million rows for a trillion
    hits, however many pages there are.
    """
    totals = df.groupBy("lang", "page").agg(F.sum("hits").alias("last_hits"))
    steps = totals.groupBy("lang", "last_hits").agg(F.count("*").alias("n"))
    hits = F.col("last_hits").cast(EXACT) * F.col("n")
    lang = Window.partitionBy("lang")
    before = lang.orderBy(F.desc("last_hits")).rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("hits", hits.cast(EXACT)).select(
        "lang",
        "last_hits",
        "hits",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("pages_before"),
        F.coalesce(F.sum("hits").over(before), F.lit(0)).cast(EXACT).alias("hits_before"),
        F.sum("n").over(lang).alias("all_pages"),
        F.sum("hits").over(lang).cast(EXACT).alias("all_hits"),
    )
    steps = steps.withColumn("percent", F.explode(F.array(*[F.lit(p) for p in percents])))
    # The step that reaches the share, and how many of its pages that takes.
    wanted = (F.col("all_hits") * F.col("percent")).cast(EXACT)
    missing = (wanted - F.col("hits_before") * 100).cast(EXACT)
    steps = steps.withColumn("missing", missing).where("all_hits > 0 AND last_hits > 0 AND missing > 0 AND missing <= hits * 100")
    steps = steps.withColumn("taken", F.expr("(missing + last_hits * 100BD - 1) div (last_hits * 100BD)"))
    return steps.select(
        "lang",
        "percent",
        (F.col("pages_before") + F.col("taken")).alias("pages"),
        (F.col("hits_before") + F.col("taken") * F.col("last_hits")).cast("bigint").alias("covered_hits"),
        "last_hits",
        "all_pages",
        F.col("all_hits").cast("bigint").alias("all_hits"),
    )


def trending_pages(df: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """For each day and language, the ``k`` pages that rose most above their mean of the ``days`` days before.

    Columns: date, lang, rank, page, hits, week_hits (the sum over those days), rise. Days
    without rows count as zero; rows without a real date are left out. The first ``days``
    days of the table are not judged, as they lack a past. Ties go by page.

    The window over a page's past holds one row a day, and the ranking keeps ``k`` rows
    of each task and language before the shuffle.
    """
    day = calendar_day("date")
    first = df.select("date").distinct().agg(F.min(day)).first()[0]
    daily = df.groupBy("lang", "page", "date").agg(F.sum("hits").alias("hits")).withColumn("day", day).where("day IS NOT NULL")
    past = Window.partitionBy("lang", "page").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    daily = daily.withColumn("week_hits", F.coalesce(F.sum("hits").over(past), F.lit(0)))
    # Multiplied by the number of days, rises are whole numbers and compare exactly.
    daily = daily.withColumn("whole_rise", F.col("hits").cast(EXACT) * days - F.col("week_hits"))
    rising = daily.where((F.col("day") >= F.date_add(F.lit(first), days)) & (F.col("whole_rise") > 0))
    best = Window.partitionBy("date", "lang").orderBy(F.desc("whole_rise"), F.asc("page"))
    ranked = rising.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("date", "lang", "rank", "page", "hits", "week_hits", (F.col("hits") - F.col("week_hits") / F.lit(float(days))).alias("rise"))


def pages_moving_with_topic(df: DataFrame, regex: str) -> DataFrame:
    """The correlation of every page's daily hits with those of the topic in the same language.

    Columns: lang, page, days (with rows), hits, correlation. Pages that match ``regex`` make
    up the topic and are left out. Both series run over all dates of the table, with zero for
    days without rows. Such days are never stored: a page's own days give all the sums that the
    correlation needs, in exact whole numbers. It is NULL if either series never changes.
    """
    n = df.select("date").distinct().count()
    daily = df.groupBy("lang", "page", "date").agg(F.sum("hits").cast(EXACT).alias("x"))
    about = F.coalesce(F.col("page").rlike(regex), F.lit(False))
    # Stored, so that its size (languages times days) is known when the joins are planned.
    topic = df.where(about).groupBy(F.col("lang").alias("topic_lang"), F.col("date").alias("topic_date"))
    topic = stored(topic.agg(F.sum("hits").cast(EXACT).alias("y")), "topic-days")
    sums = topic.groupBy("topic_lang").agg(F.sum("y").alias("sum_y"), F.sum(F.col("y") * F.col("y")).alias("sum_yy"))

    met = daily.where(~about).join(topic, (F.col("lang") == F.col("topic_lang")) & (F.col("date") == F.col("topic_date")), "left")
    pages = met.groupBy("lang", "page").agg(
        F.count("*").alias("days"),
        F.sum("x").alias("sum_x"),
        F.sum(F.col("x") * F.col("x")).alias("sum_xx"),
        F.coalesce(F.sum(F.col("x") * F.col("y")), F.lit(0)).alias("sum_xy"),
    )
    pages = pages.join(stored(sums, "topic-sums"), F.col("lang") == F.col("topic_lang"), "left")

    def spread(total: str, squares: str) -> Column:
        return (F.col(squares) * n - F.col(total) * F.col(total)).cast("double")

    both = (F.col("sum_xy") * n - F.col("sum_x") * F.col("sum_y")).cast("double")
    size = F.sqrt(spread("sum_x", "sum_xx")) * F.sqrt(spread("sum_y", "sum_yy"))
    correlation = F.when(size > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), both / size)))
    return pages.select("lang", "page", "days", F.col("sum_x").cast("bigint").alias("hits"), correlation.alias("correlation"))


def title_variants(df: DataFrame) -> DataFrame:
    """Pages of one language whose titles differ only by percent-encoding or letter case.

    Columns: lang, title (decoded, in lower case), page, rows, hits and missed_hits, the hits of
    the title's other spellings, which a search for this one misses. Titles with a single
    spelling are left out. Each spelling is decoded once, after its rows are summed.
    """
    pages = df.groupBy("lang", "page").agg(F.count("*").alias("rows"), F.sum("hits").alias("hits"))
    title = Window.partitionBy("lang", "title")
    pages = pages.withColumn("title", folded_title("page")).withColumns(
        {"spellings": F.count("*").over(title), "missed_hits": F.sum("hits").over(title) - F.col("hits")}
    )
    return pages.where("spellings > 1").select("lang", "title", "page", "rows", "hits", "missed_hits")


def daily_pages(df: DataFrame) -> DataFrame:
    """One row per (date, lang, page) with its rows, hits and hits by hour of day.

    ``hourly`` lists ``h:n`` for each hour of day with rows, as in ``0:12 7:3``; ``other_hits``
    sums rows whose hour isn't one of a day. A day's hours are 24 conditional sums of one
    aggregate, so the log is shuffled once, and after adding up within each task.
    """
    hour = F.floor(F.col("hour") / 10000)
    by_hour = [F.sum(F.when(hour == h, F.col("hits"))).alias(f"hour{h}") for h in range(24)]
    other = F.coalesce(F.sum(F.when(~hour.between(0, 23), F.col("hits"))), F.lit(0)).alias("other_hits")
    days = df.groupBy("date", "lang", "page").agg(F.count("*").alias("rows"), F.sum("hits").alias("hits"), other, *by_hour)
    listed = F.concat_ws(" ", *[F.concat(F.lit(f"{h}:"), F.col(f"hour{h}").cast("string")) for h in range(24)])
    return days.select("date", "lang", "page", "rows", "hits", listed.alias("hourly"), "other_hits")


def compare_views(log: DataFrame, daily: DataFrame) -> DataFrame:
    """Hits per date, lang and decoded title in two tables of page views, and whether they agree.

    Columns: date, lang, title, log_hits, daily_hits (NULL without such a row), status
    (``log_only``, ``daily_only``, ``same`` or ``differs``). NULL hits count as 0, and
    NULL keys are keys like any other. Both tables are summed in one pass, not joined,
    and per stored spelling first, so that a page's title is decoded once a day.
    """
    hits, none = F.coalesce("hits", F.lit(0)), F.lit(None).cast("bigint")
    keys = ["date", "lang", "page"]
    rows = log.select(*keys, hits.alias("log_hits"), none.alias("daily_hits"))
    rows = rows.unionAll(daily.select(*keys, none.alias("log_hits"), hits.alias("daily_hits")))
    sums = [F.sum(c).alias(c) for c in ("log_hits", "daily_hits")]
    titles = rows.groupBy(*keys).agg(*sums).withColumn("title", decoded_title("page")).groupBy("date", "lang", "title").agg(*sums)
    status = F.when(F.col("daily_hits").isNull(), "log_only").when(F.col("log_hits").isNull(), "daily_only")
    return titles.withColumn("status", status.when(F.col("log_hits") == F.col("daily_hits"), "same").otherwise("differs"))


def title_index(df: DataFrame) -> DataFrame:
    """Where each word stands in the titles of a page-view table: (word, lang, page, positions, hits).

    Positions count a title's words from 1; ``hits`` is the page's total in its language.
    """
    totals = df.groupBy("lang", "page").agg(F.sum("hits").alias("hits"))
    words = totals.select("lang", "page", "hits", F.posexplode(title_words("page")).alias("at", "word"))
    places = F.sort_array(F.collect_list(F.col("at") + 1)).alias("positions")
    return words.groupBy("word", "lang", "page").agg(places, F.first("hits").alias("hits")).select("word", "lang", "page", "positions", "hits")


def find_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """The pages of a title index whose titles hold the words of ``phrase`` one after the other: (lang, page, hits).

    Only the parts of a stored index that may hold these words are read. A phrase without words is in no title.
    """
    words = index.sparkSession.range(1).select(title_words(F.lit(phrase))).first()[0]
    places = F.array(*[F.struct(F.lit(w).alias("of"), F.lit(i).alias("offset")) for i, w in enumerate(words)])
    if not words:
        return index.select("lang", "page", "hits").limit(0)
    found = index.where(F.col("word").isin(words)).withColumn("place", F.explode(places)).where("place.of = word")
    starts = found.select("lang", "page", "hits", F.explode("positions").alias("at"), "place.offset")
    whole = starts.groupBy("lang", "page", "hits", F.col("at") - F.col("offset")).count().where(F.col("count") == len(words))
    return whole.select("lang", "page", "hits").distinct()
