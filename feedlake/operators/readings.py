"""Reading rows: validation, typing, current state and the production revision log.

A poll (one request) returns the provider's CSV rows for a window of whole local
days, so each quarter hour is sent again by later polls. Rows are kept as text on
landing and typed here:

* a row is *bad* when its ``reading_time`` is not exactly ``yyyy-MM-dd HH:mm:ss``
  naming a real date and time;
* a valid ``(request, reading_time)`` is *ambiguous* when the poll gives it two or
  more different values (NULL counting as a value of its own), which happens on
  clock-change nights;
* identical repeated rows (a poll landed twice) count once.

Polls are ordered by ``(run_ts, request_id)``; "newest" always means greatest in
that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions import parse_local_timestamp, shift_hours, valid_local_time

RAW_COLUMNS = ["site_id", "request_id", "run_ts", "reading_time"]
#: Readings that one task groups or compares; it holds them in memory, at up to a kilobyte each.
TASK_ROWS = 500_000


def as_value(raw: DataFrame, value_col: str) -> DataFrame:
    """Rename a feed's measurement column (``value`` or ``watts``) to ``value``."""
    return raw.select(*RAW_COLUMNS, F.col(value_col).alias("value"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows shuffled by ``keys``, over at least as many tasks as the session's shuffles have partitions.

    Readings compress to a few bytes each. Adaptive execution, which merges partitions by their
    compressed size, would give one task many millions of them; a fixed number is not merged. The
    rows are counted first, so that a task gets about ``TASK_ROWS`` of them, however many there are.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, rows.count() // TASK_ROWS + 1), *keys)


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) counted once.

    The rows are shuffled before they are compared, so that a task holds its share of the
    distinct rows and not all those of a file, which packs many more rows than its size tells.
    """
    return spread(raw, *raw.columns).dropDuplicates()


def typed_readings(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Valid rows with ``reading_time`` parsed to a zone-less timestamp.

    Input columns: site_id, request_id, run_ts, reading_time (text), value. With
    ``distinct`` identical rows are counted once (a shuffle on all columns); the
    current-state reduction does not need it, as repeated rows collapse there.
    """
    rows = raw.where(valid_local_time("reading_time")).withColumn("reading_time", F.col("reading_time").try_cast("timestamp_ntz"))
    return distinct_rows(rows) if distinct else rows


def bad_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows whose reading time does not parse, text unchanged."""
    return distinct_rows(raw.where(~valid_local_time("reading_time")))


def poll_values(typed: DataFrame) -> DataFrame:
    """One row per (site, time, poll): its value, ``day`` and whether the poll gave it several values.

    Two different numbers, or a NULL beside a number, make the pair ambiguous;
    identical repeats do not. The rows are shuffled once, as they are, by site and day. Whatever
    is grouped by ``site_id``, ``day`` and more afterwards stays in its task, and no task holds
    more than its share of the site days, however many rows a file packs.

    Values are compared inside a struct, where a NULL is a value below all others. Spark sorts rows to group
    such values, so a task holds them once, in an order that later groups by time or day use too, and no table of groups.
    """
    value = F.struct("value")
    return (spread(typed.withColumn("day", F.to_date("reading_time")), "site_id", "day")
            .groupBy("site_id", "day", "reading_time", "run_ts", "request_id")
            .agg(F.max(value)["value"].alias("value"), (F.min(value) < F.max(value)).alias("ambiguous")))


def ambiguous_pairs(typed: DataFrame) -> DataFrame:
    """``(site_id, request_id, reading_time)`` given two or more different values in one poll."""
    return (poll_values(typed).where("ambiguous")
            .select("site_id", "request_id", "run_ts", "reading_time"))


def ambiguous_rows(typed: DataFrame) -> DataFrame:
    """Distinct rows of the ambiguous pairs, each with its value."""
    pairs = ambiguous_pairs(typed).select("site_id", "request_id", "reading_time").distinct()
    return distinct_rows(typed).join(pairs, ["site_id", "request_id", "reading_time"], "left_semi")


def newest_per_key(rows: DataFrame, keys: list[str], values: list[str],
                   order: tuple[str, ...] = ("run_ts", "request_id")) -> DataFrame:
    """One row per key holding the values of the newest row by ``order``.

    A plain ``max`` of a struct led by the order columns, so it combines partially
    on the map side. Output: keys, the order columns and the values.
    """
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_n")
    return rows.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_n.{c}").alias(c) for c in [*order, *values]])


def unambiguous_polls(typed: DataFrame) -> DataFrame:
    """One row per (site, reading_time, poll) with the poll's value and ``day``, ambiguous pairs removed."""
    return poll_values(typed).where(~F.col("ambiguous")).drop("ambiguous")


def current_state(typed: DataFrame, time_name: str = "reading_time", value_name: str = "value") -> DataFrame:
    """The current-state table from a set of polls: each key's value from its newest poll.

    Ambiguous pairs never set a value; a NULL value does overwrite. The per-poll check and
    the newest-poll pick share one shuffle, by site and day. Output: site_id, ``time_name``,
    ``value_name``, updated_at (the poll's run_ts), request_id and day (the local date).
    """
    best = newest_per_key(unambiguous_polls(typed), ["site_id", "day", "reading_time"], ["value"])
    return best.select("site_id", F.col("reading_time").alias(time_name), F.col("value").alias(value_name),
                       F.col("run_ts").alias("updated_at"), "request_id", "day")


def value_history(typed: DataFrame) -> DataFrame:
    """Every value that the current-state table held, with the period in which it held it.

    ``valid_from`` is the time of the poll that brought the value, ``valid_to`` that of the poll that replaced it by
    another one (NULL while current). A NULL is a value too. Of polls made at the same time the last one counts. Polls
    reduce to one row per quarter hour and poll time before the windows, which run inside single quarter hours.
    """
    states = newest_per_key(unambiguous_polls(typed), ["site_id", "day", "reading_time", "run_ts"], ["value"], order=("request_id",))
    own = Window.partitionBy("site_id", "day", "reading_time").orderBy("run_ts")
    changes = (states.withColumn("_first", F.row_number().over(own) == 1).withColumn("_before", F.lag("value").over(own))
               .where(F.col("_first") | ~F.col("value").eqNullSafe(F.col("_before"))))
    return changes.select("site_id", "reading_time", "value", F.col("run_ts").alias("valid_from"),
                          F.lead("run_ts").over(own).alias("valid_to"))


# ---------------------------------------------------------------- all or nothing
def strict_readings(raw: DataFrame) -> DataFrame:
    """Readings with ``reading_time`` parsed; the job fails on the first one that does not convert."""
    message = F.concat(F.lit("reading_time does not convert: "), F.coalesce("reading_time", F.lit("NULL")))
    parsed = F.when(valid_local_time("reading_time"), parse_local_timestamp("reading_time")).otherwise(F.raise_error(message))
    return raw.withColumn("reading_time", parsed)


def poll_verdicts(raw: DataFrame) -> DataFrame:
    """One row per poll with ``bad_rows``: rows whose time does not parse or has another value in the same poll.

    Identical rows count once. Copies combine before they are shuffled, and a poll's times spread over tasks.
    """
    n_rows = F.count(F.lit(1))
    times = distinct_rows(raw).groupBy("site_id", "request_id", "run_ts", "reading_time").agg(n_rows.alias("_n"))
    bad = F.when(~F.coalesce(valid_local_time("reading_time"), F.lit(False)) | (F.col("_n") > 1), F.col("_n")).otherwise(0)
    return times.groupBy("site_id", "request_id", "run_ts").agg(F.sum(bad).alias("bad_rows"))


# ---------------------------------------------------------------- revision log
def _marks_before(tops: DataFrame) -> DataFrame:
    """For each poll the greatest ``_top`` of the site's earlier polls, as ``_mark``.

    One window runs over a site's days and another inside each day, so no task orders
    all polls of a site.
    """
    tops = tops.withColumn("_run_day", F.coalesce(F.to_date("run_ts"), F.lit("0001-01-01").cast("date")))
    days = (Window.partitionBy("site_id").orderBy("_run_day").rowsBetween(Window.unboundedPreceding, -1))
    within = (Window.partitionBy("site_id", "_run_day").orderBy("run_ts", "request_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier_days = (tops.groupBy("site_id", "_run_day").agg(F.max("_top").alias("_day_top"))
                    .select("site_id", "_run_day", F.max("_day_top").over(days).alias("_earlier")))
    return (tops.withColumn("_today", F.max("_top").over(within)).join(earlier_days, ["site_id", "_run_day"])
            .select("site_id", "request_id", F.greatest("_today", "_earlier").alias("_mark")))


def production_log(typed: DataFrame, log: DataFrame | None = None, lookback_hours: int = 4,
                   on_empty: str = "all") -> DataFrame:
    """Rows each poll appends to the production log, applying polls in order per site.

    For every poll the candidates are its rows with a value; when the site's log is not
    empty, only candidates at or after ``mark - lookback_hours`` are appended, where
    ``mark`` is the greatest production time logged so far. Because every poll that
    appends anything appends its own greatest candidate, the mark before a poll is
    simply the greatest candidate time of any earlier poll, so the whole sequence needs
    windows over polls instead of a loop.

    ``typed``: valid rows (site_id, request_id, run_ts, reading_time, value); identical
    rows count once. The rows are shuffled once, by ``(site_id, request_id)``, which
    serves the de-duplication, the greatest time of each poll and the join with the per-poll
    marks (one row per poll) alike; a poll holds no more than the days it asked for.
    ``log``: optional rows of the log that exists, at least each poll's newest one; polls older
    than those of ``typed`` may be left out except the one that logged a site's greatest time.
    Its polls count as earlier ones by their own order, so the rest of a poll that is partly
    logged is measured from the same mark as its first part. Rows logged already are returned again.
    ``on_empty``: ``"all"`` appends everything for a site with no log rows; ``"none"``
    appends nothing for it (the log then never starts).
    Output: site_id, production_time, production, time_inserted, request_id.
    """
    cand = spread(typed.where(F.col("value").isNotNull()), "site_id", "request_id").dropDuplicates()
    if on_empty == "none":
        cand = cand.where(F.lit(False)) if log is None else cand.join(log.select("site_id").distinct(), "site_id", "left_semi")
    poll = ["site_id", "request_id", "run_ts"]
    tops = cand.groupBy(*poll).agg(F.max("reading_time").alias("_top"))
    if log is not None:
        logged = log.select("site_id", "request_id", F.col("time_inserted").alias("run_ts"), F.col("production_time").alias("_top"))
        tops = tops.unionByName(logged).groupBy(*poll).agg(F.max("_top").alias("_top"))
    # landed readings compress so well that the planner would take them for the small side and broadcast them all
    rows = cand.join(_marks_before(tops).hint("shuffle_hash"), ["site_id", "request_id"])
    keep = F.col("reading_time") >= shift_hours(F.col("_mark"), -lookback_hours)
    rows = rows.where(F.col("_mark").isNull() | keep)
    return rows.select("site_id", F.col("reading_time").alias("production_time"),
                       F.col("value").alias("production"), F.col("run_ts").alias("time_inserted"),
                       "request_id")


def poll_tops(typed: DataFrame) -> DataFrame:
    """The greatest time with a value that each poll holds, in the columns of the production log, by day of the poll."""
    return (typed.where(F.col("value").isNotNull()).groupBy("site_id", "request_id", F.col("run_ts").alias("time_inserted"))
            .agg(F.max("reading_time").alias("production_time")).withColumn("run_day", F.to_date("time_inserted")))


def with_carried_tops(polls: DataFrame, days: list) -> DataFrame:
    """The polls' tops of ``days``, each day led by every site's greatest top of earlier days.

    ``polls`` has the columns of ``poll_tops``. A day then tells alone how far each site's log
    reaches before any of its polls, whatever the age of the log.
    """
    top = F.struct("production_time", "time_inserted", "request_id")
    per_day = polls.groupBy("site_id", "run_day").agg(F.max(top).alias("_top"))
    wanted = polls.select("site_id").distinct().select("site_id", F.explode(F.array(*[F.lit(d) for d in days])).alias("run_day"))
    earlier = Window.partitionBy("site_id").orderBy("run_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (per_day.join(wanted, ["site_id", "run_day"], "full_outer")
               .select("site_id", "run_day", F.max("_top").over(earlier).alias("_before"))
               .where(F.col("_before").isNotNull()).select("site_id", "_before.*", "run_day"))
    whole = polls.unionByName(carried).where(F.col("run_day").isin(days))
    return whole.groupBy("site_id", "request_id", "time_inserted", "run_day").agg(F.max("production_time").alias("production_time"))


def high_water_mark(log: DataFrame, sites: DataFrame | None = None) -> DataFrame:
    """Newest production time per site; with ``sites``, every site gets a row (NULL mark)."""
    marks = log.groupBy("site_id").agg(F.max("production_time").alias("mark"))
    if sites is None:
        return marks
    return sites.select("site_id").join(marks, "site_id", "full_outer")


def lookback_filter(batch: DataFrame, marks: DataFrame, lookback_hours: int = 4,
                    on_empty: str = "all") -> DataFrame:
    """Batch rows with a value at or after the site's ``mark - lookback_hours``.

    ``marks`` is (site_id, mark), one row per site at most; it is joined on
    ``site_id`` (a scalar per site). Sites without a mark keep all rows under
    ``on_empty="all"`` and none under ``"none"``.
    """
    rows = batch.where(F.col("value").isNotNull()).join(marks.select("site_id", "mark"), "site_id", "left")
    keep = F.col("reading_time") >= shift_hours(F.col("mark"), -lookback_hours)
    return rows.where(F.when(F.col("mark").isNull(), F.lit(on_empty == "all")).otherwise(keep)).drop("mark")
