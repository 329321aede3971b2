"""Run history: newest outcomes and lessons, activity feeds, usage and batch summaries.

Top-k per group is written as ``row_number() <= k`` over a window partitioned by the
group, which Spark plans as a group limit applied before the shuffle, so only k rows per
group and task cross the network. Lists collected per group are bounded by k and sorted
explicitly, never left to arrival order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.numeric import global_row_number
from citypulse.functions.text import strip_ws
from citypulse.operators.signals import TRIGGERED

MEMORY_LIMIT = 5
PROFILE_RECENT = 10
# How many of each record kind the activity pages show per city, newest first.
ACTIVITY_LIMITS = {"event": 120, "completion": 40, "lesson": 30, "review": 120}
TOP_WEAKNESSES = 3
# Band edges on a batch's mean audit score.
GOOD_BAND = 0.75
FAIR_BAND = 0.5


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int,
          rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each key group in ``order``, numbered 1..k in ``rank``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def sorted_values(rank_col: str, value_col: str) -> Column:
    """Aggregate: ``value_col`` of a group's rows ordered by ``rank_col``."""
    return F.transform(F.array_sort(F.collect_list(F.struct(rank_col, value_col))),
                       lambda s: s[value_col])


def latest_outcome(outcomes: DataFrame) -> DataFrame:
    """The newest outcome per city and date; ties by run_id descending."""
    newest = top_k(outcomes, ["city_id", "dt"],
                   [F.col("generated_at").desc(), F.col("run_id").desc()], 1)
    return newest.select("city_id", "dt", "run_id", "signal_label", "headline",
                         F.col("generated_at").cast("timestamp").alias("generated_at"))


def memory_context(lessons: DataFrame, current: DataFrame, limit: int = MEMORY_LIMIT) -> DataFrame:
    """Per city, the run ids of its newest ``limit`` lessons and current outcomes."""
    les = (top_k(lessons, ["city_id"], [F.col("created_at").desc(), F.col("run_id")], limit)
           .groupBy("city_id").agg(sorted_values("rank", "run_id").alias("lesson_runs")))
    out = (top_k(current, ["city_id"], [F.col("generated_at").desc(), F.col("run_id")], limit)
           .groupBy("city_id").agg(sorted_values("rank", "run_id").alias("outcome_runs")))
    empty = F.array().cast("array<string>")
    return (les.join(out, "city_id", "full")
            .select("city_id", F.coalesce("lesson_runs", empty).alias("lesson_runs"),
                    F.coalesce("outcome_runs", empty).alias("outcome_runs")))


def outcome_feed(current: DataFrame, city: int = 0,
                 pin_date: _dt.date | str = "2024-05-01") -> DataFrame:
    """A city's outcomes, those of ``pin_date`` first, then newest date first.

    The numbering is spread over tasks, so a city may have any number of outcomes.
    """
    pin = F.lit(str(pin_date)).cast("date")
    rows = current.filter(F.col("city_id") == city)
    order = [(F.col("dt") != pin).asc(), F.col("dt").desc(), F.col("generated_at").desc(), F.col("run_id")]
    ranked = global_row_number(rows.select("run_id", "dt", "headline", "generated_at"), order, "position")
    return ranked.select("position", "run_id", "dt", "headline")


def recent_activity(run_log: DataFrame, completions: DataFrame, lessons: DataFrame,
                    reviews: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """Per city and kind, the newest records, ranked 1..n (n at most the kind's limit).

    Each kind is ranked on its own with a literal limit, so Spark keeps only the newest
    ``limit`` rows per city in every task before the shuffle; a city holding most of the
    log never sends all of it to one task.
    """
    lim = dict(ACTIVITY_LIMITS, **(limits or {}))
    no_seq = F.lit(None).cast("int")
    parts = {
        "event": run_log.select("city_id", "run_id", F.col("ts").alias("at"), F.col("seq")),
        "completion": completions.select("city_id", "run_id", F.col("ts").alias("at"),
                                         no_seq.alias("seq")),
        "lesson": lessons.select("city_id", "run_id", F.col("created_at").alias("at"),
                                 no_seq.alias("seq")),
        "review": reviews.select("city_id", "run_id", F.col("created_at").alias("at"),
                                 no_seq.alias("seq")),
    }
    ranked = None
    for kind, rows in parts.items():
        top = (top_k(rows, ["city_id"], [F.col("at").desc(), F.col("run_id"),
                                         F.col("seq").asc_nulls_last()], lim[kind])
               .select("city_id", F.lit(kind).alias("kind"), "rank", "run_id",
                       F.col("at").cast("timestamp").alias("at")))
        ranked = top if ranked is None else ranked.unionByName(top)
    return ranked


def top_weaknesses(reviews: DataFrame, k: int = TOP_WEAKNESSES) -> DataFrame:
    """The ``k`` most frequent criticisms per batch; ties go to the one seen first.

    Reviews are read by created_at then run_id, and each review's criticisms in order.
    """
    items = reviews.select("batch_id", "created_at", "run_id",
                           F.posexplode("cons").alias("pos", "criticism"))
    counted = items.groupBy("batch_id", "criticism").agg(
        F.count(F.lit(1)).alias("count"),
        F.min(F.struct("created_at", "run_id", "pos")).alias("__first"))
    return (top_k(counted, ["batch_id"], [F.col("count").desc(), F.col("__first")], k)
            .select("batch_id", F.col("rank").cast("int").alias("rank"), "criticism", "count"))


def outcome_profiles(current: DataFrame, recent: int = PROFILE_RECENT) -> DataFrame:
    """Per city: episodes, runs per signal label and per owner, and its newest run ids."""
    per_city = current.groupBy("city_id").agg(F.count(F.lit(1)).alias("episodes"))
    labels = (current.groupBy("city_id", "signal_label").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("city_id")
              .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("signal_label", "n"))))
                   .alias("label_counts")))
    owners = (current.select("city_id", F.col("brief.owner_function").alias("owner"))
              .filter(F.col("owner").isNotNull())
              .groupBy("city_id", "owner").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("city_id")
              .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("owner", "n"))))
                   .alias("owner_counts")))
    newest = (top_k(current, ["city_id"], [F.col("generated_at").desc(), F.col("run_id")], recent)
              .groupBy("city_id").agg(sorted_values("rank", "run_id").alias("recent_runs")))
    empty_map = F.create_map().cast("map<string,bigint>")
    return (per_city.join(labels, "city_id", "left").join(owners, "city_id", "left")
            .join(newest, "city_id", "left")
            .select("city_id", "episodes",
                    F.coalesce("label_counts", empty_map).alias("label_counts"),
                    F.coalesce("owner_counts", empty_map).alias("owner_counts"),
                    "recent_runs"))


def batch_summary(reviews: DataFrame) -> DataFrame:
    """Per city and batch: dates, passes, mean audit and alignment scores and a band."""
    agg = reviews.groupBy("city_id", "batch_id").agg(
        F.countDistinct("dt").alias("dates"),
        F.count(F.when(F.col("eval_passed"), 1)).alias("passes"),
        F.avg("eval_score").alias("mean_eval_score"),
        F.avg("alignment_score").alias("mean_alignment"))
    band = (F.when(F.col("mean_eval_score") >= GOOD_BAND, "good")
            .when(F.col("mean_eval_score") >= FAIR_BAND, "fair").otherwise("poor"))
    return agg.withColumn("band", band)


TOOL_CALL_LIST = "array<struct<id:string,name:string>>"


def run_usage(memos: DataFrame, completions: DataFrame) -> DataFrame:
    """Per run: analysts, distinct tool calls, completions and token totals.

    Memo rows, their tool calls and completion rows are stacked into one long table and
    reduced by one ``groupBy(run_id)``, so a run's records meet in a single shuffle. A call
    logged both in a memo and in a completion counts once.
    """
    nul_s, nul_i = F.lit(None).cast("string"), F.lit(None).cast("long")
    memo_rows = memos.select("run_id", F.col("name").alias("analyst"), nul_s.alias("call_id"),
                             F.lit(0).alias("is_completion"), nul_i.alias("p"), nul_i.alias("c"))
    memo_calls = memos.select("run_id", nul_s.alias("analyst"),
                              F.explode("tool_calls.id").alias("call_id"),
                              F.lit(0).alias("is_completion"), nul_i.alias("p"), nul_i.alias("c"))
    comp_rows = completions.select("run_id", nul_s.alias("analyst"), nul_s.alias("call_id"),
                                   F.lit(1).alias("is_completion"),
                                   F.col("prompt_tokens").cast("long").alias("p"),
                                   F.col("completion_tokens").cast("long").alias("c"))
    comp_calls = completions.select(
        "run_id", nul_s.alias("analyst"),
        F.explode(F.from_json("tool_calls_json", TOOL_CALL_LIST).id).alias("call_id"),
        F.lit(0).alias("is_completion"), nul_i.alias("p"), nul_i.alias("c"))
    long = memo_rows.unionByName(memo_calls).unionByName(comp_rows).unionByName(comp_calls)
    agg = long.groupBy("run_id").agg(
        F.countDistinct("analyst").alias("analysts"),
        F.countDistinct("call_id").alias("tool_calls"),
        F.sum("is_completion").cast("long").alias("completions"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("long").alias("prompt_tokens"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("completion_tokens"))
    return agg.withColumn("total_tokens", F.col("prompt_tokens") + F.col("completion_tokens"))


def sequence_events(run_log: DataFrame) -> DataFrame:
    """Number each run's events 1.. by time, stored seq (nulls last), action, details."""
    w = Window.partitionBy("run_id").orderBy(F.col("ts"), F.col("seq").asc_nulls_last(),
                                             F.col("action"), F.col("details"))
    return run_log.select("run_id", F.row_number().over(w).alias("event_no"),
                          F.col("ts").cast("timestamp").alias("ts"), "action")


def memory_as_of(signals: DataFrame, lessons: DataFrame, limit: int = MEMORY_LIMIT) -> DataFrame:
    """Each triggered city-day with the run ids of its city's last ``limit`` earlier lessons."""
    return lessons_before(signals.filter(F.col("signal_label").isin(*TRIGGERED)), lessons, limit)


def lessons_before(days: DataFrame, lessons: DataFrame, limit: int = MEMORY_LIMIT) -> DataFrame:
    """Each city-day of ``days`` with the run ids of its city's last ``limit`` earlier lessons.

    An as-of join without pairing every day with every lesson: days and lessons of a
    city are put in one date order (lessons after days on the same date, so only strictly
    earlier lessons count) and a running count gives each day the index of the last lesson
    before it. The wanted lessons are then the ``limit`` indexes up to that one, fetched by
    an equi-join on (city, index).
    """
    days = days.select("city_id", "dt")
    # no day sees more than ``limit`` lessons of one date, so a city's window is bounded by the calendar
    newest = Window.partitionBy("city_id", "dt").orderBy(
        F.col("created_at").cast("timestamp").desc(), F.col("run_id").desc())
    lessons = lessons.withColumn("newest", F.row_number().over(newest)).filter(F.col("newest") <= limit)
    nul_t = F.lit(None).cast("timestamp")
    events = (days.select("city_id", "dt", F.lit(0).alias("kind"), nul_t.alias("created_at"),
                          F.lit(None).cast("string").alias("run_id"))
              .unionByName(lessons.select("city_id", "dt", F.lit(1).alias("kind"),
                                          F.col("created_at").cast("timestamp").alias("created_at"),
                                          "run_id")))
    w = (Window.partitionBy("city_id").orderBy("dt", "kind", "created_at", "run_id")
         .rowsBetween(Window.unboundedPreceding, 0))
    indexed = events.withColumn("idx", F.sum("kind").over(w))
    lesson_idx = indexed.filter(F.col("kind") == 1).select("city_id", "idx", "dt", "created_at",
                                                           "run_id")
    wanted = (indexed.filter(F.col("kind") == 0)
              .select("city_id", F.col("dt").alias("signal_dt"),
                      F.explode(F.when(F.col("idx") > 0, F.sequence(
                          F.greatest(F.lit(1), F.col("idx") - limit + 1), F.col("idx")))
                          .otherwise(F.array().cast("array<bigint>"))).alias("idx")))
    found = (wanted.join(lesson_idx, ["city_id", "idx"])
             .groupBy("city_id", "signal_dt")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct(
                 (-F.col("idx")).alias("o"), "run_id"))), lambda s: s["run_id"]).alias("prior")))
    return (days.join(found.withColumnRenamed("signal_dt", "dt"), ["city_id", "dt"], "left")
            .select("city_id", "dt",
                    F.coalesce("prior", F.array().cast("array<string>")).alias("prior_lessons")))


def scenario_agreement(scenarios: DataFrame, signals: DataFrame) -> DataFrame:
    """Hand-labelled expectations against observed labels, for scenarios with a signal."""
    cases = scenarios.select("scenario_id", "city_id", "dt",
                             F.lower(strip_ws(F.col("expected_label"))).alias("expected_label")
                             ).distinct()
    return (cases.join(signals.select("city_id", "dt", F.col("signal_label").alias("observed_label")),
                       ["city_id", "dt"])
            .select("scenario_id", "expected_label", "observed_label",
                    (F.col("expected_label") == F.col("observed_label")).alias("matched")))


def attach_external_events(news: DataFrame, requests: DataFrame | None = None,
                           max_results: int = 5) -> DataFrame:
    """Up to ``max_results`` stored news results per (city_id, dt, query), in id order.

    Queries match after trimming and lower-casing. ``requests`` defaults to the distinct
    normalised triples of the stored events themselves.
    """
    norm = news.select("city_id", "dt", F.lower(strip_ws(F.col("query"))).alias("query"),
                       "id", "title")
    if requests is None:
        requests = norm.select("city_id", "dt", "query").distinct()
    else:
        requests = requests.select("city_id", "dt",
                                   F.lower(strip_ws(F.col("query"))).alias("query")).distinct()
    keys = ["city_id", "dt", "query"]
    kept = (top_k(norm, keys, [F.col("id")], max_results)
            .groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("id", "title"))).alias("__e")))
    return (requests.join(kept, keys, "left")
            .select(*keys,
                    F.coalesce(F.col("__e.id"), F.array().cast("array<bigint>")).alias("event_ids"),
                    F.coalesce(F.col("__e.title"), F.array().cast("array<string>")).alias("titles")))
