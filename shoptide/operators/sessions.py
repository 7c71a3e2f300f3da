"""Session summaries, length distributions, sampling and gap-based sessionization."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    shiftright,
    sort_array,
    stack,
    struct,
    timestamp_seconds,
    try_divide,
    when,
    xxhash64,
)

from shoptide.functions.text import is_populated
from shoptide.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    floor_to,
    format_hour,
    format_epoch_second,
    parse_time,
)
from shoptide.operators.cohorts import AgeRange, filter_cohort
from shoptide.operators.skew import lookup_join, materialize_measured
from shoptide.operators.timeline import with_asof_value, with_running_sum
from shoptide.operators.visits import (
    clicked_id,
    has_list_id,
    filter_valid_sessions,
    filter_identified_users,
    session_or_null,
    filter_valid_times,
)
from shoptide.workspace import materialize

# Inclusive lower bounds of the session length bands. Each band ends before the next; the last is unbounded.
LENGTH_BANDS = {
    "seconds": (0, 10, 30, 60, 180, 600, 1800),
    "steps": (1, 2, 4, 7, 10, 30, 60),
}

_SAMPLE_BUCKET_BITS = 12


def summarize_sessions(visits: DataFrame) -> DataFrame:
    """Aggregate the visit log to one row per session. All aggregates support map-side partial aggregation."""
    first_login = F.min(when(col("user_id").isNotNull(), struct("second", "user_id")))
    categories = sort_array(collect_set(clicked_id())).cast("array<string>")
    return (
        filter_valid_sessions(visits)
        .groupBy("session_id")
        .agg(
            first_login["user_id"].alias("user_id"),
            format_epoch_second(F.min("second")).alias("start_time"),
            format_epoch_second(F.max("second")).alias("end_time"),
            (F.max("second") - F.min("second")).alias("visit_seconds"),
            count("*").alias("step_count"),
            array_join(categories, ",").alias("click_category_ids"),
            bool_or(has_list_id("order_category_ids")).alias("has_order"),
            bool_or(has_list_id("pay_category_ids")).alias("has_payment"),
        )
    )


def length_distribution(
    visits: DataFrame, users: DataFrame, age_range: AgeRange
) -> DataFrame:
    """Count sessions with at least one cohort user, by duration band and by step count band."""
    cohort_users = (
        filter_cohort(users, age_range)
        .select("user_id", lit(True).alias("in_cohort"))
        .distinct()
    )
    session_users = materialize(
        filter_valid_sessions(visits)
        .groupBy("session_id", "user_id")
        .agg(*_time_range_aggregates())
    )
    session_lengths = (
        lookup_join(session_users, cohort_users, ["user_id"], "left")
        .groupBy("session_id")
        .agg(
            (F.max("last") - F.min("first")).alias("seconds"),
            F.sum("actions").alias("steps"),
            bool_or("in_cohort").alias("in_cohort"),
        )
        .filter("in_cohort")
    )
    assigned_bands = [
        struct(
            lit(measure).alias("measure"),
            _band_lower_bound(col(measure), bounds).alias("band_start"),
        )
        for measure, bounds in LENGTH_BANDS.items()
    ]
    all_bands = [
        struct(lit(measure), lit(bound))
        for measure, bounds in LENGTH_BANDS.items()
        for bound in bounds
    ]
    empty_bands = visits.sparkSession.range(1, numPartitions=1).select(
        inline(array(*all_bands)), lit(0)
    )
    band_counts = (
        session_lengths.select(inline(array(*assigned_bands)), lit(1).alias("sessions"))
        .union(empty_bands)
        .groupBy("measure", "band_start")
        .agg(F.sum("sessions").alias("session_count"))
    )
    total_sessions = F.sum("session_count").over(Window.partitionBy("measure"))
    return band_counts.withColumn(
        "session_share", try_divide("session_count", total_sessions)
    )


def sample_by_hour(visits: DataFrame, share: float = 0.01, seed: int = 0) -> DataFrame:
    """Take an exact stratified sample: ``share`` of the sessions starting in each hour, rounded up.

    Sessions with the lowest hash of seed and session ID are selected. Hashes are bucketed by their leading
    bits and counted, so only buckets that contribute to the sample are sorted, each independently.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    hashed_sessions = (
        filter_valid_sessions(visits)
        .groupBy("session_id")
        .agg(floor_to(F.min("second"), SECONDS_PER_HOUR).alias("hour"))
        .withColumn("ticket", xxhash64(lit(seed).cast("bigint"), "session_id"))
        .withColumn("lot", shiftright("ticket", 64 - _SAMPLE_BUCKET_BITS))
    )
    hour_window = Window.partitionBy("hour")
    sample_size = ceil(col("hour_sessions") * lit(Decimal(str(share))))
    selected_buckets = (
        hashed_sessions.groupBy("hour", "lot")
        .count()
        .withColumn("hour_sessions", F.sum("count").over(hour_window))
        .withColumn(
            "lower_tickets",
            F.sum("count").over(hour_window.orderBy("lot")) - col("count"),
        )
        .filter(col("lower_tickets") < sample_size)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("hour", "lot").orderBy("ticket", "session_id")
    )
    return (
        hashed_sessions.join(selected_buckets, ["hour", "lot"])
        .withColumn("sample_no", col("lower_tickets") + rank_in_bucket)
        .filter(col("sample_no") <= sample_size)
        .select(
            format_hour(timestamp_seconds("hour")).alias("date_hour"),
            "sample_no",
            "hour_sessions",
            "session_id",
        )
    )


def filter_by_sessions(visits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Keep all rows of the given sessions, unchanged."""
    return lookup_join(
        visits, sessions.select("session_id"), ["session_id"], "left_semi"
    ).select(*visits.columns)


def sessionize_visits(
    visits: DataFrame, max_gap: int = 30 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Split each user's actions into visits at inactivity gaps longer than ``max_gap`` seconds.

    Such a gap cannot fall within a time slot of ``max_gap`` seconds, so actions are pre-aggregated by slot.
    The per-user window then processes at most one row per slot, however active the user is.
    """
    slot = floor_to(col("second"), max_gap).alias("slot")
    session_id = session_or_null().alias("session_id")
    session_slots = materialize(
        filter_valid_times(filter_identified_users(visits))
        .groupBy("user_id", slot, session_id)
        .agg(*_time_range_aggregates())
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_new_visit = col("first") - lag("last").over(user_window) > max_gap
    visit_slots = (
        session_slots.groupBy("user_id", "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opens_visit", is_new_visit)
        .select(
            "user_id",
            "slot",
            (count_if("opens_visit").over(user_window) + 1).alias("visit_no"),
        )
    )
    return (
        session_slots.join(visit_slots, ["user_id", "slot"])
        .groupBy("user_id", "visit_no")
        .agg(
            format_epoch_second(F.min("first")).alias("start_time"),
            format_epoch_second(F.max("last")).alias("end_time"),
            F.sum("actions").alias("action_count"),
            count_distinct("session_id").alias("logged_sessions"),
        )
    )


def concurrency_by_minute(
    visits: DataFrame, timeout: int = 30 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Return peak concurrent sessions and total session-seconds for each minute with active sessions.

    A session is active for ``timeout`` seconds after each action. Actions are aggregated into slots of that length,
    converted to start and end events, and summed into one global delta per second.
    Only the seconds shortly after a delta are generated, however sparse the actions are.
    """
    slots = (
        filter_valid_sessions(visits)
        .groupBy("session_id", floor_to(col("second"), timeout))
        .agg(*_time_range_aggregates())
    )
    next_start = lead("first").over(Window.partitionBy("session_id").orderBy("first"))
    intervals = slots.select(
        "first", least(col("last") + timeout, next_start).alias("end")
    )
    boundaries = intervals.select(
        stack(lit(2), "first", lit(1), "end", lit(-1)).alias("second", "change")
    )
    deltas = boundaries.groupBy("second").agg(F.sum("change").alias("change"))

    # Intervals are shorter than 2 * timeout, so every active second is within that distance of a delta.
    minute = floor_to(col("second"), SECONDS_PER_MINUTE)
    minute_deltas = materialize(
        deltas.groupBy(minute.alias("minute")).agg(
            collect_list(struct("*")).alias("changes")
        )
    )
    candidate_minutes = explode(
        sequence(
            "minute",
            col("minute") + 2 * timeout + SECONDS_PER_MINUTE,
            lit(SECONDS_PER_MINUTE),
        )
    ).alias("minute")
    candidate_seconds = explode(
        sequence("minute", col("minute") + SECONDS_PER_MINUTE - 1)
    ).alias("second")
    time_spine = (
        minute_deltas.select(candidate_minutes)
        .distinct()
        .select(candidate_seconds, lit(0), lit(True))
    )
    timeline = time_spine.union(
        minute_deltas.select(inline("changes"), lit(False))
    ).toDF("second", "change", "read")
    return (
        with_running_sum(timeline, [], "second", "change", SECONDS_PER_HOUR, "load")
        .filter(col("read") & (col("load") > 0))
        .groupBy(timestamp_seconds(minute).alias("minute_start"))
        .agg(
            F.max("load").alias("peak_sessions"), F.sum("load").alias("session_seconds")
        )
    )


def with_resolved_users(visits: DataFrame) -> DataFrame:
    """Resolve guest actions to users, adding ``resolved_user_id`` and its source as ``resolution``.

    A row with a user keeps it (``logged``). Other rows are forward-filled with the session's latest user at or before
    their time (``earlier``), or else backfilled with its first user (``later``). Ties within a second go to the
    smallest ID. A row with no session, no valid time or no user in its session remains a ``guest``.

    Only rows without a user are shuffled at full width. The lookup uses one narrow row per session and second.
    """
    session_seconds = materialize(
        filter_valid_sessions(visits)
        .groupBy("session_id", "second")
        .agg(F.min("user_id").alias("known"))
    )
    logins = session_seconds.filter(col("known").isNotNull()).groupBy("session_id")
    first_users, size_bytes = materialize_measured(
        logins.agg(min_by("known", "second").alias("later"))
    )
    identified_sessions = lookup_join(
        session_seconds, first_users, ["session_id"], lookup_bytes=size_bytes
    )
    with_previous_user = with_asof_value(
        identified_sessions, ["session_id"], "known", "last"
    )
    user_lookup = with_previous_user.select(
        "session_id", "second", coalesce("known", "last").alias("earlier"), "later"
    )

    guests = visits.filter(col("user_id").isNull())
    has_valid_session = (
        is_populated(col("session_id")) & parse_time(col("action_time")).isNotNull()
    )
    enriched_guests = lookup_join(
        filter_valid_sessions(guests),
        materialize(user_lookup),
        ["session_id", "second"],
        "left",
    )
    resolution = (
        when(col("earlier").isNotNull(), "earlier")
        .when(col("later").isNotNull(), "later")
        .otherwise("guest")
    )
    passthrough = visits.filter(col("user_id").isNotNull() | ~has_valid_session)
    return enriched_guests.select(
        *visits.columns,
        coalesce("earlier", "later").alias("resolved_user_id"),
        resolution.alias("resolution"),
    ).union(
        passthrough.select(
            "*",
            "user_id",
            when(col("user_id").isNotNull(), "logged").otherwise("guest"),
        )
    )


def _time_range_aggregates() -> list[Column]:
    return [
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        count("*").alias("actions"),
    ]


def _band_lower_bound(value: Column, lower_bounds: tuple[int, ...]) -> Column:
    return coalesce(*[when(value >= bound, bound) for bound in reversed(lower_bounds)])
