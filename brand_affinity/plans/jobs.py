"""Named jobs over the source tables.

Each function takes a Spark session and either the folder holding the five
tables as `<name>.parquet` or the `SourceTables` that `read_catalog_tables`
returns, plus optional `JobParams`, and returns a DataFrame. The
stages of the job (pruned core, ratings, fitted model) are built once per
session, folder and parameters and shared by every report that needs them,
so asking for the ranked lists after the model report does not refit.
Changed source files start a new run, and jobs that publish always do.
"""

from __future__ import annotations

from datetime import date, timedelta
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brand_affinity.config import JobParams
from brand_affinity.operators import audience, backtest, cleaning, diversity, exposure, extract, folding, nmf, products, profiles, pruning, ranking, ratings, scoring, sessions, similarity
from brand_affinity.operators.joins import checked_broadcast, dimension_join
from brand_affinity.functions.dates import window_bounds
from brand_affinity.plans import rollup, summaries
from brand_affinity.plans.pipeline import BrandPreferenceRun, interaction_report
from brand_affinity.functions.hashing import held_out
from brand_affinity.session import RunTables, checkpoint, path_state
from brand_affinity.sources.sinks import publish_orc_table
from brand_affinity.sources.tables import DEALS, DEVICE_MAP, MEMBERS, PRODUCTS, VIEWS, SourceTables, read_parquet_tables

_RUNS: dict[tuple, BrandPreferenceRun] = {}


def shared_run(
    spark: SparkSession, source_dir: str | SourceTables, params: JobParams | None = None, decay: bool = False
) -> BrandPreferenceRun:
    params = params or JobParams.default()
    if isinstance(source_dir, SourceTables):
        source, state = "tables", id(source_dir)  # the run keeps them, so no others get this id
    else:  # a table that has changed since makes a run of its own
        source, state = source_dir, tuple(path_state(spark, f"{source_dir.rstrip('/')}/{t}.parquet") for t in (VIEWS, DEVICE_MAP, MEMBERS, PRODUCTS, DEALS))
    key = (spark.sparkContext.applicationId, source, state, params, decay)
    run = _RUNS.get(key)
    if run is None:
        run = BrandPreferenceRun(spark, _tables(spark, source_dir), params, decay)
        _RUNS[key] = run
    return run


def fresh_run(
    spark: SparkSession, source_dir: str | SourceTables, params: JobParams | None = None, decay: bool = False
) -> BrandPreferenceRun:
    return BrandPreferenceRun(spark, _tables(spark, source_dir), params, decay)


def clear_shared_runs() -> None:
    _RUNS.clear()


def _tables(spark: SparkSession, source_dir: str | SourceTables) -> SourceTables:
    return source_dir if isinstance(source_dir, SourceTables) else read_parquet_tables(spark, source_dir)


def _p(params: JobParams | None) -> JobParams:
    return params or JobParams.default()


# extraction ------------------------------------------------------------------
def date_window_scan(spark, source_dir, params=None) -> DataFrame:
    p = _p(params)
    return extract.date_window_scan(_tables(spark, source_dir).views, p.target_date, p.days)


def normalize_views(spark, source_dir, params=None) -> DataFrame:
    return extract.normalize_views(_tables(spark, source_dir).views)


def product_brand_map(spark, source_dir, params=None) -> DataFrame:
    return extract.product_brand_map(_tables(spark, source_dir).products)


def member_devices(spark, source_dir, params=None) -> DataFrame:
    t = _tables(spark, source_dir)
    return extract.member_devices(t.device_map, t.members)


def multi_account_devices(spark, source_dir, params=None) -> DataFrame:
    t = _tables(spark, source_dir)
    return extract.multi_account_devices(t.device_map, t.members)


def member_views(spark, source_dir, params=None) -> DataFrame:
    return extract.member_views(_tables(spark, source_dir), _p(params))


def brand_views(spark, source_dir, params=None) -> DataFrame:
    return extract.brand_views(_tables(spark, source_dir), _p(params))


def member_brand_events(spark, source_dir, params=None) -> DataFrame:
    return extract.member_brand_events(_tables(spark, source_dir), _p(params))


def restricted_brands(spark, source_dir, params=None) -> DataFrame:
    p = _p(params)
    out = extract.restricted_brands(_tables(spark, source_dir).deals, p.restricted_codes)
    return extract.require_rows(out, "the restricted brand list")


def event_age_days(spark, source_dir, params=None) -> DataFrame:
    p = _p(params)
    return ratings.event_age_days(member_brand_events(spark, source_dir, p), p.target_date)


def recency_decay(spark, source_dir, params=None) -> DataFrame:
    p = _p(params)
    return ratings.recency_decay(member_brand_events(spark, source_dir, p), p.target_date, p.recency_base)


# pruning ---------------------------------------------------------------------
def prune_users(spark, source_dir, params=None) -> DataFrame:
    """One device pass over the row-level event log."""
    p = _p(params)
    t = _tables(spark, source_dir)
    counts = pruning.user_event_counts(extract.member_brand_edges(t, p))
    keep = counts.where(F.col("branded") >= p.min_user_events).select("userid")
    events = extract.member_brand_events(t, p)
    kept = dimension_join(events, keep, "userid", "left_semi", p.max_broadcast_rows)
    return kept.select(*extract.EVENT_COLUMNS)


def prune_brands(spark, source_dir, params=None) -> DataFrame:
    """One brand pass over the row-level event log; null brands stay."""
    p = _p(params)
    t = _tables(spark, source_dir)
    counts = pruning.brand_event_counts(extract.member_brand_edges(t, p))
    rare = counts.where(F.col("events") < p.min_brand_events).select("brand_cd")
    rare, _ = checked_broadcast(rare, p.max_broadcast_rows)
    return extract.member_brand_events(t, p).join(rare, "brand_cd", "left_anti").select(*extract.EVENT_COLUMNS)


def prune_to_core(spark, source_dir, params=None) -> DataFrame:
    """The row-level events of the two-threshold core."""
    p = _p(params)
    run = shared_run(spark, source_dir, p)
    # An event survives exactly when its device and its brand, if any, both do.
    gone = run.edges.select("brand_cd").distinct().join(run.core.select("brand_cd").distinct(), "brand_cd", "left_anti").where("brand_cd is not null")
    gone, _ = checked_broadcast(gone, p.max_broadcast_rows)
    events = extract.member_brand_events(run.tables, p).join(gone, "brand_cd", "left_anti")
    devices = run.core.select("userid").distinct()
    return dimension_join(events, devices, "userid", "left_semi", p.max_broadcast_rows).select(*extract.EVENT_COLUMNS)


def prune_rounds(spark, source_dir, params=None) -> DataFrame:
    run = shared_run(spark, source_dir, params)
    rows = [(s.round, s.rows, s.users, s.brands) for s in run.round_stats]
    return spark.createDataFrame(rows, "round int, rows long, users long, brands long")


def interaction_stats(spark, source_dir, params=None) -> DataFrame:
    return interaction_report(shared_run(spark, source_dir, params))


def approx_interaction_stats(spark, source_dir, params=None) -> DataFrame:
    run = shared_run(spark, source_dir, params)
    before = pruning.approx_interaction_stats(run.edges).select(F.lit("before").alias("stage"), "*")
    after = pruning.approx_interaction_stats(run.core).select(F.lit("after").alias("stage"), "*")
    return before.unionByName(after)


# dwell and ratings -----------------------------------------------------------
def _edges(spark, source_dir, params) -> DataFrame:
    return shared_run(spark, source_dir, params).edges


def user_dwell(spark, source_dir, params=None) -> DataFrame:
    return ratings.user_dwell(_edges(spark, source_dir, params))


def user_brand_dwell(spark, source_dir, params=None) -> DataFrame:
    return ratings.user_brand_dwell(_edges(spark, source_dir, params))


def dwell_share(spark, source_dir, params=None) -> DataFrame:
    return ratings.dwell_share(_edges(spark, source_dir, params))


def positive_ratings(spark, source_dir, params=None) -> DataFrame:
    return ratings.positive_ratings(ratings.dwell_share(_edges(spark, source_dir, params)))


def brand_ratings(spark, source_dir, params=None) -> DataFrame:
    return shared_run(spark, source_dir, params).ratings


def observed_top_brands(spark, source_dir, params=None) -> DataFrame:
    p = _p(params)
    positive = ratings.positive_ratings(ratings.dwell_share(_edges(spark, source_dir, p)))
    return ranking.observed_top_lists(positive, p.k)


# exposure --------------------------------------------------------------------
def restricted_exposure(spark, source_dir, params=None) -> DataFrame:
    return shared_run(spark, source_dir, params).flagged


def unexposed_users(spark, source_dir, params=None) -> DataFrame:
    return exposure.unexposed_users(shared_run(spark, source_dir, params).flagged)


def cohort_split(spark, source_dir, params=None) -> DataFrame:
    return exposure.cohort_split(shared_run(spark, source_dir, params).flagged)


def exposure_summary(spark, source_dir, params=None) -> DataFrame:
    run = shared_run(spark, source_dir, params)
    return exposure.exposure_summary(run.flagged, run.restricted)


# model -----------------------------------------------------------------------
def nmf_init_factors(spark, source_dir, params=None) -> DataFrame:
    p = _p(params)
    run = shared_run(spark, source_dir, p)
    model = nmf.init_factors(run.ratings, p.n_factors, p.seed, p.max_broadcast_rows)
    return nmf.factors_long(model)


def nmf_epoch(spark, source_dir, params=None) -> DataFrame:
    p = _p(params)
    run = shared_run(spark, source_dir, p)
    model = nmf.init_factors(run.ratings, p.n_factors, p.seed, p.max_broadcast_rows)
    return nmf.factors_long(nmf.nmf_epoch(run.ratings, model, p.reg))


def nmf_fit(spark, source_dir, params=None) -> DataFrame:
    return nmf.factors_long(shared_run(spark, source_dir, params).model)


def nmf_training_error(spark, source_dir, params=None) -> DataFrame:
    run = shared_run(spark, source_dir, params)
    _, errors = run.fit(run.ratings, track_error=True)
    return spark.createDataFrame(errors, "epoch int, ratings long, rmse double")


def _split_ratings(run: BrandPreferenceRun, share: float) -> tuple[DataFrame, DataFrame]:
    """The ratings with their split, 'test' for a share of them; and those of 'train', ready to fit."""
    rated = run.ratings.withColumn("split", F.when(held_out(run.params.seed, share), "test").otherwise("train"))
    return rated, nmf.prepare_ratings(rated.where("split = 'train'"), run.partitions)


def brand_preference_holdout(spark, source_dir, params=None, share: float = 0.2) -> DataFrame:
    """The factor model's error on a share of the ratings that it was not fitted to, beside that on the others."""
    run = shared_run(spark, source_dir, params)
    rated, train = _split_ratings(run, share)
    return nmf.holdout_error(rated, run.fit(train)[0])


#: (factors, epochs, reg) of the models that `brand_preference_settings` compares.
SETTINGS = ((10, 30, 0.02), (10, 30, 0.06), (20, 30, 0.02), (20, 30, 0.06), (40, 30, 0.02), (40, 30, 0.06))


def brand_preference_settings(spark, source_dir, params=None, settings: tuple[tuple[int, int, float], ...] = SETTINGS, share: float = 0.2) -> DataFrame:
    """Each setting's error on ratings held back from its model, and which setting is best; ties go to the earliest."""
    p = _p(params)
    run = shared_run(spark, source_dir, p)
    rated, train = _split_ratings(run, share)
    models, _ = nmf.fit_settings(train, list(settings), p.seed, p.max_broadcast_rows)
    errors = [nmf.holdout_error(rated, model).where("split = 'test'").select("rmse", "mae").first() for model in models]
    best = min(range(len(settings)), key=lambda i: (errors[i].rmse is None, errors[i].rmse or 0.0, i), default=None)
    rows = [(i + 1, f, n, float(reg), *errors[i], i == best) for i, (f, n, reg) in enumerate(settings)]
    return spark.createDataFrame(rows, "setting int, factors int, epochs int, reg double, rmse double, mae double, best boolean")


def cohort_nmf_fit(spark, source_dir, params=None) -> DataFrame:
    run = shared_run(spark, source_dir, params)
    split = exposure.cohort_split(run.flagged)
    out = None
    for cohort in ("all", "unexposed", "exposed"):
        if cohort == "all":
            model = run.model
        else:
            part = nmf.prepare_ratings(split.where(F.col("cohort") == cohort).drop("cohort"), run.partitions)
            if part.isEmpty():
                continue
            model = run.fit(part)[0]
        rows = nmf.factors_long(model).select(F.lit(cohort).alias("cohort"), "*")
        out = rows if out is None else out.unionByName(rows)
    return out


def als_nonnegative_fit(spark, source_dir, params=None) -> DataFrame:
    p = _p(params)
    return nmf.als_nonnegative_fit(shared_run(spark, source_dir, p).ratings, p.n_factors, p.reg, seed=p.seed)


def candidate_grid(spark, source_dir, params=None) -> DataFrame:
    return shared_run(spark, source_dir, params).grid().select(
        "userid", "brand_cd", F.col("observed").alias("rated")
    )


def nmf_predict(spark, source_dir, params=None) -> DataFrame:
    return shared_run(spark, source_dir, params).grid().select("userid", "brand_cd", "est")


def blend_scores(spark, source_dir, params=None) -> DataFrame:
    return shared_run(spark, source_dir, params).grid().select("userid", "brand_cd", "score", "observed")


def round_scores(spark, source_dir, params=None) -> DataFrame:
    return ranking.round_scores(blend_scores(spark, source_dir, params))


# ranking and output ----------------------------------------------------------
def top_brands(spark, source_dir, params=None) -> DataFrame:
    return ranking.top_brands(shared_run(spark, source_dir, params).ranked())


def suppress_restricted(spark, source_dir, params=None) -> DataFrame:
    return ranking.suppress_restricted(shared_run(spark, source_dir, params).ranked())


def collect_ranked_lists(spark, source_dir, params=None) -> DataFrame:
    return shared_run(spark, source_dir, params).lists()


def format_output(spark, source_dir, params=None) -> DataFrame:
    return shared_run(spark, source_dir, params).output()


def suppression_report(spark, source_dir, params=None) -> DataFrame:
    return ranking.suppression_report(shared_run(spark, source_dir, params).ranked())


def restricted_brand_audit(spark, source_dir, params=None) -> DataFrame:
    """How many unexposed devices each restricted brand would have reached without suppression."""
    run = shared_run(spark, source_dir, params)
    restricted = extract.require_rows(run.restricted, "the restricted brand list")
    return ranking.restricted_brand_audit(run.ranked(), restricted)


def top_list_sources(spark, source_dir, params=None) -> DataFrame:
    return ranking.top_list_sources(shared_run(spark, source_dir, params).ranked())


def recommendation_coverage(spark, source_dir, params=None) -> DataFrame:
    return ranking.recommendation_coverage(shared_run(spark, source_dir, params).ranked())


def cut_ties(spark, source_dir, params=None) -> DataFrame:
    p = _p(params)
    run = shared_run(spark, source_dir, p)
    return scoring.cut_ties(run.devices, run.model, run.restricted, p.k, p.max_broadcast_rows)


# the whole job ---------------------------------------------------------------
def _location(spark: SparkSession, location_root: str | None) -> str:
    return location_root or spark.conf.get("spark.sql.warehouse.dir")


def brand_preference(
    spark, source_dir, params=None, table: str = "brand_preference", location_root: str | None = None
) -> DataFrame:
    """Run the whole job and overwrite `table`; return the published table."""
    run = fresh_run(spark, source_dir, params)
    return run.publish(table, _location(spark, location_root))


def brand_preference_restart(
    spark, source_dir, params=None, table: str = "brand_preference", location_root: str | None = None
) -> DataFrame:
    """Run the job again from the source tables, ignoring anything kept from
    an earlier or stopped run, and replace `table` atomically."""
    run = fresh_run(spark, source_dir, params)
    return run.publish(table, _location(spark, location_root))


def brand_preference_decayed(
    spark, source_dir, params=None, table: str = "brand_preference_decayed", location_root: str | None = None
) -> DataFrame:
    """The whole job with the recency discount applied before shares."""
    run = fresh_run(spark, source_dir, params, decay=True)
    return run.publish(table, _location(spark, location_root))


def cohort_brand_preference(
    spark, source_dir, params=None, table: str = "cohort_brand_preference", location_root: str | None = None
) -> DataFrame:
    """Lists from separate models per cohort: all, unexposed and exposed devices.

    Each cohort's ratings get their own model; each device is scored by its
    own cohort's model over that cohort's brands, and also by the model of
    all devices. One row per cohort and device, published by overwriting `table`.
    """
    p = _p(params)
    run = fresh_run(spark, source_dir, p)
    flagged = run.flagged
    exposed = exposure.user_exposure(flagged)
    out = run.run_checked().select(F.lit("all").alias("cohort"), "*")
    for cohort, want in (("unexposed", False), ("exposed", True)):
        users = exposed.where(F.col("exposed") == F.lit(want)).select("userid")
        part_flagged = flagged.join(users, "userid", "left_semi")
        part = nmf.prepare_ratings(part_flagged, run.partitions)
        if part.isEmpty():
            continue
        model = run.fit(part)[0]
        part_flags = exposure.restricted_exposure(part, run.restricted, p.max_broadcast_rows)
        devices = scoring.device_rows(part_flags, model)
        lists = scoring.ranked_lists(devices, model, run.restricted, p.k, p.max_broadcast_rows)
        out = out.unionByName(ranking.format_output(lists).select(F.lit(cohort).alias("cohort"), "*"))
    publish_orc_table(out, table, _location(spark, location_root))
    return spark.table(table)


def brand_preference_changes(spark, source_dir, params=None, earlier_date: str | None = None) -> DataFrame:
    """What changed in the published lists since the run of `earlier_date` (default: the day before)."""
    p = _p(params)
    earlier = earlier_date or (date.fromisoformat(p.target_date) - timedelta(days=1)).isoformat()
    old, new = (shared_run(spark, source_dir, p.with_(target_date=day)) for day in (earlier, p.target_date))
    for run in (old, new):
        run.run_checked()
    return ranking.list_changes(old.lists(), new.lists())


def brand_audience(spark, source_dir, params=None, n: int = 1000) -> DataFrame:
    """The n devices with the highest preference for each brand, for campaigns."""
    p = _p(params)
    run = shared_run(spark, source_dir, p)
    extract.require_rows(run.restricted, "the restricted brand list")
    return audience.brand_audience(run.devices, run.model, run.flagged, run.restricted, n, p.max_broadcast_rows)


def brand_preference_products(spark, source_dir, params=None, m: int = 3) -> DataFrame:
    """For each brand of each device's list, the m most viewed products that the device has not viewed."""
    p = _p(params)
    run = shared_run(spark, source_dir, p)
    extract.require_rows(run.restricted, "the restricted brand list")
    viewed = checkpoint(extract.member_items(run.tables, p))
    return products.list_products(run.lists(), viewed, run.tables.products, m, p.max_broadcast_rows)


def diverse_brand_lists(spark, source_dir, params=None) -> DataFrame:
    """Brand lists that span several shop categories: a brand counts less the more of its category come before it."""
    p = _p(params)
    run = shared_run(spark, source_dir, p)
    restricted = extract.require_rows(run.restricted, "the restricted brand list")
    return diversity.diverse_lists(run.devices, run.model, restricted, diversity.brand_categories(run.tables.deals), p.k, p.max_broadcast_rows)


def brand_preference_new_devices(spark, source_dir, params=None, model_date: str | None = None) -> DataFrame:
    """Published lists for member devices that the model of `model_date` (default: the target date) does not know."""
    p = _p(params)
    trained = shared_run(spark, source_dir, p.with_(target_date=model_date or p.target_date))
    restricted = extract.require_rows(trained.restricted, "the restricted brand list")
    rated = exposure.restricted_exposure(positive_ratings(spark, source_dir, p), restricted, p.max_broadcast_rows)
    devices = folding.new_device_rows(rated, trained.model, p.n_epochs, p.reg, p.seed)
    return ranking.format_output(scoring.ranked_lists(devices, trained.model, restricted, p.k, p.max_broadcast_rows))


def brand_preference_backtest(spark, source_dir, params=None, later_days: int = 7) -> DataFrame:
    """How many brands of the lists their devices view in the `later_days` after the target date, beside popular brands.

    Without `params`, the last `later_days` of the default window judge the lists made before them.
    """
    day = lambda p, n: (date.fromisoformat(p.target_date) + timedelta(days=n)).isoformat()
    p = params or JobParams.default().with_(target_date=day(JobParams.default(), -later_days))
    run = shared_run(spark, source_dir, p)
    later = extract.member_brand_edges(run.tables, p.with_(target_date=day(p, later_days), days=later_days - 1))
    return backtest.backtest(run.ranked(), run.ratings, run.core, later)


# profiles --------------------------------------------------------------------
def brand_reach(spark, source_dir, params=None) -> DataFrame:
    return profiles.brand_reach(member_brand_events(spark, source_dir, params))


def daily_brand_dwell(spark, source_dir, params=None) -> DataFrame:
    return profiles.daily_brand_dwell(member_brand_events(spark, source_dir, params))


def device_activity_profile(spark, source_dir, params=None) -> DataFrame:
    return profiles.device_activity_profile(member_brand_events(spark, source_dir, params))


def similar_brands(spark, source_dir, params=None) -> DataFrame:
    """Per brand the k brands that the same devices spend their time on."""
    p = _p(params)
    return similarity.similar_brands(shared_run(spark, source_dir, p).ratings, p.k)


def clean_view_log(
    spark, source_dir, params=None, table: str = "clean_view_log", quarantine: str = "view_log_quarantine", location_root: str | None = None
) -> DataFrame:
    """Publish the views without a fault as `table`, and the others with their reasons as `quarantine`; return the former."""
    t, root = _tables(spark, source_dir), _location(spark, location_root)
    store = RunTables(spark, "judged-views")
    judged, written = store.plain(cleaning.judged_views(t.views, t.products, _p(params).max_broadcast_rows))
    publish_orc_table(judged.where(F.size("reasons") > 0), quarantine, root)
    publish_orc_table(judged.where(F.size("reasons") == 0).drop("reasons"), table, root)
    store.drop(written)
    return spark.table(table)


def view_sessions(spark, source_dir, params=None, gap_minutes: int = 30) -> DataFrame:
    """Each device's views grouped into visits."""
    return sessions.view_sessions(_tables(spark, source_dir).views, gap_minutes)


def view_quality_report(spark, source_dir, params=None) -> DataFrame:
    t = _tables(spark, source_dir)
    return profiles.view_quality_report(t.views, t.products)


def approx_device_reach(spark, source_dir, params=None) -> DataFrame:
    return profiles.approx_device_reach(_edges(spark, source_dir, params))


def approx_frequent_brands(spark, source_dir, params=None) -> DataFrame:
    p = _p(params)
    return profiles.frequent_brands(_edges(spark, source_dir, p), p.min_brand_events)


def _stored(spark: SparkSession, source_dir: str | SourceTables, label: str) -> str:
    """The folder of a table that is kept from run to run; each source has its own."""
    name = source_dir if isinstance(source_dir, str) else "catalog"
    return f"{_location(spark, None).rstrip('/')}/{label}-{md5(name.encode()).hexdigest()[:12]}"


def brand_dwell_quantiles(spark, source_dir, params=None, days: list[str] | None = None, summary_path: str | None = None) -> DataFrame:
    """How long members typically stay on each brand's products in the window.

    Summarises the given days (default: every day of the window; an empty list: none) in the table
    at `summary_path` and answers the window from that table alone.
    """
    p = _p(params)
    path = summary_path or _stored(spark, source_dir, "brand_dwell_summaries")
    if days is None or days:
        summaries.run_days(spark, _tables(spark, source_dir), p, days, path, summaries.dwell_sketches)
    return summaries.dwell_quantiles(spark, path, *window_bounds(p.target_date, p.days))


def brand_overlap(spark, source_dir, params=None, days: list[str] | None = None, summary_path: str | None = None) -> DataFrame:
    """How many member devices each two brands share in the window; `days` and `summary_path` as in `brand_dwell_quantiles`."""
    p = _p(params)
    path = summary_path or _stored(spark, source_dir, "brand_device_summaries")
    if days is None or days:
        summaries.run_days(spark, _tables(spark, source_dir), p, days, path, summaries.device_samples)
    return summaries.shared_devices(spark, path, *window_bounds(p.target_date, p.days))


def device_brand_day_rollup(
    spark, source_dir, params=None, days: list[str] | None = None, rollup_path: str | None = None
) -> DataFrame:
    """Replace the given days (default: every day of the window) in the daily
    (dt, device, brand) rollup at `rollup_path` and return the whole rollup."""
    p = _p(params)
    path = rollup_path or _stored(spark, source_dir, "device_brand_day_rollup")
    return rollup.run_days(spark, _tables(spark, source_dir), p, days, path)
