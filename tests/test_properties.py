"""Laws that hold over the sf0.01 tables."""

from pyspark.sql import functions as F

from lakepulse.operators import dedup, enrich, quality, windows
from lakepulse.plans import gold, silver
from lakepulse.plans.tables import Tables
from lakepulse.schemas import SILVER_COLUMNS


def test_every_bronze_row_lands_on_exactly_one_side(spark, sf01):
    enriched = enrich.enrich_events(Tables(spark, sf01).bronze())
    total = enriched.count()
    assert quality.valid_events(enriched).count() + quality.quarantine_events(enriched).count() == total
    assert silver.conservation_check(spark, sf01).where(~F.col("balanced")).count() == 0


def test_conservation_sums_to_distinct_valid_ids(spark, sf01):
    enriched = enrich.enrich_events(Tables(spark, sf01).bronze())
    ids = quality.valid_events(enriched).select("event_id").distinct().count()
    assert silver.conservation_check(spark, sf01).agg(F.sum("silver_rows")).first()[0] == ids


def test_dedup_is_idempotent_and_keeps_valid_rows(spark, sf01):
    once = silver.dedup_events(spark, sf01).drop("_run_id")
    twice = dedup.dedup_events(once.withColumn("_run_id", F.lit("r")).select(*SILVER_COLUMNS)).drop("_run_id")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    valid = dedup.with_fingerprint(silver.valid_events(spark, sf01)).drop("_run_id")
    assert once.exceptAll(valid).count() == 0


def test_content_dedup_is_idempotent(spark, sf01):
    once = silver.dedup_by_content(spark, sf01)
    assert once.groupBy("dedup_comp_key").count().where("count > 1").count() == 0
    twice = dedup.dedup_by_content(once)
    assert twice.count() == once.count()


def test_id_or_content_dedup_collapses_id_less_copies(spark, sf01):
    out = silver.dedup_id_or_content(spark, sf01)
    assert out.groupBy("dedup_id").count().where("count > 1").count() == 0
    assert out.where(F.col("event_id").isNull() & (F.col("dedup_id") != F.col("dedup_comp_key"))).count() == 0


def test_bucket_counts_sum_to_minute_counts(spark, sf01):
    minutes = gold.events_per_minute(spark, sf01)
    buckets = gold.delay_buckets_per_minute(spark, sf01).groupBy("window_start").agg(F.sum("events_count").alias("s"))
    joined = minutes.join(buckets, "window_start", "full_outer")
    assert joined.where(~F.col("s").eqNullSafe(F.col("events_count"))).count() == 0
    assert minutes.agg(F.sum("events_count")).first()[0] == Tables(spark, sf01).silver().count()


def test_percentile_laws(spark, sf01):
    pct = gold.latency_percentiles_per_minute(spark, sf01)
    assert pct.where(~((F.col("p50_delay_sec") <= F.col("p90_delay_sec")) & (F.col("p90_delay_sec") <= F.col("p99_delay_sec")))).count() == 0
    approx = pct.select("window_start", "p50_delay_sec", "p90_delay_sec", "p99_delay_sec")
    exact = gold.exact_delay_percentiles_per_minute(spark, sf01).select(
        "window_start", "p50_delay_sec", "p90_delay_sec", "p99_delay_sec"
    )
    # Windows here hold far fewer than 10,000 rows, where the sketch is exact.
    assert approx.exceptAll(exact).count() == 0


def test_daily_shares_sum_to_one(spark, sf01):
    sums = gold.delay_bucket_daily_share(spark, sf01).groupBy("event_date").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_lateness_laws(spark, sf01):
    rounds = silver.late_arrivals(spark, sf01)
    assert rounds.where(F.col("late_silver") > F.col("late_gold")).count() == 0
    per_minute = silver.watermark_loss_per_minute(spark, sf01)
    assert per_minute.agg(F.sum("late_rows")).first()[0] == rounds.agg(F.sum("late_gold")).first()[0]


def test_date_slices_add_up(spark, sf01):
    a = silver.silver_date_slice(spark, sf01, "2025-02-24", "2025-02-26").count()
    b = silver.silver_date_slice(spark, sf01, "2025-02-27", "2025-03-02").count()
    ab = silver.silver_date_slice(spark, sf01, "2025-02-24", "2025-03-02").count()
    assert a + b == ab


def test_backfill_windows_agree_with_full_recount(spark, sf01):
    from lakepulse.operators import backfill

    t = Tables(spark, sf01)
    stored = t.silver().select(*SILVER_COLUMNS)
    deduped = dedup.dedup_events(quality.valid_events(enrich.enrich_events(t.bronze())))
    fast = backfill.backfill_windows(stored, deduped)
    full = backfill.changed_windows(stored, backfill.merged_silver(stored, deduped)).select(*fast.columns)
    assert fast.exceptAll(full).count() == 0 and full.exceptAll(fast).count() == 0


def test_replayed_metrics_match_batch_gold(spark, sf01):
    from lakepulse.operators import checks

    silver_rows = Tables(spark, sf01).silver()
    a = windows.pipeline_metrics_per_minute(silver_rows)
    b = gold.delay_metrics_per_minute(spark, sf01)
    diff = checks.multiset_diff(a, b, ("computed_at",))
    assert diff.where(F.col("left_copies") != F.col("right_copies")).count() == 0


def test_unknown_fields_and_forms(spark, sf01):
    from lakepulse.plans import landing

    fields = {r.field: r for r in landing.unknown_field_report(spark, sf01).collect()}
    assert set(fields) <= {"promo_code", "device", "note"} and "promo_code" in fields
    assert fields["device"].json_types == ["object"] if "device" in fields else True
    forms = landing.event_ts_form_report(spark, sf01)
    assert abs(forms.agg(F.sum("share")).first()[0] - 1.0) < 1e-9
    assert forms.agg(F.sum("lines")).first()[0] == Tables(spark, sf01).landed().count()


def test_landed_audit_law(spark, sf01):
    from lakepulse.plans import landing

    audit = landing.landed_file_audit(spark, sf01)
    bad = audit.where(F.col("lines") != F.col("blank_lines") + F.col("malformed_lines") + F.col("records"))
    assert bad.count() == 0


def test_enrichment_reproduces_stored_silver_columns(spark, sf01):
    from lakepulse.functions.fingerprint import content_fingerprint
    from lakepulse.functions.times import whole_seconds_between

    s = Tables(spark, sf01).silver()
    mismatches = s.where(
        (content_fingerprint() != F.col("dedup_comp_key"))
        | (whole_seconds_between(F.col("event_ts"), F.col("_ingest_ts")) != F.col("processing_delay_sec"))
        | (enrich.delay_bucket(F.col("processing_delay_sec")) != F.col("delay_bucket"))
        | (F.to_date("event_ts") != F.col("event_date"))
        | (F.hour("event_ts") != F.col("event_hour"))
        | (F.to_date("_ingest_ts") != F.col("ingest_date"))
    )
    assert mismatches.count() == 0
