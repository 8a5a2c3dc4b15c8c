"""Named jobs over a folder of raw source extracts.

Every job takes a Spark session and the folder holding the twelve extract
tables (`<name>.parquet`) and returns a DataFrame. Jobs share the session's
warehouse for that folder, so validation, loading and modelling run once per
session however many jobs read them.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldspark import catalog as C
from fieldspark.plans import analyses as A
from fieldspark.plans import deliveries as D
from fieldspark.plans import enrichment as N
from fieldspark.plans import history as H
from fieldspark.plans import ingest as I
from fieldspark.plans import loading as L
from fieldspark.plans import measures as R
from fieldspark.plans import monitoring as O
from fieldspark.plans import profiling as P
from fieldspark.plans import quality as Q
from fieldspark.plans import reconcile as RC
from fieldspark.plans import trends as T
from fieldspark.plans.notes import NoteEnrichment
from fieldspark.plans.warehouse import warehouse
from fieldspark.session import checkpoint_dir, prepare
from fieldspark.sources import export as E
from fieldspark.sources import extracts as X


def _w(spark: SparkSession, source_dir: str):
    return warehouse(spark, source_dir)


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {n: X.read_table(prepare(spark), source_dir, n) for n in C.DATASET_NAMES}


def work_dir(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """A folder for written tables of one source folder, inside the shared checkpoint folder."""
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_dir(prepare(spark)), "fieldspark", tag, purpose)


# -- ingest -------------------------------------------------------------------
def ingest_source_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run (or resume) the ingest into stored raw tables; one summary row per batch."""
    I.run_ingest(spark, source_dir, work_dir(spark, source_dir, "ingest"))
    return L.batch_summary(_w(spark, source_dir).load_audit)


def retry_quarantined_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every extract, then retry the records that came before their parent; one row per retried record."""
    w, store = _w(spark, source_dir), D.new_store(prepare(spark))
    D.load_new_files(spark, {name: w.extract(name) for name in C.BY_NAME}, store)
    return D.retry_orphans(spark, store)


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).validation.issues()


def cascade_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).validation.rejected.select(
        "dataset", C.SOURCE_FILE, C.SOURCE_ROW, "round", F.size("issues").cast("bigint").alias("issue_count")
    )


def source_record_hashes(spark: SparkSession, source_dir: str, dataset: str = "customer_cases") -> DataFrame:
    return L.record_hashes(X.read_table(prepare(spark), source_dir, dataset), dataset)


def append_new_records(spark: SparkSession, source_dir: str, dataset: str = "assets") -> DataFrame:
    ds = C.dataset(dataset)
    shown = [c for c in (*ds.key, "updated_at") if c in ds.field_names]
    return _w(spark, source_dir).stored(dataset).select(L.RECORD_HASH, *shown, *C.LINEAGE)


def quarantine_records(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return L.quarantine(w.validation).drop(X.BATCH_DATE)


def dataset_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).load_audit


def table_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.table_fingerprint(_raw_tables(spark, source_dir))


def dataset_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.dataset_profile(_raw_tables(spark, source_dir))


def relation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.relation_counts(_raw_tables(spark, source_dir))


def export_tables(spark: SparkSession, source_dir: str, sample: int | None = None) -> DataFrame:
    """Write every staged table as CSV; returns the written path and row count per table."""
    w = _w(spark, source_dir)
    out = work_dir(spark, source_dir, "export")
    rows, exported = [], {}
    for n in C.DATASET_NAMES:
        ds = C.dataset(n)
        df = w.staged(n).select(*ds.field_names)
        path = os.path.join(out, n)
        E.write_csv(df, path, order_by=list(ds.key), sample=sample)
        rows.append((n, path))
        exported[n] = E.csv_ready(df, list(ds.key), sample)
    paths = spark.createDataFrame(rows, "table_name string, path string")
    return paths.join(P.relation_counts(exported), "table_name")


# -- staging and history ------------------------------------------------------
def staged_sources(spark: SparkSession, source_dir: str, dataset: str = "customer_cases") -> DataFrame:
    return _w(spark, source_dir).staged(dataset).select(*C.dataset(dataset).field_names)


def asset_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).asset_history


def snapshot_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.snapshot_summary(_w(spark, source_dir).asset_history)


def merge_downtime_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).downtime_islands


def asset_downtime(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).asset_downtime


# -- star schema ----------------------------------------------------------------
def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).dim_customer


def dim_site(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).dim_site


def dim_asset(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).dim_asset


def dim_technician(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).dim_technician


def dim_service_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).dim_service_contract


def dim_part(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).dim_part


def fact_service_case(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).fact_service_case


def fact_service_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).fact_service_order


def fact_service_order_part(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).fact_service_order_part


def fact_service_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).fact_service_cost


def fact_equipment_alert(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).fact_equipment_alert


def fact_technician_note(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).fact_technician_note


# -- metrics and marts ----------------------------------------------------------
def first_time_fix(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).first_time_fix


def repeat_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).repeat_failure


def order_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).order_costs


def case_service_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).case_service_summary


def mart_service_operations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).mart_service_operations


def mart_asset_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).mart_asset_reliability


def mart_customer_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).mart_customer_performance


def mart_kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).mart_kpi_summary


def kpi_populations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).kpi_populations


def source_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return RC.source_kpis(w.as_of, w.staged("customer_cases"), w.staged("service_orders"),
                          w.staged("service_order_parts"), w.staged("service_costs"), w.staged("equipment_alerts"))


def reconcile_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.reconcile_metrics(source_kpis(spark, source_dir), _w(spark, source_dir).mart_kpi_summary)


BUILT_TABLES = (
    "dim_customer", "dim_site", "dim_asset", "dim_technician", "dim_part", "fact_service_case", "fact_service_order",
    "fact_service_order_part", "fact_service_cost", "fact_equipment_alert", "fact_technician_note",
    "mart_service_operations", "mart_asset_reliability", "mart_customer_performance", "mart_kpi_summary",
)


def built_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    w = _w(spark, source_dir)
    return {n: getattr(w, n) for n in BUILT_TABLES}


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every dimension, fact and mart as Parquet (replacing the last build); row count per table.

    Quality checks run on the written tables and are stored beside them.
    """
    out = work_dir(spark, source_dir, "warehouse")
    for n, df in built_tables(spark, source_dir).items():
        df.write.mode("overwrite").parquet(os.path.join(out, n))
    _w(spark, source_dir).asset_history.write.mode("overwrite").parquet(os.path.join(out, "snap_asset_history"))
    written = {n: spark.read.parquet(os.path.join(out, n)) for n in BUILT_TABLES}
    Q.model_quality_checks(written).write.mode("overwrite").parquet(os.path.join(out, "quality_results"))
    return P.relation_counts(written)


def model_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.model_quality_checks(built_tables(spark, source_dir))


def lifecycle_order_check(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return Q.lifecycle_order_check(w.fact_service_case_full, w.fact_service_order_full,
                                   w.fact_equipment_alert_full, w.fact_service_order_part_full)


def value_range_check(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    tables = {
        "fact_service_cost": w.fact_service_cost, "fact_service_order_part": w.fact_service_order_part_full,
        "dim_part": w.dim_part, "fact_service_order": w.fact_service_order_full,
        "fact_service_case": w.fact_service_case_full, "mart_service_operations": w.mart_service_operations,
        "mart_asset_reliability": w.mart_asset_reliability, "mart_kpi_summary": w.mart_kpi_summary,
    }
    ops_id = F.concat_ws("|", F.col("case_month").cast("string"), "region", "priority", "fault_category")
    ids = {
        "fact_service_cost": F.col("service_cost_id"),
        "fact_service_order_part": F.concat_ws("|", "service_order_id", F.col("line_number").cast("string")),
        "dim_part": F.col("part_id"), "fact_service_order": F.col("service_order_id"),
        "fact_service_case": F.col("case_id"), "mart_service_operations": ops_id,
        "mart_asset_reliability": F.col("asset_id"), "mart_kpi_summary": F.col("reporting_as_of").cast("string"),
    }
    return Q.value_range_check(tables, ids)


# -- report measures ------------------------------------------------------------
def service_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.service_measures(_w(spark, source_dir).mart_service_operations, ["region", "case_month"])


def asset_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.asset_measures(_w(spark, source_dir).mart_asset_reliability, ["region", "asset_type"])


def customer_filtered_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return R.customer_filtered_measures(w.mart_customer_performance, w.mart_asset_reliability)


def headline_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.headline_measures(_w(spark, source_dir).mart_kpi_summary)


def monthly_case_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.monthly_case_trend(_w(spark, source_dir).mart_service_operations)


def regional_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.regional_scorecard(_w(spark, source_dir).mart_service_operations)


def top_fault_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_fault_categories(_w(spark, source_dir).mart_service_operations)


def region_priority_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.region_priority_matrix(_w(spark, source_dir).mart_service_operations)


def top_customers_by_asset_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_customers_by_asset_cost(_w(spark, source_dir).mart_asset_reliability)


def top_high_risk_assets(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_high_risk_assets(_w(spark, source_dir).mart_asset_reliability)


# -- analyses -------------------------------------------------------------------
def open_case_backlog_age(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.open_case_backlog_age(w.fact_service_case_full, w.as_of)


def sla_breach_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.sla_breach_counts(w.fact_service_case_full, w.as_of)


def resolution_percentile_by_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.resolution_percentile_by_priority(_w(spark, source_dir).fact_service_case_full)


def approx_resolution_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.approx_resolution_percentiles(w.fact_service_case_full, w.dim_site)


def approx_alerting_assets(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_alerting_assets(_w(spark, source_dir).staged("equipment_alerts"))


def downtime_by_asset_type(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.downtime_by_asset_type(w.asset_downtime, w.dim_asset, w.dim_site)


def emergency_repair_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.emergency_repair_share(_w(spark, source_dir).fact_service_order_full)


def case_status_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.case_status_durations(_w(spark, source_dir).staged("case_status_history"))


def point_in_time_case_asset(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.point_in_time_case_asset(w.staged("customer_cases"), w.asset_history)


def parts_delay_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.parts_delay_mart(w.fact_service_order_part_full, w.dim_part)


def cost_per_completed_order(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.cost_per_completed_order(w.fact_service_order_full, w.order_costs)


def technician_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.technician_workload(w.fact_service_order_full, w.fact_technician_note)


def month_end_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open-case backlog at every past month end, replayed from the status history."""
    w = _w(spark, source_dir)
    return T.month_end_backlog(w.fact_service_case_full, w.staged("case_status_history"), w.as_of)


def asset_risk_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current assets with their risk signals of the past year; two or more make an asset high-risk."""
    w = _w(spark, source_dir)
    return T.asset_risk_signals(w.dim_asset, w.repeat_failure, w.fact_equipment_alert_full, w.downtime_islands,
                                w.fact_service_cost, w.fact_service_order_full, w.fact_service_case_full, w.as_of)


# -- monitoring -----------------------------------------------------------------
def _ingested(spark: SparkSession, source_dir: str, completed: int = 1) -> str:
    """The folder of the stored run audit. Reports only read it; an ingest runs only where fewer runs
    than the report needs have completed."""
    target = work_dir(spark, source_dir, "ingest")
    while I.completed_runs(spark, target) < completed:
        I.run_ingest(spark, source_dir, target)
    return target


def latest_ingest_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return O.latest_ingest_runs(I.runs(spark, _ingested(spark, source_dir)), n=5)


def latest_ingestion_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return O.latest_ingestion_results(I.load_results(spark, _ingested(spark, source_dir)))


def latest_run_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    target = _ingested(spark, source_dir)
    return O.latest_run_detail(I.runs(spark, target), I.load_results(spark, target))


def rerun_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the two newest completed runs; a second one over the same extracts loads nothing."""
    return O.rerun_comparison(I.runs(spark, _ingested(spark, source_dir, completed=2)))


def health_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Health, at this moment, of the latest ingest run, of the written warehouse against what the
    extracts yield now, of the stored quality results and of the published predictions.

    The warehouse is built only if there is none, so a build that is out of date fails its counts.
    """
    target = _ingested(spark, source_dir)
    out = work_dir(spark, source_dir, "warehouse")
    if not I._exists(spark, os.path.join(out, "quality_results")):
        build_warehouse(spark, source_dir)
    written = {n: spark.read.parquet(os.path.join(out, n)) for n in BUILT_TABLES}
    expected = {r["table_name"]: r["row_count"] for r in P.relation_counts(built_tables(spark, source_dir)).collect()}
    quality = spark.read.parquet(os.path.join(out, "quality_results"))
    return O.health_report(I.runs(spark, target), P.relation_counts(written), expected, quality,
                           _published(spark, source_dir), F.current_timestamp())


# -- note enrichment ------------------------------------------------------------
_NOTES: dict[tuple, NoteEnrichment] = {}


def _notes(spark: SparkSession, source_dir: str) -> NoteEnrichment:
    w = _w(spark, source_dir)
    key = (id(w),)
    if key not in _NOTES:
        _NOTES[key] = NoteEnrichment(w, work_dir(spark, source_dir, "note_models"))
    return _NOTES[key]


def labeled_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _notes(spark, source_dir).labeled


def note_labeling_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Notes left out of labelling: unknown order or asset, or blank text."""
    return _notes(spark, source_dir).errors


def triage_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    return _notes(spark, source_dir).labeled.select("note_id", "priority_label")


def note_feature_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return _notes(spark, source_dir).texts


def grouped_holdout_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return _notes(spark, source_dir).split


def note_tfidf_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return _notes(spark, source_dir).tfidf_train


def train_note_classifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _notes(spark, source_dir).evaluation


def score_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _notes(spark, source_dir).scores


def enrich_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate, refit on all notes, score every note and publish (upsert) the predictions."""
    n = _notes(spark, source_dir)
    n.evaluation.write.mode("overwrite").parquet(os.path.join(n.model_dir, "evaluation"))
    publish(spark, source_dir, n.predictions)
    return n.predictions


def validate_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    return N.validate_predictions(_notes(spark, source_dir).predictions.drop("output_valid"))


def enrichment_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout quality of the structured output: F1 and accuracy, component and team accuracy, validity,
    and the mean latency of a note."""
    return _notes(spark, source_dir).metrics()


def note_evaluation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Release report of the note models: split sizes, quality on plain and masked text, and the gates."""
    return _notes(spark, source_dir).evaluation_report


def score_new_notes(spark: SparkSession, source_dir: str, trained_until: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Score the notes that arrived after training with the saved models, and publish the predictions."""
    scored = _notes(spark, source_dir).score_new(trained_until)
    if not scored.isEmpty():
        publish(spark, source_dir, scored, "new_note_predictions")
    return scored.select("note_id", "model_version", "predicted_fault", "fault_confidence", "predicted_priority",
                         "priority_confidence", "component", "team")


def _published_path(spark: SparkSession, source_dir: str, table: str = "published_predictions") -> str:
    return work_dir(spark, source_dir, table)


def publish(spark: SparkSession, source_dir: str, batch: DataFrame, table: str = "published_predictions") -> DataFrame:
    """Upsert a prediction batch into a published table (written to a new version folder)."""
    root = _published_path(spark, source_dir, table)
    current = os.path.join(root, "CURRENT")
    target = None
    version = 0
    if I._exists(spark, current):
        latest = spark.read.text(current).first()[0]
        version = int(latest.rsplit("v", 1)[1])
        target = spark.read.parquet(os.path.join(root, latest))
    merged = N.upsert_predictions(target, batch)
    name = f"v{version + 1}"
    merged.write.mode("overwrite").parquet(os.path.join(root, name))
    spark.createDataFrame([(name,)], "value string").coalesce(1).write.mode("overwrite").text(current)
    return spark.read.parquet(os.path.join(root, name))


def upsert_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the scored predictions twice: the second upsert overwrites, so the table keeps one row per key."""
    preds = _notes(spark, source_dir).predictions
    publish(spark, source_dir, preds)
    return publish(spark, source_dir, preds)


def _published(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _published_path(spark, source_dir)
    if not I._exists(spark, os.path.join(root, "CURRENT")):
        return publish(spark, source_dir, _notes(spark, source_dir).predictions)
    return spark.read.parquet(os.path.join(root, spark.read.text(os.path.join(root, "CURRENT")).first()[0]))


def mart_note_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published predictions beside their note, order and the linked case's own category and priority."""
    w = _w(spark, source_dir)
    pred = _published(spark, source_dir).where(F.col("model_version") == N.MODEL_VERSION)
    notes = w.fact_technician_note.select("note_id", "service_order_id", "technician_id", "note_type", "created_at")
    orders = w.fact_service_order_full.select("service_order_id", "case_id", "asset_id", "order_type")
    cases = w.fact_service_case_full.select("case_id", F.col("fault_category").alias("case_fault_category"),
                                            F.col("priority").alias("case_priority"))
    return pred.join(notes, "note_id").join(orders, "service_order_id").join(cases, "case_id", "left")


def publication_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(spark, source_dir).groupBy("model_version").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("note_id").alias("distinct_notes"),
        F.count(F.when(~F.col("output_valid"), 1)).alias("invalid_outputs"))


def prediction_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = mart_note_enrichment(spark, source_dir)

    def by(col: str, conf: str, kind: str) -> DataFrame:
        return mart.groupBy(F.col(col).alias("predicted_value")).agg(
            F.count(F.lit(1)).alias("notes"), F.round(F.avg(conf), 4).alias("mean_confidence"),
            F.count(F.when(~F.col("output_valid"), 1)).alias("invalid_outputs"),
        ).withColumn("dimension", F.lit(kind))

    return by("predicted_fault", "fault_confidence", "fault").unionByName(
        by("predicted_priority", "priority_confidence", "priority")).select(
        "dimension", "predicted_value", "notes", "mean_confidence", "invalid_outputs")


# -- streaming ------------------------------------------------------------------
def streaming_alert_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert counts per asset from the alert extracts read as a stream (resumable)."""
    from fieldspark.streaming import jobs as SJ
    state = SJ.alert_state(prepare(spark), source_dir, work_dir(spark, source_dir, "stream_alerts"))
    return SJ.streaming_alert_counts(state)


def streaming_case_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open cases per priority from the case extracts read as a stream (resumable)."""
    from fieldspark.streaming import jobs as SJ
    state = SJ.case_state(prepare(spark), source_dir, work_dir(spark, source_dir, "stream_cases"))
    return SJ.streaming_case_backlog(state)


def assign_sla_deadlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """SLA deadlines per staged case from the contract that covers it, or from the default hours."""
    w = _w(spark, source_dir)
    return A.assign_sla_deadlines(w.staged("customer_cases"), w.dim_service_contract)


def contract_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sites and assets under an active service contract, per region."""
    w = _w(spark, source_dir)
    return A.contract_coverage(w.dim_service_contract, w.dim_site, w.dim_asset, w.as_of)
