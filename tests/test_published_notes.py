"""Structured output of the note models, its validation and publication, on predictions made up for the test."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldspark import jobs
from fieldspark.plans import enrichment as N

NOW = dt.datetime(2025, 2, 1)


@pytest.fixture
def predictions(spark):
    scored = spark.createDataFrame(
        [("N1", "SEAL", 0.9, "HIGH", 0.8, "REPAIR"), ("N2", "CONTROL_SYSTEM", 0.5, "LOW", 1.0, "DIAGNOSIS"), ("N3", "SEAL", 1.5, "LOW", 0.4, "REPAIR")],
        "note_id string, predicted_fault string, fault_confidence double, predicted_priority string, priority_confidence double, note_type string")
    return N.validate_predictions(N.structured_enrichment(scored, F.lit(NOW)))


def test_output_names_component_and_team_and_is_validated(spark, predictions):
    found = {r.note_id: r for r in predictions.collect()}
    assert (found["N1"].component, found["N1"].team, found["N1"].model_version) == ("shaft seal", "MECHANICAL_SERVICE", N.MODEL_VERSION)
    assert found["N2"].summary == ("Diagnosis note indicates control system at the control cabinet. "
                                   "Route to automation service with low priority.")
    assert {n: r.output_valid for n, r in found.items()} == {"N1": True, "N2": True, "N3": False}
    for column, wrong in (("component", "motor"), ("team", None), ("predicted_fault", "RUST"), ("summary", " "), ("note_id", ""),
                          ("predicted_priority", "URGENT"), ("model_version", None), ("priority_confidence", "-0.1")):
        broken = predictions.drop("output_valid").withColumn(column, F.lit(wrong).cast(predictions.schema[column].dataType))
        assert not any(r.output_valid for r in N.validate_predictions(broken).collect()), column


def test_feature_text_masks_the_fault_and_its_component(spark):
    labeled = spark.createDataFrame(
        [("N1", "REPAIR", "COMPRESSOR", "HIGH", "INSPECTION", "Shaft Seal leaks, seal worn", "SEAL"),
         ("N2", None, "COMPRESSOR", "LOW", "INSPECTION", "control system down, CONTROL_SYSTEM fault", "CONTROL_SYSTEM")],
        "note_id string, note_type string, asset_type string, criticality string, order_type string, note_text string, fault_label string")
    found = {r.note_id: (r.feature_text, r.masked_text) for r in N.note_feature_text(labeled).collect()}
    start = "note_type=REPAIR asset_type=COMPRESSOR criticality=HIGH order_type=INSPECTION text="
    assert found["N1"] == (start + "Shaft Seal leaks, seal worn", start + "[masked] leaks, [masked] worn")
    assert found["N2"][0].startswith("note_type= ") and found["N2"][1].endswith("text=[masked] down, [masked] fault")


def test_publishing_replaces_matching_rows_and_keeps_the_rest(spark, predictions, monkeypatch):
    folder = tempfile.mkdtemp(prefix="published-notes-")
    monkeypatch.setattr(jobs, "work_dir", lambda spark, source_dir, purpose: os.path.join(folder, purpose))
    jobs.publish(spark, "made up", predictions.where("note_id != 'N2'"))
    again = predictions.where("note_id != 'N1'").withColumn("fault_confidence", F.lit(0.7))
    published = jobs.publish(spark, "made up", N.validate_predictions(again.drop("output_valid")))
    assert {r.note_id: r.fault_confidence for r in published.collect()} == {"N1": 0.9, "N2": 0.7, "N3": 0.7}
    with pytest.raises(ValueError):
        jobs.publish(spark, "made up", predictions.limit(0))

    class Built:
        fact_technician_note = spark.createDataFrame(
            [("N1", "O1", "T1", "REPAIR", NOW), ("N2", "O2", "T1", "REPAIR", NOW)],
            "note_id string, service_order_id string, technician_id string, note_type string, created_at timestamp")
        fact_service_order_full = spark.createDataFrame(
            [("O1", "C1", "A1", "INSPECTION"), ("O2", None, "A1", "INSPECTION")], "service_order_id string, case_id string, asset_id string, order_type string")
        fact_service_case_full = spark.createDataFrame([("C1", "FLOW", "LOW")], "case_id string, fault_category string, priority string")

    monkeypatch.setattr(jobs, "_w", lambda spark, source_dir: Built)
    mart = {r.note_id: (r.predicted_fault, r.case_fault_category, r.case_priority) for r in jobs.mart_note_enrichment(spark, "made up").collect()}
    assert mart == {"N1": ("SEAL", "FLOW", "LOW"), "N2": ("CONTROL_SYSTEM", None, None)}
    assert [tuple(r) for r in jobs.publication_summary(spark, "made up").collect()] == [(N.MODEL_VERSION, 3, 3, 0)]
    shares = {(r.dimension, r.predicted_value): (r.notes, r.mean_confidence) for r in jobs.prediction_distribution(spark, "made up").collect()}
    assert shares == {("fault", "SEAL"): (1, 0.9), ("fault", "CONTROL_SYSTEM"): (1, 0.7), ("priority", "HIGH"): (1, 0.8), ("priority", "LOW"): (1, 1.0)}
