"""The note enrichment job of one warehouse: evaluate on a grouped holdout, refit, score and publish."""

from __future__ import annotations

import datetime as dt
import os
import time
from functools import cached_property, reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldspark import catalog as C
from fieldspark.plans import enrichment as N
from fieldspark.session import cut

FAULTS = sorted(C.FAULT_CATEGORIES)
PRIORITY_CLASSES = list(N.PRIORITIES)

# Measures of the release report, by the column that holds them, and the least value that a release needs.
REPORTED = {
    "fault_macro_f1": "fault_macro_f1", "fault_accuracy": "fault_accuracy", "priority_macro_f1": "priority_macro_f1",
    "priority_accuracy": "priority_accuracy", "component_accuracy": "component_accuracy",
    "recommended_team_accuracy": "team_accuracy", "structured_output_validity_rate": "validity_rate",
    "failure_rate": "failure_rate",
}
RELEASE_GATES = {"fault_macro_f1": 0.85, "priority_macro_f1": 0.8, "component_accuracy": 0.85,
                 "structured_output_validity_rate": 1.0}


class NoteEnrichment:
    def __init__(self, w, model_dir: str, max_iter: int = 2000):
        self.w = w
        self.max_iter = max_iter
        self.spark = w.spark
        self.model_dir = model_dir

    @cached_property
    def scored_at(self):
        """One shared scoring time for a whole run, to the second."""
        now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
        return F.lit(now).cast("timestamp")

    @cached_property
    def labeled(self) -> DataFrame:
        w = self.w
        return cut(N.labeled_notes(w.staged("technician_notes"), w.staged("service_orders"), w.staged("assets"),
                                   w.staged("customer_cases")))

    @cached_property
    def errors(self) -> DataFrame:
        w = self.w
        return N.labeling_errors(w.staged("technician_notes"), w.staged("service_orders"), w.staged("assets"),
                                 w.staged("customer_cases"))

    @cached_property
    def texts(self) -> DataFrame:
        return cut(N.note_feature_text(self.labeled))

    @cached_property
    def split(self) -> DataFrame:
        return cut(N.grouped_holdout_split(self.labeled))

    def _side(self, side: str) -> DataFrame:
        return self.split.where(F.col("split") == side).select("note_id")

    def _features(self, fit_on: DataFrame) -> DataFrame:
        """Vocabulary and idf fitted on the feature text of the given notes only."""
        train_terms = N.note_terms(self.texts.join(fit_on, "note_id"))
        return cut(N.fit_vocabulary(train_terms, fit_on.count()))

    def _weights(self, vocab: DataFrame, notes: DataFrame, text_col: str = "feature_text") -> DataFrame:
        texts = self.texts.join(notes, "note_id").select("note_id", F.col(text_col).alias("feature_text"))
        return N.tfidf_weights(N.note_terms(texts), vocab)

    def _train(self, folder: str, vocab: DataFrame, notes: DataFrame):
        """Fit both classifiers on the given notes and save them with their vocabulary. What is returned was
        read back, so the models that are evaluated and used are the saved ones."""
        path = os.path.join(self.model_dir, folder)
        vocab.write.mode("overwrite").parquet(os.path.join(path, "vocabulary"))
        vocab = self.spark.read.parquet(os.path.join(path, "vocabulary"))
        known = notes.join(self.labeled, "note_id")
        vectors = cut(N.feature_vectors(known, self._weights(vocab, notes), max(vocab.count(), 1)))
        models = {}
        for kind, order in (("fault", FAULTS), ("priority", PRIORITY_CLASSES)):
            seen = {r[0] for r in vectors.select(f"{kind}_label").distinct().collect()}
            classes, saved = [c for c in order if c in seen], os.path.join(path, kind)
            N.fit_classifier(vectors, f"{kind}_label", classes, self.max_iter).write().overwrite().save(saved)
            models[kind] = LogisticRegressionModel.load(saved), classes
        return vocab, models

    def _score(self, trained, notes: DataFrame, text_col: str = "feature_text") -> DataFrame:
        """Predictions from the text of the given notes."""
        vocab, models = trained
        return N.predict(models, notes, self._weights(vocab, notes, text_col))

    @cached_property
    def train_vocab(self) -> DataFrame:
        return self._features(self._side("train"))

    @cached_property
    def tfidf_train(self) -> DataFrame:
        texts = self.texts.join(self._side("train"), "note_id")
        return N.tfidf_weights(N.note_terms(texts), self.train_vocab).select("note_id", "term", "weight")

    @cached_property
    def evaluation(self) -> DataFrame:
        """Quality on the plain and the label-masked holdout, with the release gates."""
        rows = []
        for holdout, col in (("plain", "feature_text"), ("masked", "masked_text")):
            scored = cut(self._score(self.holdout_models, self._side("test"), col).join(self.labeled, "note_id"))
            for label, actual, predicted, gate in (("fault", "fault_label", "predicted_fault", 0.85),
                                                   ("priority", "priority_label", "predicted_priority", 0.80)):
                q = N.classification_quality(scored, actual, predicted)
                rows.append(q.select(F.lit(label).alias("label"), F.lit(holdout).alias("holdout"), "rows",
                                     "accuracy", "macro_f1",
                                     F.when(F.lit(holdout) == "plain", F.col("macro_f1") >= gate)
                                     .alias("gate_passed")))
        return cut(reduce(DataFrame.unionByName, rows))

    @cached_property
    def holdout_models(self):
        return self._train("evaluated", self.train_vocab, self._side("train"))

    @cached_property
    def holdout(self) -> dict[str, tuple[DataFrame, float]]:
        """Predictions with their true labels, and milliseconds per note from text to output, for the plain
        and the masked text of the holdout."""
        trained, notes = self.holdout_models, self._side("test")
        labels = self.labeled.select("note_id", "fault_label", "priority_label")
        count, found = notes.count(), {}
        for text in ("feature_text", "masked_text"):
            began = time.perf_counter()
            output = cut(self._output(self._score(trained, notes, text)))
            found[text] = output.join(labels, "note_id"), (time.perf_counter() - began) * 1000 / count
        return found

    def _output(self, scored: DataFrame) -> DataFrame:
        scored = scored.join(self.labeled.select("note_id", "note_type"), "note_id")
        return N.validate_predictions(N.structured_enrichment(scored, self.scored_at))

    def metrics(self) -> DataFrame:
        """Quality and mean latency on the plain holdout, in one row."""
        predictions, latency = self.holdout["feature_text"]
        return N.enrichment_quality(predictions).withColumn("mean_latency_ms", F.lit(latency))

    @cached_property
    def evaluation_report(self) -> DataFrame:
        """One row per measure with its plain and masked value and, where a release needs one, its gate."""
        sides = F.struct(F.max((F.col("split") == "train").cast("int")).alias("train"),
                         F.max((F.col("split") == "test").cast("int")).alias("test"))
        orders = self.split.groupBy("service_order_id").agg(sides.alias("s")).agg(
            F.sum("s.train").alias("train_service_orders"), F.sum("s.test").alias("test_service_orders"),
            F.sum(F.col("s.train") * F.col("s.test")).alias("service_order_overlap"))
        notes = self.split.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                               F.count_if(F.col("split") == "test").alias("test_rows"))
        sizes = {**notes.first().asDict(), **orders.first().asDict()}
        rows = [(name, float(value), float(value)) for name, value in sizes.items()]
        plain, masked = (N.enrichment_quality(self.holdout[t][0]).first() for t in ("feature_text", "masked_text"))
        rows += [(name, plain[column], masked[column]) for name, column in REPORTED.items()]
        rows.append(("mean_latency_ms", self.holdout["feature_text"][1], self.holdout["masked_text"][1]))
        report = self.spark.createDataFrame([(*r, RELEASE_GATES.get(r[0])) for r in rows],
                                            "metric string, standard_value double, masked_value double, minimum double")
        path = os.path.join(self.model_dir, "evaluation_report")
        report.withColumn("passed", F.col("standard_value") >= F.col("minimum")).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def score_new(self, trained_until: str) -> DataFrame:
        """Train on the notes created before a time, save the models, and score all later notes with the
        saved models. Later notes have no part in the vocabulary, its weights or the models."""
        created = self.w.staged("technician_notes").select("note_id", (
            F.col("created_at") < F.lit(trained_until).cast("timestamp")).alias("known"))
        notes = self.labeled.select("note_id").join(created, "note_id")
        known = cut(notes.where("known").select("note_id"))
        later = notes.where("not coalesce(known, false)").select("note_id")
        return cut(self._output(self._score(self._train("new_notes", self._features(known), known), later)))

    @cached_property
    def full_models(self):
        """Refit on every note; scoring uses the saved models."""
        everyone = self.labeled.select("note_id")
        return self._train("published", self._features(everyone), everyone)

    def score(self) -> DataFrame:
        """Predictions of the fitted models for every labelled note, from its text (not materialized)."""
        return self._score(self.full_models, self.labeled.select("note_id"))

    @cached_property
    def scores(self) -> DataFrame:
        return cut(self.score())

    @cached_property
    def predictions(self) -> DataFrame:
        scored = self.scores.join(self.labeled.select("note_id", "note_type"), "note_id")
        return cut(N.validate_predictions(N.structured_enrichment(scored, self.scored_at)))
