"""The service warehouse of one source folder: load, stage, model and report.

`ServiceWarehouse` wires the stages together lazily. Each stage is computed
once per session and source folder, and loading and staging only for the datasets
that a report reads and those they refer to. Stages that feed several later ones
are checkpointed to the session's shared checkpoint folder, which both cuts their
lineage and lets a job survive the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldspark import catalog as C
from fieldspark.functions import columns as fc
from fieldspark.plans import history as H
from fieldspark.plans import loading as L
from fieldspark.plans import marts as M
from fieldspark.plans import metrics as K
from fieldspark.plans import star as S
from fieldspark.plans.staging import stage
from fieldspark.plans.validation import ValidationResult, accepted_children
from fieldspark.session import cut, prepare
from fieldspark.sources import extracts as X

REPORTING_AS_OF = "2026-08-04T12:00:00Z"

_OPEN: dict[tuple, "ServiceWarehouse"] = {}


def _state(spark: SparkSession, source_dir: str) -> int:
    """Changes when files are added to the folder or its tables, or replaced."""
    path = spark._jvm.org.apache.hadoop.fs.Path(source_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for entry in fs.listStatus(path):
        found.append((entry.getPath().getName(), entry.getModificationTime(), entry.getLen()))
        if entry.isDirectory():
            found += [(f.getPath().getName(), f.getModificationTime(), f.getLen()) for f in fs.listStatus(entry.getPath())]
    return hash(tuple(sorted(found)))


def warehouse(spark: SparkSession, source_dir: str, as_of: str = REPORTING_AS_OF,
              source_format: str = "parquet") -> "ServiceWarehouse":
    """The warehouse of a source folder as it is now, shared by every job of this session."""
    key = (spark.sparkContext.applicationId, source_dir, _state(spark, source_dir), as_of, source_format)
    if key not in _OPEN:
        _OPEN[key] = ServiceWarehouse(spark, source_dir, as_of, source_format)
    return _OPEN[key]


class _PerDataset(dict[str, DataFrame]):
    """One frame for each dataset, made when it is first asked for."""

    def __init__(self, make: Callable[[str], DataFrame]):
        super().__init__()
        self.make = make

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self.make(name)
        return self[name]


class ServiceWarehouse:
    def __init__(self, spark: SparkSession, source_dir: str, as_of: str = REPORTING_AS_OF,
                 source_format: str = "parquet"):
        self.spark = prepare(spark)
        self.source_dir = source_dir
        self.as_of_text = as_of
        self.source_format = source_format

    @property
    def as_of(self) -> Column:
        return fc.as_of_literal(self.as_of_text)

    # -- sources and loading -------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return X.read_table(self.spark, self.source_dir, name, self.source_format)

    def extract(self, name: str) -> DataFrame:
        return X.read_extract(self.spark, self.source_dir, name, self.source_format)

    @cached_property
    def validation(self) -> ValidationResult:
        return ValidationResult({n: self.extract(n) for n in C.DATASET_NAMES})

    @cached_property
    def _stored(self) -> dict[str, DataFrame]:
        # A record's hash takes more room than the record and follows from it, so it is not kept.
        return _PerDataset(lambda n: cut(L.stored_versions(self.validation.accepted(n), n).drop(L.RECORD_HASH)))

    def stored(self, name: str) -> DataFrame:
        return self._stored[name].select(X.record_hash(name).alias(L.RECORD_HASH), "*")

    @cached_property
    def load_audit(self) -> DataFrame:
        return cut(L.dataset_load_audit(self.validation, self._stored))

    # -- staging and history -------------------------------------------------
    @cached_property
    def _staged(self) -> dict[str, DataFrame]:
        return _PerDataset(lambda n: cut(stage(self.stored(n), n)))

    def staged(self, name: str) -> DataFrame:
        return self._staged[name]

    @cached_property
    def asset_history(self) -> DataFrame:
        return cut(H.asset_history(self.stored("assets")))

    @cached_property
    def contracts(self) -> DataFrame:
        """Latest accepted version of each service contract."""
        name = C.CONTRACTS.name
        parents = {f.references: self.validation.parents(f.references) for f in C.CONTRACTS.foreign_keys}
        return cut(stage(accepted_children(parents, self.extract(name), name), name))

    # -- dimensions ----------------------------------------------------------
    @cached_property
    def dim_customer(self) -> DataFrame:
        return S.dim_customer(self.staged("customers"))

    @cached_property
    def dim_site(self) -> DataFrame:
        return cut(S.dim_site(self.staged("sites"), self.dim_customer))

    @cached_property
    def dim_asset(self) -> DataFrame:
        return cut(S.dim_asset(self.asset_history, self.dim_site))

    @cached_property
    def dim_service_contract(self) -> DataFrame:
        return S.dim_service_contract(self.contracts, self.dim_customer, self.dim_site)

    @cached_property
    def dim_technician(self) -> DataFrame:
        return S.dim_technician(self.staged("technicians"))

    @cached_property
    def dim_part(self) -> DataFrame:
        return S.dim_part(self.staged("parts"))

    # -- facts ---------------------------------------------------------------
    @cached_property
    def fact_service_case_full(self) -> DataFrame:
        return cut(S.fact_service_case(self.staged("customer_cases"), self.dim_customer, self.dim_site, self.as_of))

    @property
    def fact_service_case(self) -> DataFrame:
        return self.fact_service_case_full.select(*S.FACT_SERVICE_CASE_COLUMNS)

    @cached_property
    def fact_service_order_full(self) -> DataFrame:
        return cut(S.fact_service_order(self.staged("service_orders"), self.dim_asset, self.dim_technician))

    @property
    def fact_service_order(self) -> DataFrame:
        return self.fact_service_order_full.select(*S.FACT_SERVICE_ORDER_COLUMNS)

    @cached_property
    def fact_service_order_part_full(self) -> DataFrame:
        return cut(S.fact_service_order_part(self.staged("service_order_parts"), self.fact_service_order_full,
                                             self.dim_part, self.as_of))

    @property
    def fact_service_order_part(self) -> DataFrame:
        return self.fact_service_order_part_full.select(*S.FACT_SERVICE_ORDER_PART_COLUMNS)

    @cached_property
    def fact_service_cost(self) -> DataFrame:
        return cut(S.fact_service_cost(self.staged("service_costs"), self.fact_service_order_full))

    @cached_property
    def fact_equipment_alert_full(self) -> DataFrame:
        return cut(S.fact_equipment_alert(self.staged("equipment_alerts"), self.dim_asset))

    @property
    def fact_equipment_alert(self) -> DataFrame:
        return self.fact_equipment_alert_full.select(*S.FACT_EQUIPMENT_ALERT_COLUMNS)

    @cached_property
    def fact_technician_note(self) -> DataFrame:
        return S.fact_technician_note(self.staged("technician_notes"), self.fact_service_order_full,
                                      self.dim_technician)

    # -- metrics and marts ---------------------------------------------------
    @cached_property
    def first_time_fix(self) -> DataFrame:
        return cut(K.first_time_fix(self.fact_service_case_full, self.staged("service_orders"), self.as_of))

    @cached_property
    def repeat_failure(self) -> DataFrame:
        return cut(K.repeat_failure(self.fact_service_case_full, self.as_of))

    @cached_property
    def downtime_islands(self) -> DataFrame:
        return cut(K.merge_downtime_intervals(self.staged("service_orders"), self.as_of))

    @cached_property
    def asset_downtime(self) -> DataFrame:
        return K.asset_downtime(self.downtime_islands)

    @cached_property
    def order_costs(self) -> DataFrame:
        return cut(M.order_costs(self.fact_service_cost))

    @cached_property
    def case_service_summary(self) -> DataFrame:
        return M.case_service_summary(self.fact_service_order_full, self.order_costs)

    @cached_property
    def mart_service_operations(self) -> DataFrame:
        return cut(M.mart_service_operations(self.fact_service_case_full, self.dim_site, self.case_service_summary))

    @cached_property
    def mart_asset_reliability(self) -> DataFrame:
        return cut(M.mart_asset_reliability(
            self.dim_asset, self.dim_site, self.dim_customer, self.fact_service_case_full,
            self.fact_service_order_full, self.fact_equipment_alert_full, self.order_costs,
        ))

    @cached_property
    def mart_customer_performance(self) -> DataFrame:
        return M.mart_customer_performance(self.dim_customer, self.dim_asset, self.fact_service_case_full,
                                           self.mart_asset_reliability)

    @cached_property
    def mart_kpi_summary(self) -> DataFrame:
        return cut(M.mart_kpi_summary(
            self.as_of, self.fact_service_case_full, self.first_time_fix, self.repeat_failure, self.asset_downtime,
            self.fact_service_order_part_full, self.fact_service_cost, self.fact_equipment_alert_full,
        ))

    @cached_property
    def kpi_populations(self) -> DataFrame:
        return M.kpi_populations(self.first_time_fix, self.repeat_failure, self.asset_downtime)
