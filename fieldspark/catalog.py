"""Declared schema of the twelve service source extracts.

Every extract arrives as text. The catalogue states, per dataset, the business
key, each field's declared type, whether it is required, its allowed values and
the dataset it references. Validation, staging, hashing and export all read
their rules from here, so the domain lives in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Declared field types.
STRING = "string"
INTEGER = "integer"
DATE = "date"
TIMESTAMP = "timestamp_utc"
MONEY = "decimal_18_2"
MEASURE = "decimal_18_6"

# Lineage columns that end every raw extract row.
SOURCE_FILE = "source_file"
SOURCE_ROW = "source_row"
LINEAGE = (SOURCE_FILE, SOURCE_ROW)

# Allowed values of the enumerated columns, as the source systems define them.
REGIONS = ("NORTH", "SOUTH", "EAST", "WEST", "CENTRAL")
ACTIVE_INACTIVE = ("ACTIVE", "INACTIVE")
INDUSTRIES = ("ENERGY", "CHEMICALS", "MANUFACTURING", "MINING", "UTILITIES")
ASSET_TYPES = ("GAS_TURBINE", "STEAM_TURBINE", "COMPRESSOR", "INDUSTRIAL_PUMP")
LEVELS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
ASSET_STATUSES = ("ACTIVE", "OUT_OF_SERVICE", "RETIRED")
CASE_TYPES = ("TECHNICAL_FAULT", "INSPECTION_REQUEST", "MAINTENANCE_REQUEST", "GENERAL_ENQUIRY")
CASE_STATUSES = ("OPEN", "ASSIGNED", "IN_PROGRESS", "WAITING_PARTS", "RESOLVED", "CLOSED", "CANCELLED")
FAULT_CATEGORIES = (
    "BEARING", "VIBRATION", "OVERHEATING", "LUBRICATION", "SEAL", "ELECTRICAL",
    "CONTROL_SYSTEM", "PRESSURE", "FLOW", "INSPECTION", "OTHER",
)
SPECIALISATIONS = ("ROTATING_EQUIPMENT", "ELECTRICAL", "CONTROLS", "INSTRUMENTATION", "GENERAL")
SKILL_LEVELS = ("JUNIOR", "INTERMEDIATE", "SENIOR", "EXPERT")
ORDER_TYPES = ("INSPECTION", "CORRECTIVE_REPAIR", "PREVENTIVE_MAINTENANCE", "EMERGENCY_REPAIR")
ORDER_STATUSES = ("PLANNED", "DISPATCHED", "IN_PROGRESS", "COMPLETED", "CANCELLED")
RESOLUTION_CODES = (
    "FIXED", "ADJUSTED", "REPLACED_COMPONENT", "NO_FAULT_FOUND", "FOLLOW_UP_REQUIRED", "NOT_COMPLETED",
)
ORDER_SOURCES = ("CRM_CASE", "PLANNED_MAINTENANCE", "MONITORING_ALERT")
PART_CATEGORIES = (
    "BEARING", "SEAL", "LUBRICATION", "ELECTRICAL", "CONTROL", "VALVE", "FILTER", "FASTENER", "OTHER",
)
PART_STATUSES = ("ACTIVE", "OBSOLETE")
COST_TYPES = ("LABOUR", "TRAVEL", "PART", "EXTERNAL_SERVICE")
ALERT_TYPES = ("VIBRATION", "TEMPERATURE", "PRESSURE", "FLOW", "LUBRICATION", "ELECTRICAL", "CONTROL_SYSTEM")
SEVERITIES = ("INFO", "WARNING", "CRITICAL")
ALERT_STATUSES = ("OPEN", "ACKNOWLEDGED", "CLEARED")
NOTE_TYPES = ("INSPECTION", "DIAGNOSIS", "REPAIR", "COMPLETION")

OPEN_CASE_STATUSES = ("OPEN", "ASSIGNED", "IN_PROGRESS", "WAITING_PARTS")
FIXING_RESOLUTION_CODES = ("FIXED", "ADJUSTED", "REPLACED_COMPONENT", "NO_FAULT_FOUND")
FOLLOW_UP_ORDER_TYPES = ("CORRECTIVE_REPAIR", "EMERGENCY_REPAIR")


@dataclass(frozen=True)
class Field:
    name: str
    type: str = STRING
    required: bool = True
    allowed: tuple[str, ...] | None = None
    references: str | None = None
    upper: bool = False

    @property
    def is_enum(self) -> bool:
        return self.allowed is not None


@dataclass(frozen=True)
class Dataset:
    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    versioned: bool = False
    extra: dict = field(default_factory=dict)

    @property
    def field_names(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields)

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(f"{self.name} has no field {name}")

    @property
    def foreign_keys(self) -> tuple[Field, ...]:
        return tuple(f for f in self.fields if f.references)


def _enum(name: str, values: tuple[str, ...], required: bool = True) -> Field:
    return Field(name, STRING, required, values, upper=True)


def _ts(name: str, required: bool = True) -> Field:
    return Field(name, TIMESTAMP, required)


def _ref(name: str, parent: str, required: bool = True) -> Field:
    return Field(name, STRING, required, references=parent)


_AUDIT = (_ts("created_at"), _ts("updated_at"))

DATASETS: tuple[Dataset, ...] = (
    Dataset("customers", ("customer_id",), (
        Field("customer_id"), Field("customer_name"), _enum("industry", INDUSTRIES),
        _enum("customer_region", REGIONS), _enum("customer_status", ACTIVE_INACTIVE), *_AUDIT,
    ), versioned=True),
    Dataset("sites", ("site_id",), (
        Field("site_id"), _ref("customer_id", "customers"), Field("site_name"),
        Field("country_code", upper=True), _enum("region", REGIONS), Field("timezone"),
        _enum("site_status", ACTIVE_INACTIVE), *_AUDIT,
    ), versioned=True),
    Dataset("assets", ("asset_id",), (
        Field("asset_id"), _ref("site_id", "sites"), Field("asset_name"), _enum("asset_type", ASSET_TYPES),
        Field("manufacturer"), Field("model"), Field("serial_number", required=False),
        Field("installation_date", DATE), _enum("criticality", LEVELS), _enum("asset_status", ASSET_STATUSES),
        *_AUDIT,
    ), versioned=True),
    Dataset("technicians", ("technician_id",), (
        Field("technician_id"), Field("technician_name"), _enum("home_region", REGIONS),
        _enum("specialisation", SPECIALISATIONS), _enum("skill_level", SKILL_LEVELS),
        _enum("technician_status", ACTIVE_INACTIVE), *_AUDIT,
    ), versioned=True),
    Dataset("parts", ("part_id",), (
        Field("part_id"), Field("part_name"), _enum("part_category", PART_CATEGORIES),
        Field("unit_cost_eur", MONEY), Field("standard_lead_time_days", INTEGER),
        _enum("part_status", PART_STATUSES), *_AUDIT,
    ), versioned=True),
    Dataset("customer_cases", ("case_id",), (
        Field("case_id"), _ref("customer_id", "customers"), _ref("site_id", "sites"),
        _ref("asset_id", "assets", required=False), _enum("case_type", CASE_TYPES), _enum("priority", LEVELS),
        _enum("fault_category", FAULT_CATEGORIES, required=False), _enum("case_status", CASE_STATUSES),
        _ts("created_at"), _ts("response_due_at"), _ts("resolution_due_at"),
        _ts("first_response_at", False), _ts("resolved_at", False), _ts("closed_at", False), _ts("updated_at"),
    ), versioned=True),
    Dataset("case_status_history", ("case_status_event_id",), (
        Field("case_status_event_id"), _ref("case_id", "customer_cases"),
        _enum("previous_status", CASE_STATUSES, required=False), _enum("new_status", CASE_STATUSES),
        _ts("changed_at"), Field("change_reason"),
    )),
    Dataset("service_orders", ("service_order_id",), (
        Field("service_order_id"), _ref("case_id", "customer_cases", required=False),
        _ref("asset_id", "assets"), _ref("lead_technician_id", "technicians"),
        _enum("order_type", ORDER_TYPES), _enum("order_status", ORDER_STATUSES),
        _ts("created_at"), _ts("scheduled_start_at"), _ts("actual_start_at", False), _ts("completed_at", False),
        _ts("downtime_start_at", False), _ts("downtime_end_at", False),
        _enum("resolution_code", RESOLUTION_CODES, required=False), _enum("created_by_source", ORDER_SOURCES),
    )),
    Dataset("service_order_parts", ("service_order_id", "line_number"), (
        _ref("service_order_id", "service_orders"), _ref("part_id", "parts"),
        Field("line_number", INTEGER), Field("quantity", INTEGER),
        _ts("requested_at"), _ts("required_at"), _ts("delivered_at", False), Field("unit_cost_eur", MONEY),
    )),
    Dataset("service_costs", ("service_cost_id",), (
        Field("service_cost_id"), _ref("service_order_id", "service_orders"), _enum("cost_type", COST_TYPES),
        Field("cost_amount_eur", MONEY), _ts("cost_recorded_at"),
    )),
    Dataset("equipment_alerts", ("alert_id",), (
        Field("alert_id"), _ref("asset_id", "assets"), _ref("related_case_id", "customer_cases", required=False),
        _enum("alert_type", ALERT_TYPES), _enum("severity", SEVERITIES), _enum("alert_status", ALERT_STATUSES),
        _ts("raised_at"), _ts("acknowledged_at", False), _ts("cleared_at", False),
        Field("measured_value", MEASURE, False), Field("threshold_value", MEASURE, False),
        Field("measurement_unit", required=False),
    )),
    Dataset("technician_notes", ("note_id",), (
        Field("note_id"), _ref("service_order_id", "service_orders"), _ref("technician_id", "technicians"),
        _enum("note_type", NOTE_TYPES), Field("note_text"), _ts("created_at"),
    )),
)

# Contracts are staged on their own: they refer to customers and sites, and nothing refers to them.
CONTRACTS = Dataset("service_contracts", ("contract_id",), (
    Field("contract_id"), _ref("customer_id", "customers"), _ref("site_id", "sites"),
    _enum("contract_type", ("BASIC", "STANDARD", "PREMIUM")), Field("start_date", DATE), Field("end_date", DATE),
    Field("response_sla_hours", INTEGER), Field("resolution_sla_hours", INTEGER),
    _enum("contract_status", ("DRAFT", "ACTIVE", "EXPIRED", "CANCELLED")), *_AUDIT,
), versioned=True)

BY_NAME: dict[str, Dataset] = {d.name: d for d in (*DATASETS, CONTRACTS)}
DATASET_NAMES: tuple[str, ...] = tuple(d.name for d in DATASETS)


def dataset(name: str) -> Dataset:
    try:
        return BY_NAME[name]
    except KeyError:
        raise KeyError(f"unknown dataset {name!r}") from None


def check_catalogue() -> None:
    """Keys are declared fields and required; references point at known datasets."""
    for ds in DATASETS:
        for k in ds.key:
            if not ds.field(k).required:
                raise ValueError(f"{ds.name}.{k} is a key but optional")
        for f in ds.foreign_keys:
            if f.references not in BY_NAME:
                raise ValueError(f"{ds.name}.{f.name} references unknown {f.references}")


check_catalogue()
