"""Source validation with the rejection cascade, for every weekly batch at once.

A batch is one extract week. Each row is checked against the catalogue (required,
allowed values, types), against its own fields (time order, bounds, status
requirements, blank text), against other rows of its batch (duplicate keys,
duplicate active serial numbers, first status event) and against its parents:
the parent rows accepted in earlier batches plus the surviving rows of its own
batch. Failing rows are removed and the batch is checked again until a round
rejects nothing new; a rejected row keeps the issues of the round it failed in.

Instead of looping over batches on the driver, all batches are validated
together: rows carry their batch date and parent visibility is a join condition.
Datasets are taken parents first. A parent's outcome is then final, including
the round in which each of its rows was removed, so a child needs checking only
in round 1 and one round after a parent copy of its own batch disappeared: one
pass per dataset gives both the accepted set and each rejection's round and
issues, exactly as loading batch after batch would. The status history, whose
first-event rule depends on its own rows, is settled by one fold over each
case's events in delivery and time order, which replays its rounds exactly.

A dataset is validated when its outcome is first asked for, after the datasets
it refers to. Each outcome is written to the shared checkpoint folder, so lineage
stays short and a lost executor costs one dataset at most.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldspark import catalog as C
from fieldspark.functions import columns as fc
from fieldspark.operators.repeats import split_repeated
from fieldspark.session import cut
from fieldspark.sources import extracts as X

STORED = "0001-01-01"  # the batch date of rows stored before: earlier than any extract
ISSUE_TYPE = "array<struct<field:string,code:string>>"

MISSING_REQUIRED_FIELD = "MISSING_REQUIRED_FIELD"
INVALID_ENUM_VALUE = "INVALID_ENUM_VALUE"
INVALID_DATA_TYPE = "INVALID_DATA_TYPE"
DUPLICATE_BUSINESS_KEY = "DUPLICATE_BUSINESS_KEY"
UNKNOWN_FOREIGN_KEY = "UNKNOWN_FOREIGN_KEY"
INVALID_TIMESTAMP_ORDER = "INVALID_TIMESTAMP_ORDER"
NEGATIVE_MONETARY_VALUE = "NEGATIVE_MONETARY_VALUE"
INVALID_NUMERIC_VALUE = "INVALID_NUMERIC_VALUE"
INCONSISTENT_RELATIONSHIP = "INCONSISTENT_RELATIONSHIP"
DUPLICATE_ACTIVE_SERIAL_NUMBER = "DUPLICATE_ACTIVE_SERIAL_NUMBER"
INVALID_STATUS_TRANSITION = "INVALID_STATUS_TRANSITION"
MALFORMED_TEXT = "MALFORMED_TEXT"
MISSING_COLUMN = "MISSING_COLUMN"
UNEXPECTED_COLUMN = "UNEXPECTED_COLUMN"
MISSING_DATASET = "MISSING_DATASET"
UNEXPECTED_ROW_COUNT = "UNEXPECTED_ROW_COUNT"

# In-row time order: (earlier field, later field, field named in the issue).
TIME_ORDER: dict[str, tuple[tuple[str, str, str], ...]] = {
    "customers": (("created_at", "updated_at", "updated_at"),),
    "sites": (("created_at", "updated_at", "updated_at"),),
    "assets": (("created_at", "updated_at", "updated_at"),),
    "technicians": (("created_at", "updated_at", "updated_at"),),
    "parts": (("created_at", "updated_at", "updated_at"),),
    "customer_cases": (
        ("created_at", "response_due_at", "response_due_at"),
        ("created_at", "resolution_due_at", "resolution_due_at"),
        ("created_at", "first_response_at", "first_response_at"),
        ("created_at", "resolved_at", "resolved_at"),
        ("resolved_at", "closed_at", "closed_at"),
        ("created_at", "updated_at", "updated_at"),
    ),
    "service_orders": (
        ("created_at", "scheduled_start_at", "scheduled_start_at"),
        ("created_at", "actual_start_at", "actual_start_at"),
        ("actual_start_at", "completed_at", "completed_at"),
        ("downtime_start_at", "downtime_end_at", "downtime_end_at"),
    ),
    "service_order_parts": (
        ("requested_at", "required_at", "required_at"),
        ("requested_at", "delivered_at", "delivered_at"),
    ),
    "equipment_alerts": (
        ("raised_at", "acknowledged_at", "acknowledged_at"),
        ("raised_at", "cleared_at", "cleared_at"),
    ),
    "service_contracts": (("created_at", "updated_at", "updated_at"),),
}

# Numeric bounds: (field, code, predicate that fails).
BOUNDS: dict[str, tuple[tuple[str, str, str], ...]] = {
    "parts": (
        ("unit_cost_eur", NEGATIVE_MONETARY_VALUE, "negative"),
        ("standard_lead_time_days", INVALID_NUMERIC_VALUE, "negative"),
    ),
    "service_order_parts": (
        ("quantity", INVALID_NUMERIC_VALUE, "not_positive"),
        ("line_number", INVALID_NUMERIC_VALUE, "not_positive"),
        ("unit_cost_eur", NEGATIVE_MONETARY_VALUE, "negative"),
    ),
    "service_costs": (("cost_amount_eur", NEGATIVE_MONETARY_VALUE, "negative"),),
    "service_contracts": (
        ("response_sla_hours", INVALID_NUMERIC_VALUE, "not_positive"),
        ("resolution_sla_hours", INVALID_NUMERIC_VALUE, "not_positive"),
    ),
}

# Fields besides references that rules about other rows read.
_RULE_FIELDS = ("created_at", "changed_at", "serial_number", "asset_status")

# Parent attributes other rules read from the visible parent row.
PARENT_ATTRIBUTES: dict[str, tuple[str, ...]] = {
    "customers": ("created_at",),
    "sites": ("customer_id",),
    "assets": ("site_id",),
    "technicians": (),
    "parts": (),
    "customer_cases": ("created_at", "asset_id"),
    "service_orders": ("created_at",),
}


def _issue(field: str, code: str, cond: Column) -> Column:
    return F.when(cond, F.struct(F.lit(field).alias("field"), F.lit(code).alias("code")))


def _issues(items: list[Column]) -> Column:
    if not items:
        return F.array().cast(ISSUE_TYPE)
    return F.array_compact(F.array(*items)).cast(ISSUE_TYPE)


def _typed(name: str) -> str:
    return f"_t_{name}"


def received_records(raw: DataFrame, name: str) -> DataFrame:
    """Distinct records with `_key_rank`, their place among the records of their batch with the same business key.

    Copies of one record (same file and row) share the key, so both the rank and collapsing the
    copies concern only rows whose key is repeated in their batch; the others are not shuffled.
    """
    key = [F.col(X.BATCH_DATE), *[fc.text(k) for k in C.dataset(name).key]]
    alone, repeated = split_repeated(raw, key)
    delivered, record = Window.partitionBy(*key).orderBy(*C.LINEAGE), F.struct(*C.LINEAGE)
    ranked = repeated.select("*", F.dense_rank().over(delivered).alias("_key_rank"),
                             F.lag(record).over(delivered).eqNullSafe(record).alias("_copy")).where(~F.col("_copy")).drop("_copy")
    return alone.withColumn("_key_rank", F.lit(1)).unionByName(ranked)


def checked_rows(received: DataFrame, name: str) -> DataFrame:
    """Received records with typed copies of their fields and their row-local issues."""
    ds = C.dataset(name)
    typed = {_typed(f.name): fc.checked_value(f.name, f.type) for f in ds.fields if f.type != C.STRING}
    df = received.withColumns(typed)

    items: list[Column] = []
    for f in ds.fields:
        v = fc.text(f.name)
        if f.required:
            items.append(_issue(f.name, MISSING_REQUIRED_FIELD, v == ""))
        if f.is_enum:
            items.append(_issue(f.name, INVALID_ENUM_VALUE, (v != "") & ~v.isin(*f.allowed)))
        if f.type != C.STRING:
            items.append(_issue(f.name, INVALID_DATA_TYPE, (v != "") & F.col(_typed(f.name)).isNull()))
    for earlier, later, field in TIME_ORDER.get(name, ()):
        items.append(_issue(field, INVALID_TIMESTAMP_ORDER, F.col(_typed(later)) < F.col(_typed(earlier))))
    for field, code, rule in BOUNDS.get(name, ()):
        v = F.col(_typed(field))
        items.append(_issue(field, code, v < 0 if rule == "negative" else v <= 0))
    if name == "assets":
        items.append(_issue(
            "installation_date", INVALID_TIMESTAMP_ORDER,
            F.col(_typed("installation_date")) > F.to_date(F.col(_typed("created_at"))),
        ))
    if name == "service_contracts":
        items.append(_issue("end_date", INVALID_TIMESTAMP_ORDER, F.col(_typed("end_date")) <= F.col(_typed("start_date"))))
    if name == "customer_cases":
        status = F.col("case_status")
        items.append(_issue("resolved_at", MISSING_REQUIRED_FIELD,
                            status.isin("RESOLVED", "CLOSED") & F.col(_typed("resolved_at")).isNull()))
        items.append(_issue("closed_at", MISSING_REQUIRED_FIELD,
                            (status == "CLOSED") & F.col(_typed("closed_at")).isNull()))
    if name == "service_orders":
        items.append(_issue(
            "completed_at", MISSING_REQUIRED_FIELD,
            (F.col("order_status") == "COMPLETED")
            & (F.col(_typed("actual_start_at")).isNull() | F.col(_typed("completed_at")).isNull()),
        ))
    if name == "technician_notes":
        items.append(_issue("note_text", MALFORMED_TEXT, fc.is_blank("note_text")))

    items.append(_issue(",".join(ds.key), DUPLICATE_BUSINESS_KEY,
                        reduce(lambda a, b: a & b, [fc.text(k) != "" for k in ds.key]) & (F.col("_key_rank") > 1)))
    return df.withColumn("_static", _issues(items)).withColumn("_bkey", X.business_identifier(name)).drop("_key_rank")


def _parent_rows(received: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """What children need of a dataset's rows, with `_rround`, the round a row was rejected in (NULL when accepted)."""
    rounds = rejected.select(*C.LINEAGE, F.col("round").alias("_rround"))
    rows = received.select(C.dataset(name).key[0], *PARENT_ATTRIBUTES[name], *C.LINEAGE, X.BATCH_DATE)
    return rows.join(rounds, list(C.LINEAGE), "left").select("*", *_typed_attributes(name))


def _typed_attributes(name: str) -> list[Column]:
    ds = C.dataset(name)
    return [fc.checked_value(a, ds.field(a).type).alias(_typed(a)) for a in PARENT_ATTRIBUTES[name] if ds.field(a).type != C.STRING]


def _parent_copies(parent_rows: DataFrame, parent: str) -> DataFrame:
    ds = C.dataset(parent)
    key = ds.key[0]
    attrs = PARENT_ATTRIBUTES[parent]
    return parent_rows.where(fc.text(key) != "").select(
        F.col(key).alias("_k"),
        F.col(X.BATCH_DATE).alias("_pb"),
        "_rround",
        F.struct(F.col(X.BATCH_DATE), F.col(C.SOURCE_FILE), F.col(C.SOURCE_ROW)).alias("_order"),
        F.struct(
            F.lit(True).alias("found"),
            *[fc.text(a).alias(a) for a in attrs],
            *[F.col(_typed(a)).alias(_typed(a)) for a in attrs if ds.field(a).type != C.STRING],
        ).alias("_attrs"),
    )


def _settled(parent_rows: DataFrame, parent: str) -> DataFrame:
    """Parents of which no copy was removed and whose attributes never changed, with the batch they came in.

    Every row of that batch or a later one sees the same parent in every round.
    """
    copies = _parent_copies(parent_rows, parent)
    return copies.groupBy("_k").agg(
        F.min("_pb").alias("_since"), F.count("_rround").alias("_removals"),
        F.min("_attrs").alias("_attrs"), F.max("_attrs").alias("_other"),
    ).where((F.col("_removals") == 0) & F.col("_attrs").eqNullSafe(F.col("_other"))).select("_k", "_since", "_attrs")


@dataclass
class Parents:
    """Every copy of a dataset's rows with the round it was removed in, and the settled ones of them."""

    copies: DataFrame
    settled: DataFrame

    @classmethod
    def of(cls, copies: DataFrame, name: str) -> "Parents":
        return cls(copies, cut(_settled(copies, name)))


def _lookup(requests: DataFrame, copies: DataFrame) -> DataFrame:
    """Per (key, child batch, round): the last delivered parent copy visible then.

    Visible are copies accepted in earlier batches and copies of the same batch
    not yet removed before that round. Requests are distinct (key, batch, round)
    triples, so a hot key costs one probe per batch and round, not one per row.
    Copies are first reduced to one per key, batch and round of removal. Both
    then stand in one timeline per key, and each request takes the last copy
    before it, so no request meets all versions of its parent.
    """
    kept = copies.join(requests.select("_k").distinct(), "_k", "left_semi").groupBy("_k", F.col("_pb").alias("_cb"), "_rround").agg(
        F.max_by("_attrs", "_order").alias("_attrs"), F.max("_order").alias("_order"))
    both = requests.withColumn("_asks", F.lit(True)).unionByName(
        kept.withColumn("_asks", F.lit(False)), allowMissingColumns=True)
    removed = F.coalesce("_k_round", "_rround", F.lit((1 << 63) - 1))  # accepted copies are never removed
    so_far = (Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy("_k", "_cb").orderBy(removed.desc(), "_asks").rowsBetween(*so_far)
    earlier = Window.partitionBy("_k").orderBy("_cb", F.desc("_asks")).rowsBetween(*so_far)
    accepted = F.when(F.col("_rround").isNull(), F.col("_order"))
    return (
        both.withColumn("_same", F.max_by("_attrs", "_order").over(same))
        .withColumn("_earlier", F.max_by("_attrs", accepted).over(earlier))
        .where("_asks")
        .select("_k", "_cb", "_k_round", F.coalesce("_same", "_earlier").alias("_parent"))
    )


def _attach_parents(df: DataFrame, name: str, parents: dict[str, Parents]) -> DataFrame:
    ds = C.dataset(name)
    for f in ds.foreign_keys:
        copies = _parent_copies(parents[f.references].copies, f.references)
        requests = (
            df.where(fc.text(f.name) != "")
            .select(F.col(f.name).alias("_k"), F.col(X.BATCH_DATE).alias("_cb"), F.col("_round").alias("_k_round"))
            .distinct()
        )
        alias = f"_p_{f.name}"
        lk = _lookup(requests, copies).select(
            F.col("_k").alias(f"{alias}_k"), F.col("_cb").alias(f"{alias}_cb"),
            F.col("_k_round").alias(f"{alias}_r"), F.col("_parent").alias(alias),
        )
        df = df.join(
            lk,
            (F.col(f.name) == F.col(f"{alias}_k"))
            & (F.col(X.BATCH_DATE) == F.col(f"{alias}_cb"))
            & (F.col("_round") == F.col(f"{alias}_r")),
            "left",
        ).drop(f"{alias}_k", f"{alias}_cb", f"{alias}_r")
    return df


def _dynamic_issues(name: str, df: DataFrame) -> Column:
    """Issues that depend on other rows: references, parent rules, serials, first event."""
    ds = C.dataset(name)
    items: list[Column] = []
    for f in ds.foreign_keys:
        items.append(_issue(f.name, UNKNOWN_FOREIGN_KEY,
                            (fc.text(f.name) != "") & F.col(f"_p_{f.name}.found").isNull()))

    def parent(fk: str, attr: str) -> Column:
        return F.col(f"_p_{fk}.{attr}")

    if name == "sites":
        items.append(_issue("created_at", INVALID_TIMESTAMP_ORDER,
                            F.col(_typed("created_at")) < parent("customer_id", _typed("created_at"))))
    elif name == "customer_cases":
        items.append(_issue("customer_id", INCONSISTENT_RELATIONSHIP,
                            parent("site_id", "found") & (parent("site_id", "customer_id") != fc.text("customer_id"))))
        items.append(_issue("asset_id", INCONSISTENT_RELATIONSHIP,
                            parent("asset_id", "found") & (parent("asset_id", "site_id") != fc.text("site_id"))))
    elif name == "service_contracts":
        items.append(_issue("customer_id", INCONSISTENT_RELATIONSHIP,
                            parent("site_id", "found") & (parent("site_id", "customer_id") != fc.text("customer_id"))))
    elif name == "case_status_history":
        items.append(_issue("changed_at", INVALID_TIMESTAMP_ORDER,
                            F.col(_typed("changed_at")) < parent("case_id", _typed("created_at"))))
    elif name == "service_orders":
        case_asset = parent("case_id", "asset_id")
        items.append(_issue("asset_id", INCONSISTENT_RELATIONSHIP, parent("case_id", "found")
                            & (case_asset != "") & (case_asset != fc.text("asset_id"))))
    elif name == "equipment_alerts":
        items.append(_issue("related_case_id", INCONSISTENT_RELATIONSHIP, parent("related_case_id", "found")
                            & (parent("related_case_id", "asset_id") != fc.text("asset_id"))))
    elif name == "technician_notes":
        items.append(_issue("created_at", INVALID_TIMESTAMP_ORDER,
                            F.col(_typed("created_at")) < parent("service_order_id", _typed("created_at"))))
    elif name == "assets":
        # Only the first round can raise it: removing rows never creates a new duplicate.
        holder = F.coalesce(
            (fc.text("serial_number") != "") & (F.col("asset_status") == "ACTIVE") & parent("site_id", "found"),
            F.lit(False),
        )
        # Rows that hold no serial get a group of their own, so they never pile into one window partition.
        group = F.when(holder, F.concat(F.lit("S:"), F.col("serial_number"))).otherwise(
            F.concat_ws(":", F.lit("R"), F.col(C.SOURCE_FILE), F.col(C.SOURCE_ROW).cast("string")))
        w = Window.partitionBy("_round", X.BATCH_DATE, group).orderBy(C.SOURCE_FILE, C.SOURCE_ROW)
        items.append(_issue("serial_number", DUPLICATE_ACTIVE_SERIAL_NUMBER,
                            (F.col("_round") == 1) & holder & (F.row_number().over(w) > 1)))
    return _issues(items)


def _failing(name: str, df: DataFrame) -> DataFrame:
    """Rows of `df` (one per record and round) failing at their round, with those issues."""
    issues = F.array_union(F.when(F.col("_round") == 1, F.col("_static")).otherwise(
        F.array().cast(ISSUE_TYPE)), _dynamic_issues(name, df))
    return _rejections(name, df.withColumn("_issues", issues)).where(F.size("issues") > 0)


def _rejections(name: str, failed: DataFrame) -> DataFrame:
    return failed.select(
        F.lit(name).alias("dataset"), X.BATCH_DATE, C.SOURCE_FILE, C.SOURCE_ROW,
        F.col("_bkey").alias("business_key"), F.col("_round").cast("bigint").alias("round"),
        F.array_sort("_issues").alias("issues"),
    )


def _first_failure(failing: DataFrame) -> DataFrame:
    """Each record's earliest failing round and the issues it got then."""
    w = Window.partitionBy(C.SOURCE_FILE, C.SOURCE_ROW).orderBy("round")
    return failing.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def _change_rounds(rows: DataFrame, name: str, parents: dict[str, Parents]) -> DataFrame:
    """Rows expanded to every round at which their visible parents can change.

    A row is checked in round 1 and again one round after a parent copy of its
    own batch was removed; nothing it depends on changes at other rounds.
    """
    ds = C.dataset(name)
    later = []
    for f in ds.foreign_keys:
        removed = (
            parents[f.references].copies.where(F.col("_rround").isNotNull())
            .select(F.col(C.dataset(f.references).key[0]).alias("_k"), F.col(X.BATCH_DATE).alias("_cb"),
                    (F.col("_rround") + 1).cast("bigint").alias("_round"))
            .distinct()
        )
        later.append(
            rows.join(removed, (F.col(f.name) == F.col("_k")) & (F.col(X.BATCH_DATE) == F.col("_cb")))
            .drop("_k", "_cb")
        )
    first = rows.withColumn("_round", F.lit(1).cast("bigint"))
    if not later:
        return first
    return first.unionByName(
        reduce(DataFrame.unionByName, later).dropDuplicates([C.SOURCE_FILE, C.SOURCE_ROW, "_round"]))


def _rule_columns(name: str) -> list[str]:
    """What rules about other rows read of a checked row, and what its rejection reports."""
    read = [f for f in C.dataset(name).fields if f.references or f.name in _RULE_FIELDS]
    return [*[f.name if f.type == C.STRING else _typed(f.name) for f in read], *C.LINEAGE, X.BATCH_DATE, "_static", "_bkey"]


def _doubtful(rows: DataFrame, name: str, parents: dict[str, Parents]) -> DataFrame:
    """Rows that may fail in some round: all but those without an issue whose parents are all settled.

    `_open` marks those with a parent that is not settled. The others see the same parents in every
    round, so they fail in the first one, with the issues in `_issues`.
    """
    df = rows.withColumn("_round", F.lit(1).cast("bigint"))
    unsettled = F.lit(False)
    for f in C.dataset(name).foreign_keys:
        settled = parents[f.references].settled.select(
            F.col("_k").alias("_sk"), "_since", F.col("_attrs").alias(f"_p_{f.name}"))
        df = df.join(settled, (F.col(f.name) == F.col("_sk")) & (F.col(X.BATCH_DATE) >= F.col("_since")), "left") \
            .drop("_sk", "_since")
        unsettled = unsettled | ((fc.text(f.name) != "") & F.col(f"_p_{f.name}").isNull())
    issues = F.array_union("_static", _dynamic_issues(name, df))
    return df.select(*_rule_columns(name), "_round", issues.alias("_issues"), unsettled.alias("_open")).where(F.size("_issues") > 0)


def _validate_table(rows: DataFrame, name: str, parents: dict[str, Parents]) -> DataFrame:
    if not parents:
        return _failing(name, rows.withColumn("_round", F.lit(1)))
    if name == "assets":  # a serial number's holder is found among all assets of a batch
        return _failures_by_round(cut(rows.select(*_rule_columns(name))), name, parents)
    doubtful = cut(_doubtful(rows, name, parents))
    return _rejections(name, doubtful.where(~F.col("_open"))).unionByName(
        _failures_by_round(doubtful.where("_open").select(*_rule_columns(name)), name, parents))


def _failures_by_round(rows: DataFrame, name: str, parents: dict[str, Parents]) -> DataFrame:
    """Rejections among rows whose parents may differ from round to round."""
    # Written, so that its true size is known and few rows are not taken for many when they meet their parents.
    expanded = cut(_change_rounds(rows, name, parents))
    return _first_failure(_failing(name, _attach_parents(expanded, name, parents)))


_SCAN_OUT = "array<struct<source_file:string,source_row:bigint,round:bigint,first_event_issue:boolean>>"


def _first_event_fold(events: Column) -> Column:
    """Rejection rounds of one case's status events under the first-event rule.

    `events` is the case's events sorted by batch, `changed_at` text, file and
    row. Batches are taken in order. Within a batch an event is the case's
    first while every event before it in the batch has been removed and no
    accepted event of an earlier batch sorts at or before it. A first event
    that does not open the case (no previous status, new status OPEN) fails in
    the round it becomes first, unless its other issues (`other_round`)
    removed it earlier. The fold carries: the smallest `changed_at` accepted in
    finished batches, the current batch, the latest removal round in it,
    whether an accepted event already closed the chain, the smallest accepted
    `changed_at` of the current batch, and the rejected events so far.
    """
    init = F.struct(
        F.lit(None).cast("string").alias("acc_min"),
        F.lit(None).cast("date").alias("batch"),
        F.lit(0).cast("bigint").alias("removed_max"),
        F.lit(True).alias("chain_open"),
        F.lit(None).cast("string").alias("batch_acc_min"),
        F.array().cast(_SCAN_OUT).alias("out"),
    )

    def step(st, e):
        new_batch = st["batch"].isNull() | (st["batch"] != e["batch_date"])
        acc_min = F.when(new_batch, F.least(st["acc_min"], st["batch_acc_min"])).otherwise(st["acc_min"])
        removed = F.when(new_batch, F.lit(0).cast("bigint")).otherwise(st["removed_max"])
        chain = F.when(new_batch, F.lit(True)).otherwise(st["chain_open"])
        batch_acc = F.when(new_batch, F.lit(None).cast("string")).otherwise(st["batch_acc_min"])
        can_first = chain & (acc_min.isNull() | (e["changed_text"] < acc_min))
        becomes = removed + 1
        first_issue = can_first & e["bad_first"] & (e["other_round"].isNull() | (e["other_round"] >= becomes))
        final = F.when(first_issue, becomes).otherwise(e["other_round"])
        rejected = F.struct(e["source_file"].alias("source_file"), e["source_row"].alias("source_row"),
                            final.alias("round"), first_issue.alias("first_event_issue"))
        return F.struct(
            acc_min.alias("acc_min"),
            e["batch_date"].alias("batch"),
            F.when(can_first & final.isNotNull(), F.greatest(removed, final)).otherwise(removed).alias("removed_max"),
            F.when(can_first & final.isNull(), F.lit(False)).otherwise(chain).alias("chain_open"),
            F.when(final.isNull(), F.least(batch_acc, e["changed_text"])).otherwise(batch_acc).alias("batch_acc_min"),
            F.when(final.isNotNull(), F.array_append(st["out"], rejected)).otherwise(st["out"]).alias("out"),
        )

    return F.aggregate(events, init, step)["out"]


def _history_rejections(rows: DataFrame, parents: dict[str, Parents], first_events: DataFrame | None) -> DataFrame:
    """Rejected status events: their own and parent issues plus the first-event rule.

    The rule peels a case's events one per round, so instead of looping rounds
    on the driver each case's events are folded once, in the JVM, grouped by case.
    A case's first stored event counts as an accepted event of a batch before all others.
    """
    name = "case_status_history"
    other = cut(_validate_table(rows, name, parents))
    scan_in = rows.join(
        other.select(C.SOURCE_FILE, C.SOURCE_ROW, F.col("round").alias("other_round")), list(C.LINEAGE), "left"
    ).select(
        fc.text("case_id").alias("case_id"), X.BATCH_DATE, C.SOURCE_FILE, C.SOURCE_ROW,
        fc.text("changed_at").alias("changed_text"), "other_round",
        ((fc.text("previous_status") != "") | (fc.text("new_status") != "OPEN")).alias("bad_first"),
    )
    if first_events is not None:
        cases = scan_in.select("case_id").distinct()
        scan_in = scan_in.unionByName(first_events.join(cases, "case_id", "left_semi").select(
            "case_id", F.col("changed_at").alias("changed_text"), F.lit(STORED).cast("date").alias(X.BATCH_DATE),
            F.lit(False).alias("bad_first")), allowMissingColumns=True)
    # A case none of whose events failed and whose earliest event opens it, in the first batch, breaks no rule.
    doubtful = scan_in.groupBy("case_id").agg(
        F.min(F.struct("changed_text", X.BATCH_DATE, (~F.col("bad_first")).alias("opens"))).alias("_first"),
        F.min(F.struct(X.BATCH_DATE)).alias("_since"), F.count("other_round").alias("_failed"),
    ).where((F.col("_failed") > 0) | ~F.col("_first.opens") | ~F.col(f"_first.{X.BATCH_DATE}").eqNullSafe(F.col(f"_since.{X.BATCH_DATE}")))
    scan_in = scan_in.join(doubtful.select("case_id"), "case_id", "left_semi")
    events = F.array_sort(F.collect_list(F.struct(
        X.BATCH_DATE, "changed_text", C.SOURCE_FILE, C.SOURCE_ROW, "other_round", "bad_first")))
    scanned = cut(scan_in.groupBy("case_id").agg(_first_event_fold(events).alias("_r")).select(
        F.explode("_r").alias("_r")).select("_r.*"))
    first_issue = F.array(F.struct(F.lit("new_status").alias("field"),
                                   F.lit(INVALID_STATUS_TRANSITION).alias("code"))).cast(ISSUE_TYPE)
    joined = scanned.join(
        other.select(C.SOURCE_FILE, C.SOURCE_ROW, F.col("round").alias("_or"), F.col("issues").alias("_oi")),
        list(C.LINEAGE), "left",
    ).join(rows.select(C.SOURCE_FILE, C.SOURCE_ROW, X.BATCH_DATE, "_bkey"), list(C.LINEAGE))
    own = F.when(F.col("_or") == F.col("round"), F.col("_oi")).otherwise(F.array().cast(ISSUE_TYPE))
    issues = F.when(F.col("first_event_issue"), F.array_union(own, first_issue)).otherwise(own)
    return joined.select(
        F.lit(name).alias("dataset"), X.BATCH_DATE, C.SOURCE_FILE, C.SOURCE_ROW,
        F.col("_bkey").alias("business_key"), F.col("round").cast("bigint").alias("round"),
        F.array_sort(issues).alias("issues"),
    )


def known_parents(latest: DataFrame, name: str) -> DataFrame:
    """Stored rows of a dataset, one per key, in the form in which `validate` takes them as parents."""
    return latest.withColumns({X.BATCH_DATE: F.lit(STORED).cast("date"), "_rround": F.lit(None).cast("bigint")}).select(
        "*", *_typed_attributes(name))


class ValidationResult:
    """Outcome of validating every batch of the given datasets with the rejection cascade.

    Each dataset is validated once, when it is first asked for, and before it the datasets that it refers to. Others
    are not read. `stored` holds parents accepted before (`known_parents`), which every batch sees whatever its date,
    and `first_events` the earliest stored `changed_at` of each `case_id`.
    """

    def __init__(self, raw: dict[str, DataFrame], stored: dict[str, DataFrame] | None = None,
                 first_events: DataFrame | None = None):
        self._raw = {name: raw[name] for name in C.BY_NAME if name in raw}
        self._stored = stored or {}
        self._first_events = first_events
        self._received: dict[str, DataFrame] = {}
        self._rejections: dict[str, DataFrame] = {}
        self._parents: dict[str, Parents] = {}

    def received(self, name: str) -> DataFrame:
        """The distinct records of one dataset."""
        if name not in self._received:
            self._received[name] = cut(received_records(self._raw[name], name))
        return self._received[name]

    def rejections(self, name: str) -> DataFrame:
        """One row per rejected record of one dataset with its round and issues."""
        if name not in self._rejections:
            rows = checked_rows(self.received(name), name)
            parents = {f.references: self.parents(f.references) for f in C.dataset(name).foreign_keys}
            self._rejections[name] = cut(
                _history_rejections(rows, parents, self._first_events) if name == "case_status_history"
                else _validate_table(rows, name, parents))
        return self._rejections[name]

    def parents(self, name: str) -> Parents:
        """One dataset's rows, old and new, as those that refer to them see them."""
        if name not in self._parents:
            copies = [self._stored[name]] if name in self._stored else []
            if name in self._raw:
                copies.append(cut(_parent_rows(self.received(name), self.rejections(name), name)))
            self._parents[name] = Parents.of(reduce(DataFrame.unionByName, copies), name)
        return self._parents[name]

    @property
    def rows(self) -> dict[str, DataFrame]:
        """The distinct records of every dataset."""
        return {name: self.received(name) for name in self._raw}

    @cached_property
    def rejected(self) -> DataFrame:
        """One row per rejected record of any dataset with its round and issues."""
        return cut(reduce(DataFrame.unionByName, [self.rejections(name) for name in self._raw]))

    def issues(self) -> DataFrame:
        """One row per issue of each rejected record."""
        return self.rejected.select(
            "dataset", X.BATCH_DATE, C.SOURCE_FILE, C.SOURCE_ROW, "business_key",
            F.explode("issues").alias("issue"),
        ).select(
            "dataset", X.BATCH_DATE, C.SOURCE_FILE, C.SOURCE_ROW,
            F.col("issue.field").alias("field"), F.col("issue.code").alias("code"), "business_key",
        )

    def accepted(self, name: str) -> DataFrame:
        """Accepted records of one dataset: business fields as received, lineage and batch."""
        return self.received(name).join(self.rejections(name).select(*C.LINEAGE), list(C.LINEAGE), "left_anti").select(
            *C.dataset(name).field_names, *C.LINEAGE, X.BATCH_DATE)


def validate(spark: SparkSession, raw: dict[str, DataFrame], stored: dict[str, DataFrame] | None = None,
             first_events: DataFrame | None = None) -> ValidationResult:
    """Validate all the given datasets now; see `ValidationResult`."""
    result = ValidationResult(raw, stored, first_events)
    for name in raw:
        result.rejections(name)
    return result


def accepted_children(parents: dict[str, Parents], raw: DataFrame, name: str) -> DataFrame:
    """Records of a further dataset that pass its rules against the given parents."""
    received = cut(received_records(raw, name))
    return received.join(_validate_table(checked_rows(received, name), name, parents), list(C.LINEAGE), "left_anti")


def read_and_validate(spark: SparkSession, source_dir: str) -> ValidationResult:
    raw = {name: X.read_extract(spark, source_dir, name) for name in C.DATASET_NAMES}
    return validate(spark, raw)


def dataset_issues(spark: SparkSession, tables: dict[str, DataFrame | None],
                   expected_counts: dict[str, int] | None = None) -> DataFrame:
    """Dataset-level issues, reported at row number 0: a missing dataset, a row count other than
    expected, and missing or unexpected columns. Any of them stops a load before rows are checked."""
    rows = []
    for name in C.DATASET_NAMES:
        df = tables.get(name)
        if df is None:
            rows.append((name, "", MISSING_DATASET))
            continue
        expected = list(C.dataset(name).field_names) + list(C.LINEAGE)
        rows += [(name, c, MISSING_COLUMN) for c in expected if c not in df.columns]
        rows += [(name, c, UNEXPECTED_COLUMN) for c in sorted(set(df.columns) - set(expected) - {X.BATCH_DATE})]
    issues = spark.createDataFrame(rows, "dataset string, field string, code string")
    if expected_counts:
        present = [n for n in expected_counts if tables.get(n) is not None]
        counts = reduce(DataFrame.unionByName, [
            tables[n].agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("dataset"), "n") for n in present
        ]) if present else None
        if counts is not None:
            exp = spark.createDataFrame(list(expected_counts.items()), "dataset string, expected long")
            wrong = counts.join(exp, "dataset").where(F.col("n") != F.col("expected")).select(
                "dataset", F.lit("").alias("field"), F.lit(UNEXPECTED_ROW_COUNT).alias("code"))
            issues = issues.unionByName(wrong)
    return issues.select("dataset", F.lit(0).cast("bigint").alias("row_number"), "field", "code")
