"""Opt-in rules: validation, application per agency and the derived state.

Agencies submit add/delete rules for vendors, scoped to a region, a country
or one agency (``**`` is the wildcard). Rules are validated per file (any
error rejects the whole file), checked against the masters, expanded to one
applied rule per agency, and folded into state: the action of the last
applied rule per (agency, vendor type, vendor). All checks are built-in
expressions that emit arrays of error structs, exploded into error rows; no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.dml import latest_per_key
from tarmac.session import cut_lineage
from tarmac.sources.optin_text import FIELD_NAMES, MEMBER, file_name, non_empty_lines, numbered_rows

# Expected header of a rule file, in order.
HEADER = ["REGION_CODE", "COUNTRY_CODE", "AGENCY_CODE", "VENDOR_TYPE", "VENDOR_CODE", "ACTION_CODE"]
# Vendor types a rule may name.
VENDOR_TYPES = ["AIR", "HTL", "CAR", "RAL", "CRU"]
VENDOR_LIMIT = 200
# Member names: <4 letters or digits>_<yyyyMMdd-shaped date>[_GDS|_NN].csv
MEMBER_NAME = r"^[A-Za-z0-9]{4}_2[0-9]{3}[01][0-9][0-3][0-9](_GDS|_[0-9]{2})?\.csv$"
# Field rules after trimming: (valid lengths, pattern); '**' is a wildcard where allowed.
FIELD_RULES = [
    ((3,), r"^[A-Za-z]{3}$"),
    ((2,), r"^(\*\*|[A-Za-z]{2})$"),
    ((4,), r"^(\*\*|[A-Za-z0-9]{4})$"),
    ((3,), r"^[A-Za-z]{3}$"),
    ((2,), r"^[A-Za-z0-9]{2}$"),
    ((1,), r"^[AaDd]$"),
]

# What each field should hold, in the order of the header.
FIELD_TEXTS = ["3 alpha characters", "** or 2 alpha characters", "** or 4 alphanumeric characters",
               "3 alpha characters", "2 alphanumeric characters", "1 [A or D]"]
# The field that each master check reads; the submitting agency is in the file's name.
MASTER_FIELDS = {"region": 1, "country": 2, "agency": 3, "vendor_type": 4}
ERROR_TEXTS = {
    "bad_type": "The file should be a .csv file.",
    "bad_name": "The file should be named by agency and date, as in A1B2_20260201.csv.",
    "empty_file": "The file is empty.",
    "bad_header": f"The first line should be {','.join(HEADER)}.",
    "header_only": "The file has a header but no rules.",
    "field_count": "The row should have 6 fields.",
    "delimiter_hint": "Check delimiter, fields should be comma separated.",
    "blank": "Blank field - not allowed. Value required.",
    "region": "No agency is in this region.",
    "country": "No agency is in this country and region.",
    "agency": "There is no agency with this code.",
    "vendor_type": f"The vendor type should be one of {', '.join(VENDOR_TYPES)}.",
    "sc_pcc": "The agency that the file is named after does not exist.",
}


def trim_blank(c: Column) -> Column:
    """Trim spaces and tabs (``trim`` alone leaves tabs)."""
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def classify_files(lines: DataFrame) -> DataFrame:
    """Per member: 'bad_type', 'bad_name' or 'ok'; for ok members the agency and list type A/G/Q."""
    name = F.col("member_name")
    status = (F.when(~name.endswith(".csv"), F.lit("bad_type"))
              .when(~name.rlike(MEMBER_NAME), F.lit("bad_name")).otherwise(F.lit("ok")))
    ok = status == "ok"
    ftype = (F.when(name.endswith("_GDS.csv"), F.lit("G"))
             .when(name.rlike(r"_[0-9]{2}\.csv$"), F.lit("Q")).otherwise(F.lit("A")))
    return lines.select(*MEMBER).distinct().select(
        *MEMBER, status.alias("status"), F.when(ok, F.substring(name, 1, 4)).alias("sc_pcc"),
        F.when(ok, ftype).alias("file_type"))


def header_error(header: Column, data_rows: Column) -> Column:
    """'empty_file' (no non-empty line), 'bad_header' or 'header_only' (no data rows); else null."""
    cells = F.transform(F.split(header, ",", -1), lambda c: F.upper(trim_blank(c)))
    good = cells == F.array(*[F.lit(x) for x in HEADER])
    return (F.when(header.isNull(), F.lit("empty_file"))
            .when(~good, F.lit("bad_header"))
            .when(data_rows == 0, F.lit("header_only")))


def field_errors(i: int) -> list[Column]:
    """Error structs of field ``i`` (0-based) of a data row, null where there is none."""
    lengths, pattern = FIELD_RULES[i]
    raw = F.col(FIELD_NAMES[i])
    v = trim_blank(raw)
    present = raw.isNotNull()
    wildcard = F.lit("\\*" in pattern) & (v == "**")
    wrong_len = ~F.length(v).isin(*lengths) & ~wildcard

    def err(cond, text):
        return F.when(present & cond, F.struct(F.lit(i + 1).alias("field_no"), F.lit(text).alias("error")))

    return [err(v == "", "blank"),
            err(wrong_len, "length"),
            err((v != "") & ~wrong_len & ~v.rlike(pattern), "pattern")]


def row_error_array() -> Column:
    """All errors of a split data row as an array of ``(field_no, error)`` structs."""
    count_err = [
        F.when(F.col("field_count") != 6, F.struct(F.lit(0).alias("field_no"), F.lit("field_count").alias("error"))),
        F.when((F.col("field_count") != 6) & F.col("line_txt").contains(";"),
               F.struct(F.lit(0).alias("field_no"), F.lit("delimiter_hint").alias("error"))),
    ]
    return F.array_compact(F.array(*count_err, *[e for i in range(6) for e in field_errors(i)]))


def member_summary(lines: DataFrame, rows: DataFrame, ranked: DataFrame) -> DataFrame:
    """Per member: name status, header error and row-error count, from one aggregate over its lines."""
    agg = (ranked.groupBy(*MEMBER).agg(
        F.min_by("line_txt", "rank").alias("header"), (F.max("rank") - 1).alias("data_rows"))
        .join(rows.groupBy(*MEMBER).agg(F.sum(F.size("errors")).alias("row_errors")), MEMBER, "left"))
    return (classify_files(lines).join(agg, MEMBER, "left")
            .select(*MEMBER, file_name().alias("file_name"), "status", "sc_pcc", "file_type",
                    header_error(F.col("header"), F.coalesce("data_rows", F.lit(0))).alias("header_error"),
                    F.coalesce(F.col("header").contains(";"), F.lit(False)).alias("delimiter_hint"),
                    F.coalesce("row_errors", F.lit(0)).alias("row_errors")))


def header_errors_of(summary: DataFrame) -> DataFrame:
    """Members with a header problem, with the ';' delimiter hint."""
    return summary.filter(F.col("header_error").isNotNull()).select(
        "file_name", F.col("header_error").alias("error"), "delimiter_hint")


def row_errors_of(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Every field error of every data row; members with header errors give none."""
    ok = summary.filter(F.col("header_error").isNull()).select("file_name")
    return (rows.join(ok, "file_name", "left_semi")
            .select("file_name", "line_id", F.explode("errors").alias("e"))
            .select("file_name", "line_id", "e.field_no", "e.error"))


def quarantine_of(summary: DataFrame) -> DataFrame:
    """Per member: its error count and 'rejected' when any, else 'accepted'."""
    total = (F.when(F.col("status") != "ok", 1).otherwise(0)
             + F.when(F.col("header_error").isNotNull(), 1).otherwise(0)
             + F.when(F.col("header_error").isNull(), F.col("row_errors")).otherwise(0))
    return summary.select("file_name", total.cast("bigint").alias("error_count")).withColumn(
        "status", F.when(F.col("error_count") > 0, F.lit("rejected")).otherwise(F.lit("accepted")))


def latest_agencies(agencies: DataFrame) -> DataFrame:
    """Agency master rows at the latest load time per agency code (ties kept, repeats collapsed)."""
    return latest_per_key(agencies, ["pcc"], "record_load_ts")


def accepted_rows(rows: DataFrame, file_status: DataFrame) -> DataFrame:
    """Data rows of accepted members, fields trimmed and upper-cased, with the submitting agency."""
    ok = file_status.filter(F.col("status") == "accepted").select("file_name")
    return rows.join(ok, "file_name", "left_semi").select(
        *MEMBER, "file_name", "line_id", F.substring("member_name", 1, 4).alias("sc_pcc"),
        *[F.upper(trim_blank(F.col(c))).alias(c) for c in FIELD_NAMES])


def check_masters(accepted: DataFrame, agencies: DataFrame) -> DataFrame:
    """Accepted rows with ``failed``: the array of master checks each row fails.

    Checks: 'region' (no agency in the region), 'country' (not '**' and no
    agency in that country and region), 'agency' (not '**' and no such pcc),
    'vendor_type' and 'sc_pcc' (the submitting agency is no pcc). Each check is
    a left join to a small distinct projection of the master (broadcast while
    under the broadcast threshold), so the rows are read once.
    """
    regions = agencies.select(F.col("region_cd").alias("_r_region")).distinct() \
        .withColumn("_has_region", F.lit(True))
    countries = agencies.select(F.col("country_cd").alias("_c_country"),
                                F.col("region_cd").alias("_c_region")).distinct() \
        .withColumn("_has_country", F.lit(True))
    pccs = agencies.select(F.col("pcc").alias("_a_pcc")).distinct().withColumn("_has_agency", F.lit(True))
    subs = agencies.select(F.col("pcc").alias("_s_pcc")).distinct().withColumn("_has_sc", F.lit(True))
    j = (accepted
         .join(regions, F.col("region_cd") == F.col("_r_region"), "left")
         .join(countries, (F.col("country_cd") == F.col("_c_country"))
               & (F.col("region_cd") == F.col("_c_region")), "left")
         .join(pccs, F.col("agency_cd") == F.col("_a_pcc"), "left")
         .join(subs, F.col("sc_pcc") == F.col("_s_pcc"), "left"))
    failed = F.array_compact(F.array(
        F.when(F.col("_has_region").isNull(), F.lit("region")),
        F.when((F.col("country_cd") != "**") & F.col("_has_country").isNull(), F.lit("country")),
        F.when((F.col("agency_cd") != "**") & F.col("_has_agency").isNull(), F.lit("agency")),
        F.when(~F.col("vendor_type_cd").isin(*VENDOR_TYPES), F.lit("vendor_type")),
        F.when(F.col("_has_sc").isNull(), F.lit("sc_pcc"))))
    return j.select(*accepted.columns, failed.alias("failed"))


def master_errors(checked: DataFrame) -> DataFrame:
    """One row per failed master check of :func:`check_masters` output."""
    return checked.select("file_name", "line_id", F.explode("failed").alias("check"))


def error_log(checked: dict[str, DataFrame]) -> DataFrame:
    """Every error of :func:`applied_rules` output by file, line and field, with a text for the customer.

    Line and field are 0 where an error concerns the whole file or row.
    """
    none = F.lit(0)
    parts = [
        checked["classified"].filter(F.col("status") != "ok").select(
            file_name().alias("file_name"), none.alias("line_id"), none.alias("field_no"), F.col("status").alias("error")),
        checked["headers"].select("file_name", none.alias("line_id"), none.alias("field_no"), "error"),
        checked["row_errors"].select("file_name", "line_id", "field_no", "error"),
        checked["master_errors"].select(
            "file_name", "line_id", F.coalesce(*[F.when(F.col("check") == name, n) for name, n in MASTER_FIELDS.items()],
                                               none).alias("field_no"), F.col("check").alias("error")),
    ]
    errors = parts[0]
    for part in parts[1:]:
        errors = errors.unionByName(part)
    wanted = F.coalesce(*[F.when(F.col("field_no") == n, F.lit(f"{name} should be {text}."))
                          for n, (name, text) in enumerate(zip(HEADER, FIELD_TEXTS), start=1)])
    text = F.coalesce(*[F.when(F.col("error") == name, F.lit(t)) for name, t in ERROR_TEXTS.items()], wanted, "error")
    where = F.concat(F.when(F.col("line_id") > 0, F.format_string("[Line %d]", F.col("line_id"))).otherwise(""),
                     F.when(F.col("field_no") > 0, F.format_string("[Field %d]", F.col("field_no"))).otherwise(""))
    return errors.select("file_name", F.col("line_id").cast("bigint").alias("line_id"),
                         F.col("field_no").cast("int").alias("field_no"), "error",
                         F.trim(F.concat_ws(" ", where, text)).alias("error_txt"))


def file_ids(file_status: DataFrame, previous_max: int | Column = 0) -> DataFrame:
    """File ids of accepted members in (bundle, member) byte order, continuing after ``previous_max``.

    The window ranks files, not rows: one row per accepted member file.
    """
    ok = file_status.filter(F.col("status") == "accepted").select("file_name")
    w = Window.orderBy("file_name")
    return ok.select("file_name", (F.row_number().over(w) + F.lit(previous_max)).cast("bigint").alias("file_id"))


def valid_rules(checked: DataFrame, ids: DataFrame) -> DataFrame:
    """Accepted rows that pass every master check, with their file id."""
    return checked.filter(F.size("failed") == 0).drop("failed").join(ids, "file_name")


def scope_key(region: Column, country: Column, agency: Column) -> Column:
    """Join key of a rule's scope: the region, the country in its region, or one agency."""
    return (F.when((country == "**") & (agency == "**"), F.concat(F.lit("R|"), region))
            .when(agency == "**", F.concat(F.lit("C|"), region, F.lit("|"), country))
            .otherwise(F.concat(F.lit("P|"), agency)))


def expand_scopes(rules: DataFrame, agencies: DataFrame, file: str = "file_id") -> DataFrame:
    """One applied rule per agency in scope: region-wide, country-wide or a single agency.

    ``file`` is the column that tells the rules' files apart.

    Each agency is listed under its three scope keys (region, country, pcc),
    so one equi-join on the rule's scope key expands every rule; an OR
    condition would force a nested-loop join.
    """
    ag = agencies.select("pcc", "country_cd", "region_cd").distinct()
    keys = ag.select("pcc", F.explode(F.array(
        F.concat(F.lit("R|"), "region_cd"),
        F.concat(F.lit("C|"), "region_cd", F.lit("|"), "country_cd"),
        F.concat(F.lit("P|"), "pcc"))).alias("_scope")).distinct()
    cols = [file, "line_id", "pcc", "vendor_type_cd", "vendor_cd", "action_cd"]
    r = rules.withColumn("_scope", scope_key(F.col("region_cd"), F.col("country_cd"), F.col("agency_cd")))
    return r.join(keys, "_scope").select(*cols)


def last_action(applied: DataFrame, file: str = "file_id") -> DataFrame:
    """State per (agency, vendor type, vendor): the rule with the greatest (file, line id).

    File ids follow bundle and member names, so ranking by ``file_name`` gives the same
    state; it also holds when a bundle lands after one with a greater name. One aggregate
    with ``max_by``; partial aggregation keeps hot agencies map-side.
    """
    best = F.max_by(F.struct("action_cd", file, "line_id"), F.struct(file, "line_id"))
    return (applied.groupBy("pcc", "vendor_type_cd", "vendor_cd").agg(best.alias("b"))
            .select("pcc", "vendor_type_cd", "vendor_cd", "b.action_cd", f"b.{file}", "b.line_id"))


def vendor_breaches(state: DataFrame, limit: int = VENDOR_LIMIT) -> DataFrame:
    """Agencies with more than ``limit`` opted-in (vendor type, vendor) pairs."""
    return (state.filter(F.col("action_cd") == "A").groupBy("pcc")
            .agg(F.count_distinct("vendor_type_cd", "vendor_cd").alias("vendor_count"))
            .filter(F.col("vendor_count") > limit))


def optin_extract(state: DataFrame) -> DataFrame:
    """One row per (agency, vendor type): opted-in vendors sorted and joined by ',', and their count.

    The collected set per group is bounded by the number of vendor codes
    (two characters), so no group grows with the data.
    """
    return (state.filter(F.col("action_cd") == "A").groupBy("pcc", "vendor_type_cd")
            .agg(F.array_join(F.sort_array(F.collect_set("vendor_cd")), ",").alias("vendor_list"),
                 F.count_distinct("vendor_cd").alias("vendor_count")))


def membership_delta(old_applied: DataFrame, new_applied: DataFrame) -> DataFrame:
    """Applied rules only under the new master ('A') or only under the old one ('D').

    Stored rules take far less room in their files than in memory, so neither side is ever
    broadcast: one full join finds both kinds.
    """
    cols = old_applied.columns
    both = (old_applied.select(*cols, F.lit(True).alias("_old"))
            .join(new_applied.select(*cols, F.lit(True).alias("_new")), cols, "full"))
    return (both.filter(F.col("_old").isNull() | F.col("_new").isNull())
            .select(*cols, F.when(F.col("_old").isNull(), F.lit("A")).otherwise(F.lit("D")).alias("delta_type")))


def apply_membership_delta(applied: DataFrame, delta: DataFrame) -> DataFrame:
    """Remove the delta's 'D' rows from the applied rules and add its 'A' rows."""
    cols = applied.columns
    dels = delta.filter(F.col("delta_type") == "D").select(*cols)
    adds = delta.filter(F.col("delta_type") == "A").select(*cols)
    return applied.select(*cols).join(dels, cols, "left_anti").unionByName(adds)


def validate(lines: DataFrame, materialise: bool = True) -> dict[str, DataFrame]:
    """All validation outputs of a set of member lines.

    The numbered lines feed both the per-member summary and the rows, so they
    are checkpointed once (to the shared checkpoint folder) instead of being
    recomputed by every branch.
    """
    ranked = non_empty_lines(lines)
    if materialise:
        ranked = cut_lineage(ranked)
    rows = numbered_rows(lines, ranked).withColumn("errors", row_error_array())
    summary = member_summary(lines, rows, ranked)
    return {"summary": summary, "classified": summary.select(*MEMBER, "status", "sc_pcc", "file_type"),
            "headers": header_errors_of(summary), "rows": rows,
            "row_errors": row_errors_of(rows, summary), "file_status": quarantine_of(summary)}


def applied_rules(lines: DataFrame, agencies_master: DataFrame, previous_max_file_id: int = 0,
                  validated: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Validate member lines and expand their valid rules over the given agency rows."""
    v = validated or validate(lines)
    checked = check_masters(accepted_rows(v["rows"], v["file_status"]), agencies_master)
    ids = file_ids(v["file_status"], previous_max_file_id)
    rules = valid_rules(checked, ids)
    return {**v, "checked": checked, "master_errors": master_errors(checked), "file_ids": ids,
            "rules": rules, "applied": expand_scopes(rules, agencies_master)}
