"""Commune risks: triage and summary of raw replies, latest rows, and the listing joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.jsontext import is_json_object, is_json_value
from rentlens.functions.risk import FLOOD_LABEL, INDUSTRIAL_LABEL, RISK_BODY, has_label, seismic_level

RISK_VALUES = ["risque_inondation", "risque_industriel", "risque_sismique"]
RISK_DEFAULTS = {"risque_inondation": False, "risque_industriel": False, "risque_sismique": 0}


def triage_replies(replies: DataFrame) -> DataFrame:
    """Adds ``outcome`` to each reply: ok, no_data or error.

    error: status other than 200, or a body that is null, empty or not valid
    JSON. no_data: the body is not an object, or its data member is absent or
    empty-like (null, false, 0, "", [], {}). ok: data is a non-empty array of
    objects only. Any other data value is an error. Only the data member is
    read, so other members may repeat or hold anything.
    """
    parsed = replies.withColumns({
        "_data": F.from_json(F.col("body"), "data variant")["data"],
        "_valid": is_json_value(F.col("body")),
        "_is_object": is_json_object(F.col("body"), allow_non_numeric=False),
    })
    typed = parsed.withColumns({
        "_kind": F.schema_of_variant(F.col("_data")),
        "_items": F.try_variant_get(F.col("_data"), "$", "array<variant>"),
    })
    data, kind, items = F.col("_data"), F.col("_kind"), F.col("_items")
    empty_like = (
        data.isNull()
        | (kind == "VOID")
        | ((kind == "BOOLEAN") & ~F.try_variant_get(data, "$", "boolean"))
        | ((kind == "STRING") & (F.try_variant_get(data, "$", "string") == ""))
        | (kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)") & (F.try_variant_get(data, "$", "double") == 0))
        | (kind.startswith("ARRAY") & (F.size(items) == 0))
        | (kind == "OBJECT<>")
    )
    all_objects = F.forall(items, lambda x: F.coalesce(F.schema_of_variant(x).startswith("OBJECT"), F.lit(False)))
    status = F.col("status")
    outcome = (
        F.when((status != 200) | status.isNull() | ~F.col("_valid"), "error")
        .when(~F.col("_is_object"), "no_data")
        .when(empty_like, "no_data")
        .when(kind.startswith("ARRAY") & (F.size(items) > 0) & all_objects, "ok")
        .otherwise("error")
    )
    return typed.withColumn("outcome", outcome).drop("_valid", "_data", "_kind", "_items", "_is_object")


def summarize_replies(replies: DataFrame) -> DataFrame:
    """One typed risk row per usable reply (no shuffle).

    Flood and industrial: some entry's label is exactly Inondation / Industriel.
    Seismic level: the first entry's classement_sismique only.
    """
    usable = triage_replies(replies).filter(F.col("outcome") == "ok")
    entries = F.from_json(F.col("body"), RISK_BODY)["data"]
    return usable.withColumn("_entries", entries).select(
        *[c for c in replies.columns if c not in ("status", "body")],
        has_label(F.col("_entries"), FLOOD_LABEL).alias("risque_inondation"),
        has_label(F.col("_entries"), INDUSTRIAL_LABEL).alias("risque_industriel"),
        seismic_level(F.get(F.col("_entries"), 0)["classement_sismique"]).alias("risque_sismique"),
    )


def latest_by(df: DataFrame, keys: list[str], order: list[str], value_cols: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` (a tuple order) — one hash aggregation.

    ``max_by`` over a struct is split into partial and final aggregation, so a
    key holding a large share of the rows does not overload one task.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in value_cols])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(payload, ordering).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def latest_usable_reply(replies: DataFrame) -> DataFrame:
    """Per commune, its usable reply with the latest fetched_at (ties: greatest reply_id).

    Later empty or failed replies never replace an earlier usable one.
    """
    summary = summarize_replies(replies)
    return latest_by(summary, ["code_insee"], ["fetched_at", "reply_id"],
                     ["reply_id", "fetched_at", *RISK_VALUES])


def reply_outcome_counts(replies: DataFrame) -> DataFrame:
    """Per commune: replies, ok / no_data / error counts and the time of the last usable one."""
    t = triage_replies(replies)
    is_ok = F.col("outcome") == "ok"
    return t.groupBy("code_insee").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count_if(is_ok).alias("n_ok"),
        F.count_if(F.col("outcome") == "no_data").alias("n_no_data"),
        F.count_if(F.col("outcome") == "error").alias("n_error"),
        F.max(F.when(is_ok, F.col("fetched_at"))).alias("last_ok_at"),
    )


def matchable_code(code: Column) -> Column:
    """Commune codes that can match a risk row: null and empty codes never do."""
    return F.when(F.length(code) > 0, code)


def latest_risk_rows(risks: DataFrame, time_col: str = "collected_at") -> DataFrame:
    """Per commune, the values of its rows with the latest ``time_col``.

    Each field is the largest non-null value among those rows (true above
    false), null when all are null. One aggregation: the maximum of
    (time, field) is taken per field, and nulls sort below any value.
    """
    keyed = risks.filter(F.length("code_insee") > 0)
    aggs = [F.max(time_col).alias(time_col)] + [
        F.max(F.struct(F.col(time_col), F.col(c)))[c].alias(c) for c in RISK_VALUES
    ]
    return keyed.groupBy("code_insee").agg(*aggs)


def join_latest_risks(listings: DataFrame, risks: DataFrame, time_col: str = "collected_at") -> DataFrame:
    """Left lookup of each listing's latest commune risk row, never multiplying listings.

    Adds ``matched`` and the risk fields, unfilled. The per-commune table is
    small after aggregation; Catalyst broadcasts it when its estimated size is
    under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    latest = latest_risk_rows(risks, time_col).withColumn("_matched", F.lit(True))
    joined = listings.join(latest, on="code_insee", how="left")
    return joined.withColumn("matched", F.coalesce(F.col("_matched"), F.lit(False))).drop("_matched")


def join_risks_fanout(listings: DataFrame, risks: DataFrame) -> DataFrame:
    """The plain left equi-join on code_insee: repeated risk rows multiply listings."""
    keyed = risks.filter(F.length("code_insee") > 0).withColumn("_matched", F.lit(True))
    joined = listings.join(keyed, on="code_insee", how="left")
    return joined.withColumn("matched", F.coalesce(F.col("_matched"), F.lit(False))).drop("_matched")


def fill_risk_defaults(df: DataFrame) -> DataFrame:
    """Missing risk values become false, false, 0."""
    return df.fillna(RISK_DEFAULTS)


def has_risk_row(listings: DataFrame, risks: DataFrame) -> DataFrame:
    """Adds ``has_risk``: whether some risk row has exactly the listing's code (a semi-join flag)."""
    codes = risks.select("code_insee").filter(F.length("code_insee") > 0).distinct().withColumn("has_risk", F.lit(True))
    return listings.join(codes, on="code_insee", how="left").fillna({"has_risk": False})
