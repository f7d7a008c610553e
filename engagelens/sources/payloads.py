"""Tolerant parsing of landed API responses.

Each body is parsed once against the envelope schema in PERMISSIVE mode: an
unparseable body lands in ``_corrupt_record`` instead of failing the job, and
is set aside (with its raw text) by :func:`quarantine`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.sources import schemas

# Response codes of the platform API and the status each one means.
STATUS_BY_CODE = {0: "ok", -412: "throttled", -101: "logged_out", 12002: "comments_closed"}


def parse_envelopes(payload: DataFrame) -> DataFrame:
    """Add ``status``, ``code``, ``has_data`` and the raw ``data`` text to every row."""
    env = F.from_json("body", schemas.ENVELOPE, {"columnNameOfCorruptRecord": "_corrupt_record",
                                                 "mode": "PERMISSIVE"})
    rows = payload.withColumn("_env", env)
    code_text = F.col("_env.code")
    is_int = code_text.rlike(r"^-?[0-9]+$")
    code = F.when(is_int, code_text.try_cast("int"))
    # Inside brackets, text after the object makes the JSON invalid or a second item.
    # A repeated field name is valid JSON; the last one counts.
    listed = F.concat(F.lit("["), F.col("body"), F.lit("]"))
    whole_code = F.from_json(listed, "array<struct<code: bigint>>",
                             {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    strict = (F.json_array_length(listed) == 1) & F.try_element_at(whole_code, F.lit(1))["code"].isNotNull()
    corrupt = (~F.coalesce(strict, F.lit(False)) | F.col("_env").isNull() | F.col("_env._corrupt_record").isNotNull() | code.isNull())
    status = F.lit("error")
    for k, s in STATUS_BY_CODE.items():
        status = F.when(code == k, F.lit(s)).otherwise(status)
    data = F.col("_env.data")
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(listed), "$[0].data", "variant"))
    is_object = F.coalesce(kind.startswith("OBJECT"), F.json_object_keys(data).isNotNull())  # no variant holds repeated names
    return (rows.withColumn("code", F.when(~corrupt, code))
            .withColumn("status", F.when(corrupt, F.lit("corrupt")).otherwise(status))
            .withColumn("data", F.when(~corrupt, data))
            .withColumn("has_data", F.coalesce(~corrupt & is_object, F.lit(False)))
            .drop("_env"))


def tolerant_payload_parse(payload: DataFrame) -> DataFrame:
    return parse_envelopes(payload).select(
        "kind", "request_key", "page", "fetched_at", "status", "code", "has_data")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Corrupt rows with their raw body, for inspection and replay."""
    return parsed.filter(F.col("status") == "corrupt").select(
        "kind", "request_key", "page", "fetched_at", "body")


def payload_status_report(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("kind", "status").agg(F.count(F.lit(1)).alias("n"))


def latest_response(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """One response per key: the most recently fetched (ties: any)."""
    rest = [c for c in parsed.columns if c not in keys]
    return (parsed.groupBy(*keys)
            .agg(F.max_by(F.struct(*rest), F.col("fetched_at")).alias("_r"))
            .select(*keys, "_r.*"))
